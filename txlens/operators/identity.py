"""Generate deterministic ids for transactions that have none.

Identical purchases are separate rows, so an id combines a digest of the row's values with a copy number.
Ids are independent of row order, and duplicates are counted map-side rather than numbered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    lpad,
    pmod,
    sha2,
    substring,
    to_json,
    xxhash64,
)

from txlens.session import shuffle_partitions
from txlens.sources.footers import read_footer_row_count
from txlens.sources.scratch import materialise

DIGEST_CHARS = 32
COPY_DIGITS = 12
COPIES_PER_PIECE = 100_000
BUCKETS = 2**14
# With an average of n changes per bucket, a fraction exp(-n) of buckets is unchanged: under 1% at this threshold.
MAX_CHANGES_PER_BUCKET = 5


def copy_number() -> Column:
    """Extract ``copy_no`` from a generated ``tx_id``. The ids of identical rows sort by this number."""
    return substring("tx_id", -COPY_DIGITS, COPY_DIGITS).cast("bigint").alias("copy_no")


def find_new_copies(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Assign ``tx_id`` and ``copy_no`` to the copies in ``rows`` beyond those that already have ids in ``existing``.

    Both inputs are counted in a single shuffle on their values. Digests don't compress, so they are added afterwards.
    If ``existing`` is given, the counts are materialised eagerly, so using the result rescans neither input.
    """
    columns = rows.columns
    incoming = rows.withColumn("is_known", lit(False))
    if existing is None:
        combined = incoming
    elif _size_gap_too_large(rows, existing):
        combined = incoming.union(existing.select(*columns, lit(True)))
    else:
        combined = _filter_changed_buckets(rows, existing)
    count_exprs = expr("count_if(NOT is_known) AS copies"), expr(
        "count_if(is_known) AS stored"
    )
    groups = combined.groupBy(*columns).agg(*count_exprs).where("copies > stored")
    if existing is not None:
        # Materialise to avoid recounting the full history on every action. The groups scale only with the new rows.
        groups = materialise(groups)
    groups = groups.withColumn("digest", _digest(columns))
    # Split heavily duplicated purchases into chunks spread across tasks. Other groups are not repartitioned.
    is_large = expr(f"copies - stored > {COPIES_PER_PIECE}")
    chunk_starts = expr(f"explode(sequence(stored + 1L, copies, {COPIES_PER_PIECE}L))")
    large_groups = groups.where(is_large).withColumn("first", chunk_starts)
    chunks = groups.where(~is_large).withColumn("first", expr("stored + 1L"))
    if existing is None or not large_groups.isEmpty():
        chunks = chunks.unionByName(
            large_groups.repartition(
                shuffle_partitions(rows.sparkSession), "digest", "first"
            )
        )
    copies = chunks.withColumn(
        "copy_no",
        expr(
            f"explode(sequence(first, least(first + {COPIES_PER_PIECE - 1}, copies)))"
        ),
    )
    tx_id = concat_ws(
        "-", "digest", lpad(col("copy_no").cast("string"), COPY_DIGITS, "0")
    )
    return copies.select(tx_id.alias("tx_id"), *columns, "copy_no")


def _digest(columns: Sequence[str]) -> Column:
    row_json = to_json(array(*(col(name).cast("string") for name in columns)))
    return substring(sha2(row_json, 256), 1, DIGEST_CHARS)


def _size_gap_too_large(rows: DataFrame, existing: DataFrame) -> bool:
    """Check whether the row counts differ so much that pruning unchanged buckets is not worth an extra scan."""
    num_incoming = read_footer_row_count(rows)
    num_existing = None if num_incoming is None else read_footer_row_count(existing)
    return (
        num_existing is not None
        and abs(num_incoming - num_existing) > MAX_CHANGES_PER_BUCKET * BUCKETS
    )


def _filter_changed_buckets(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Union both inputs with an ``is_known`` flag, keeping only the hash buckets where they differ.

    A bucket is unchanged if its row counts and digest sums match, a check as reliable as the ids themselves.
    The sums are combined map-side, so rows in unchanged buckets are scanned but never shuffled.
    """
    columns = rows.columns
    incoming = rows.select(
        *columns, _digest(columns).alias("digest"), lit(False).alias("is_known")
    )
    combined = incoming.union(
        existing.select(*columns, substring("tx_id", 1, DIGEST_CHARS), lit(True))
    )
    combined = combined.withColumn("bucket", pmod(xxhash64(*columns), lit(BUCKETS)))
    checksum_terms = [
        "1L",
        *(
            f"bigint(conv(substr(digest, {i + 1}, 8), 16, 10))"
            for i in range(0, DIGEST_CHARS, 8)
        ),
    ]
    mismatch_expr = " OR ".join(
        f"sum(if(is_known, -1, 1) * {term}) != 0" for term in checksum_terms
    )
    changed = (
        combined.groupBy("bucket")
        .agg(expr(mismatch_expr).alias("differs"))
        .where("differs")
        .select("bucket")
    )
    return combined.join(broadcast(materialise(changed)), "bucket", "left_semi").select(
        *columns, "is_known"
    )
