"""Partitioning utilities: size-checked broadcasts, hot key salting and repartitioning for expensive operations."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from txlens.session import shuffle_partitions

BROADCAST_ROWS = 100_000
# Prevents a small table on a large cluster from being split into thousands of tiny tasks and files.
MAX_FAN_OUT = 4
TEXTS_PER_TASK = 500_000

PARTS_PER_PARTITION = 4
HOT_KEY_SAMPLE = 0.001
MIN_HOT_KEY_ROWS = 50_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a narrow lookup table if it has at most ``BROADCAST_ROWS`` rows, otherwise return it unchanged."""
    head = lookup.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS:
        return lookup
    return broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))


def count_scan_partitions(df: DataFrame) -> int:
    """Return the number of scan partitions, a proxy for table size that requires no pass over the data."""
    return max(df.rdd.getNumPartitions(), 1)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, ahead of expensive per-row work.

    A large table already has enough partitions and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = count_scan_partitions(df)
    if num_partitions <= num_cores / 2:
        return df.repartition(min(num_cores, num_partitions * MAX_FAN_OUT), "tx_id")
    return df


def colocate_by_text(df: DataFrame) -> DataFrame:
    """Repartition and sort a scan so rows with the same ``text`` are adjacent, ahead of work done once per text.

    Rows are range-partitioned by text hash, which balances the mix of texts across tasks, and then by ``tx_id``,
    which splits a very frequent text across partitions.
    """
    tasks_per_wave = min(
        df.sparkSession.sparkContext.defaultParallelism, count_scan_partitions(df)
    )
    num_partitions = tasks_per_wave * max(
        math.ceil(df.count() / TEXTS_PER_TASK / tasks_per_wave), 1
    )
    return df.repartitionByRange(
        num_partitions, xxhash64("text"), "tx_id"
    ).sortWithinPartitions("text")


def thin_out_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no such map-side step and would send all duplicates of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def find_frequent_keys(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return the keys that occur in at least ``1 / max_keys`` of the rows, with their ``count`` and ``share``.

    At most ``max_keys`` keys can meet this threshold, and finding them requires no sort.
    """
    counts = rows.groupBy(key).count()
    shares = counts.withColumn(
        "share", col("count") / counts.agg(F.sum("count")).scalar()
    )
    return shares.where(col("share") >= 1 / max_keys)


class SkewJoinSalter:
    """Salts a join between ``rows``, whose join key may be arbitrarily skewed, and a per-key lookup table.

    Join ``scatter(rows)`` with ``replicate(lookup)`` on the key and ``salt``. Each hot key is split into buckets
    of at most a quarter of the average partition size. Hot keys are detected by sampling. They only affect which
    task processes a row, so the join result is complete regardless of the sample.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key, self._key_hash = key, xxhash64(key)
        num_buckets = PARTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        sample = rows.select(self._key_hash.alias("key_hash")).sample(
            HOT_KEY_SAMPLE, seed=0
        )
        hot_keys = (
            find_frequent_keys(sample, "key_hash", num_buckets)
            .where(col("count") >= MIN_HOT_KEY_ROWS * HOT_KEY_SAMPLE)
            .selectExpr("key_hash", f"int(ceil(share * {num_buckets})) AS salts")
        )
        # At most ``num_buckets`` rows. Collecting them also ensures both sides of the join use the same sample.
        self._hot = broadcast(
            rows.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        id_columns: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform the join, salting rows by ``id_columns``. ``how`` must be 'inner' or a left join type."""
        return (
            self.scatter(rows, id_columns)
            .join(self.replicate(lookup), [self._key, "salt"], how)
            .drop("salt")
        )

    def scatter(self, rows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salt values by hashing ``id_columns``."""
        return self._with_salt(rows, pmod(F.hash(*id_columns), col("salts")))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row for every salt value of its key."""
        return self._with_salt(lookup, expr("explode(sequence(0, salts - 1))"))

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.withColumn("key_hash", self._key_hash).join(
            self._hot, "key_hash", "left"
        )
        return with_salt_counts.fillna({"salts": 1}).select(
            *rows.columns, salt.alias("salt")
        )
