"""Temperature mixing: flatten the token distribution across sources and sample a training stream to match.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional), normalised.
Its documents are hashed into blocks. Each epoch reads the blocks in a new order, until the source's token
budget is exhausted. Only block totals are sorted, in slices, so a hot source is never processed by a single
task. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txlens.llm.columns import WORD_PATTERN, bind_once, text_or_empty
from txlens.operators.partitioning import BROADCAST_ROWS
from txlens.sources.scratch import materialise

MAX_SOURCES = BROADCAST_ROWS
_BISECTION_ITERATIONS = 50
_SLICE_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Temperature mixing settings. The output stream contains ``budget`` times the corpus's token count.

    The exponent is the largest value at which the entropy of the weights reaches ``target_entropy``, a fraction
    of the maximum entropy. If any source would then exceed ``max_epochs``, the exponent is raised until none does.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.target_entropy <= 1
            and 0 < self.budget <= self.max_epochs
            and self.block_tokens > 0
        ):
            raise ValueError(
                "expected 0 <= target_entropy <= 1, 0 < budget <= max_epochs and block_tokens > 0"
            )


def compute_source_weights(
    docs: DataFrame, config: MixConfig = MixConfig(), token_count: Column | None = None
) -> DataFrame:
    """Return one row per ``source`` with its ``source_tokens``, ``exponent``, ``weight`` and ``token_budget``."""
    return (
        _compute_weights(_with_token_counts(docs, config, token_count), config)
        .select("origin.source", "*")
        .drop("origin")
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), token_count: Column | None = None
) -> DataFrame:
    """Build a training stream with one row, including all input columns, for each time a document is sampled.

    ``token_count`` gives a row's size and defaults to the word count of ``text``. Adds ``n_tokens``, the source's
    ``weight``, ``epoch`` (zero-based), ``block``, ``token_offset`` (the document's start offset in its source's
    stream) and ``progress`` (its block's start offset as a fraction of the source's budget). Ordering by
    ``progress``, source and offset interleaves whole blocks at the target weights. A document that starts
    within the budget is never truncated, so a source exceeds its budget by less than one document.

    Null is treated as its own source. Rows with no tokens, such as null or empty text, are dropped. Duplicate
    rows and rows with a null id are all counted; rows with the same id and text are adjacent in the stream.
    Other columns pass through unless an added column has the same name. Empty input returns an empty DataFrame.
    """
    counted_docs = _with_token_counts(docs, config, token_count)
    doc_sizes = materialise(counted_docs.select("origin", "draw", "n_tokens"))
    # ``_compute_weights`` checks that there are few enough sources to broadcast.
    weights = broadcast(_compute_weights(doc_sizes, config))
    block_id = pmod("draw", ceil(col("source_tokens") / config.block_tokens))
    blocks = (
        doc_sizes.join(weights, "origin")
        .groupBy("origin", "source_tokens", "token_budget", block_id.alias("block"))
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    offset_in_block = _exclusive_running_sum(
        "n_tokens", Window.partitionBy("origin", "block").orderBy("draw", "n_tokens")
    )
    stream = (
        counted_docs.join(weights, "origin")
        .withColumn("block", block_id)
        .withColumn("within_block", offset_in_block)
        .join(_schedule_blocks(blocks, config.seed), ["origin", "block"])
        .withColumn("token_offset", col("block_offset") + col("within_block"))
        .where("token_offset < token_budget AND n_tokens > 0")
        .withColumn("progress", col("block_offset") / col("token_budget"))
    )
    added_columns = ["n_tokens", "weight", "epoch", "block", "token_offset", "progress"]
    input_columns = (
        col(f"_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_columns
    )
    return stream.select(*input_columns, *added_columns)


def _with_token_counts(
    docs: DataFrame, config: MixConfig, token_count: Column | None
) -> DataFrame:
    """Add ``n_tokens``, the sampling hash ``draw`` and the join key ``origin``.

    Input columns are aliased by position to avoid name collisions. ``origin`` is a struct so joins are null-safe.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    return docs.select(
        *(docs[i].alias(f"_{i}") for i in range(len(docs.columns))),
        struct("source").alias("origin"),
        xxhash64("doc_id", "text", lit(config.seed)).alias("draw"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
    )


def _compute_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    totals = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("n_tokens").alias("source_tokens"))
        .where("source_tokens > 0")
    )
    sources = totals.limit(MAX_SOURCES + 1).agg(
        sort_array(collect_list(struct("*"))).alias("sources")
    )
    weights = materialise(
        sources.withColumn("total", _array_sum(col("sources.source_tokens")))
        .withColumn(
            "exponent",
            bind_once(
                _temperature_weights(col("sources.source_tokens"), lit(1)),
                lambda shares: _solve_exponent(shares, config),
            ),
        )
        .withColumn(
            "weight",
            _temperature_weights(col("sources.source_tokens"), col("exponent")),
        )
        .select("total", "exponent", inline(arrays_zip("sources", "weight")))
        .withColumn(
            "token_budget",
            F.round(col("weight") * config.budget * col("total")).cast("long"),
        )
        .select("sources.*", "exponent", "weight", "token_budget")
    )
    if weights.count() > MAX_SOURCES:
        raise ValueError(f"at most {MAX_SOURCES} sources can be mixed")
    return weights


def _solve_exponent(shares: Column, config: MixConfig) -> Column:
    """Find the exponent by bisection. Entropy and epochs both decrease as it grows, so one search covers both limits."""

    def should_raise_exponent(weights: Column) -> Column:
        entropy = _array_sum(transform(weights, lambda weight: -weight * log(weight)))
        epochs = config.budget * array_max(
            zip_with(weights, shares, lambda weight, share: weight / share)
        )
        return (entropy >= config.target_entropy * log(F.size(shares))) | (
            epochs > config.max_epochs
        )

    def bisect_step(high: Column, iteration: Column) -> Column:
        midpoint = high - F.pow(0.5, iteration)
        return when(
            bind_once(_temperature_weights(shares, midpoint), should_raise_exponent),
            high,
        ).otherwise(midpoint)

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(1.0), bisect_step
    )


def _schedule_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Compute ``block_offset`` in the source's stream for each block and ``epoch`` that starts within the budget."""
    last_epoch = greatest(expr("(token_budget - 1) DIV source_tokens"), lit(0)).cast(
        "int"
    )
    epoch_blocks = (
        blocks.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", xxhash64("origin", "block", "epoch", lit(seed)))
        .withColumn("slice", shiftright("turn", 64 - _SLICE_BITS))
    )
    slice_keys = ["origin", "epoch", "slice"]
    slice_offsets = (
        epoch_blocks.groupBy(*slice_keys)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            *slice_keys,
            _exclusive_running_sum(
                "n_tokens", Window.partitionBy("origin", "epoch").orderBy("slice")
            ).alias("before"),
        )
    )
    offset_in_slice = _exclusive_running_sum(
        "n_tokens", Window.partitionBy(*slice_keys).orderBy("turn", "block")
    )
    return (
        epoch_blocks.join(slice_offsets, slice_keys)
        .withColumn(
            "block_offset",
            col("epoch") * col("source_tokens") + col("before") + offset_in_slice,
        )
        .where("block_offset < token_budget")
        .select("origin", "block", "epoch", "block_offset")
    )


def _temperature_weights(sizes: Column, exponent: Column) -> Column:
    def normalise(powers: Column) -> Column:
        return bind_once(
            _array_sum(powers),
            lambda total: transform(powers, lambda power: power / total),
        )

    return bind_once(transform(sizes, lambda size: F.pow(size, exponent)), normalise)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _exclusive_running_sum(name: str, window: Window) -> Column:
    return F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(name)
