"""Quality rules with cutoffs calibrated to bound the false rejection rate. Implemented entirely in Spark SQL.

Each rule has an ordered list of cutoffs, fixed before any label is seen. Tightening one rule by one cutoff at a
time gives a sequence of *steps*, each rejecting a superset of what the previous one rejects. The steps are
tested against labelled documents in each stratum. A step passes if an exact binomial test shows that its false
rejection rate is within the limit. Testing stops at the first failure (fixed-sequence testing), and the
significance level is divided among the strata (Bonferroni correction). The guarantee therefore holds for all
passing steps simultaneously, so the best one can be selected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    map_from_entries,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from txlens.llm.columns import unique_column_name, text_or_empty, expand_struct
from txlens.llm.text_signals import text_signals
from txlens.operators.partitioning import BROADCAST_ROWS
from txlens.sources.scratch import materialise

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class QualityRule:
    """Rejects text whose ``measure`` (SQL over ``text_signals``) exceeds a cutoff. Cutoffs are listed loosest first."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


RULES = (
    QualityRule("symbols_per_word", "n_symbols / n_words", (2.0, 0.5, 0.25, 0.1)),
    QualityRule("stutter_share", "n_stutters / n_words", (0.7, 0.5, 0.35, 0.25)),
    QualityRule("capital_share", "n_capitals / word_chars", (0.8, 0.6, 0.45, 0.35)),
    QualityRule("non_letter_share", "n_non_letters / word_chars", (0.8, 0.7, 0.6, 0.5)),
    QualityRule(
        "repeated_lines_per_word", "n_dup_lines / n_words", (0.5, 0.3, 0.2, 0.15)
    ),
    QualityRule("mean_word_length", "word_chars / n_words", (40.0, 25.0, 16.0, 12.0)),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings. ``stratum`` is the name of the column to stratify by.

    With probability ``confidence``, in all strata simultaneously, the combined ``rules`` reject at most
    ``max_false_rejection`` of the good documents that pass the base rule.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: tuple[QualityRule, ...] = RULES

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1 and 0 < self.confidence < 1 and self.steps
        ):
            raise ValueError(
                "expected a rule with a cutoff, and a limit and a confidence between 0 and 1"
            )

    @property
    def steps(self) -> list[tuple[QualityRule, float]]:
        """The ``(rule, cutoff)`` added at each step, from step 1: all first cutoffs, then all second ones, and so on."""
        levels = range(max((len(rule.cutoffs) for rule in self.rules), default=0))
        return [
            (rule, rule.cutoffs[level])
            for level in levels
            for rule in self.rules
            if level < len(rule.cutoffs)
        ]


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return ``doc_id``, the ``text_signals``, ``base_failed``, ``failed_rule`` and ``kept`` for each input row.

    The base rule rejects texts with fewer than 20 words or more than 30% repeated words. The rest are checked
    against their stratum's cutoffs, calibrated on ``labels``: ``(doc_id, quality)`` with 1 for good and 0 for
    bad. A stratum with too few labels to support the guarantee has no cutoffs and uses only the base rule.

    Null or empty text has no words and fails; long text is never truncated. Null is treated as its own stratum.
    Labels containing a null are ignored, and conflicting labels resolve to good. Duplicate texts count as one
    calibration example, but each row gets its own result. A measure equal to its cutoff passes. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    return _apply_quality_rules(docs, labels, config).drop("stratum", "version")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    join_key = unique_column_name(docs, "row")
    rejected = (
        _apply_quality_rules(docs, labels, config)
        .where("NOT kept")
        .select(struct("doc_id", "stratum", "version"))
    )
    return (
        docs.withColumn(join_key, struct(*_document_key_columns(config)))
        .join(rejected.toDF(join_key), join_key, "left_anti")
        .drop(join_key)
    )


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the ``cutoffs`` of each calibrated stratum, with the supporting counts and p-value, for auditing."""
    active_cutoffs = [
        when(col("step") >= step, struct(lit(rule.name), lit(cutoff)))
        for step, (rule, cutoff) in enumerate(config.steps, 1)
    ]
    strictest_cutoffs = (
        coalesce(
            *reversed(
                [
                    entry
                    for entry, (step_rule, _) in zip(active_cutoffs, config.steps)
                    if step_rule == rule
                ]
            )
        )
        for rule in config.rules
    )
    selected_steps = _select_calibration_steps(
        _compute_quality_signals(docs, config), labels, config
    )
    return selected_steps.withColumn(
        "cutoffs", map_from_entries(array_compact(array(*strictest_cutoffs)))
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space to avoid underflow."""

    def add_term(acc: Column, _: Column) -> Column:
        log_term = (
            acc.term
            + log((trials - acc.done) / (acc.done + 1))
            + math.log(probability / (1 - probability))
        )
        log_total = greatest(acc.total, log_term) + log1p(
            exp(-F.abs(acc.total - log_term))
        )
        return struct(
            (acc.done + 1).alias("done"),
            log_term.alias("term"),
            log_total.alias("total"),
        )

    log_prob_zero = trials * math.log1p(-probability)
    initial = struct(
        lit(0).alias("done"), log_prob_zero.alias("term"), log_prob_zero.alias("total")
    )
    return aggregate(
        array_repeat(lit(0), successes.cast("int")),
        initial,
        add_term,
        lambda acc: exp(acc.total),
    )


def _document_key_columns(config: RiskControl) -> list[Column]:
    return [
        col("doc_id"),
        col(config.stratum).alias("stratum"),
        xxhash64(text_or_empty()).alias("version"),
    ]


def _compute_quality_signals(docs: DataFrame, config: RiskControl) -> DataFrame:
    """Compute the text signals, ``base_failed`` and ``fails_at`` (the first step that rejects the text, if any)."""
    signals = expand_struct(
        docs.select(*_document_key_columns(config), "text"),
        text_signals(text_or_empty()),
    ).drop("text")
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    failed_steps = (
        when(expr(rule.measure) > cutoff, step)
        for step, (rule, cutoff) in enumerate(config.steps, 1)
    )
    return materialise(signals).withColumns(
        {
            "base_failed": base_failed,
            "fails_at": when(~base_failed, coalesce(*failed_steps)),
        }
    )


def _select_calibration_steps(
    signals: DataFrame, labels: DataFrame, config: RiskControl
) -> DataFrame:
    """Select the passing step with the highest label accuracy in each stratum, preferring the strictest on ties."""
    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("quality") == 1).alias("good"))
    )
    histograms = materialise(
        signals.where("NOT base_failed")
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "version", "fails_at")
        .agg(F.max("good").alias("good"))
        .groupBy("stratum", "fails_at")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    alpha = (1 - config.confidence) / max(
        histograms.select("stratum").distinct().count(), 1
    )
    step_stats = (
        histograms.withColumn("step", explode(sequence(lit(1), lit(len(config.steps)))))
        .groupBy("stratum", "step")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum("bad").alias("n_bad"),
            expr("sum(if(fails_at <= step, good, 0)) AS good_rejected"),
            expr("sum(if(fails_at <= step, bad, 0)) AS bad_rejected"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(
                col("good_rejected"), col("n_good"), config.max_false_rejection
            ),
        )
    )
    stratum_window = Window.partitionBy("stratum")
    rank_window = stratum_window.orderBy(
        expr("good_rejected - bad_rejected"), desc("step")
    )
    return (
        step_stats.withColumn(
            "safe", F.max("p_value").over(stratum_window.orderBy("step")) <= alpha
        )
        .where("safe")
        .withColumn("place", row_number().over(rank_window))
        .where("place = 1")
        .drop("safe", "place")
    )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, config: RiskControl
) -> DataFrame:
    signals = _compute_quality_signals(docs, config)
    selected_steps = materialise(
        _select_calibration_steps(signals, labels, config).selectExpr(
            "stratum AS calibrated", "step"
        )
    )
    # Above the broadcast limit, adaptive query execution splits skewed strata in the shuffle join.
    lookup = (
        broadcast(selected_steps)
        if selected_steps.count() <= BROADCAST_ROWS
        else selected_steps
    )
    rule = element_at(lit([rule.name for rule, _ in config.steps]), col("fails_at"))
    return (
        signals.join(lookup, col("stratum").eqNullSafe(col("calibrated")), "left")
        .withColumn("failed_rule", when(col("fails_at") <= col("step"), rule))
        .withColumn("kept", ~col("base_failed") & isnull("failed_rule"))
        .drop("calibrated", "step", "fails_at")
    )
