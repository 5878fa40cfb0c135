"""Expressions over an array of logits, one unnormalised score per class.

The maximum logit is subtracted before exponentiating to prevent overflow. Spark generates code for plain
expressions but interprets higher-order functions, which is several times slower, so those are evaluated
only for the rare rows that need them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, expr, ln, posexplode

# Sums are unrolled for this many classes. A higher-order function adds any remaining terms.
MAX_CODEGEN_CLASSES = 24


def is_valid_logits(logits: str = "logits") -> Column:
    """Check that the array is non-empty and contains no null, NaN or infinity."""
    # NaN sorts above infinity, and array_contains returns null, not false, on a miss in an array with nulls.
    return expr(
        f"array_max({logits}) < double('inf') AND NOT array_contains({logits}, double('-inf'))"
    )


def argmax(logits: str = "logits", tolerance: float = 0.0) -> Column:
    """Return the zero-based index of the first value within ``tolerance`` of the maximum."""
    max_logit = f"array_max({logits})"
    position = f"array_position({logits}, {max_logit})"
    if tolerance:
        has_near_tie = f"array_max(array_remove({logits}, {max_logit})) >= {max_logit} - {tolerance:e}"
        is_tied = _bind_max_logit(
            logits, f"transform({logits}, x -> x >= top - {tolerance:e})"
        )
        position = f"if({has_near_tie}, array_position({is_tied}, true), {position})"
    return expr(f"int({position} - 1)")


def max_probability(logits: str = "logits") -> Column:
    """Return the softmax probability of the largest logit, or null for a null or empty array."""
    first_term, *other_terms = (
        f"exp(get({logits}, {i}) - array_max({logits}))"
        for i in range(MAX_CODEGEN_CLASSES)
    )
    tail = f"slice({logits}, {MAX_CODEGEN_CLASSES + 1}, size({logits}))"
    tail_sum = _bind_max_logit(
        logits, f"aggregate({tail}, 0D, (so_far, x) -> so_far + exp(x - top))"
    )
    terms = [
        first_term,
        *(f"coalesce({term}, 0D)" for term in other_terms),
        f"if(size({logits}) > {MAX_CODEGEN_CLASSES}, {tail_sum}, 0D)",
    ]
    return expr(f"1 / ({' + '.join(terms)})")


def score_band(num_bands: int, score: str = "score") -> Column:
    """Return ``floor(score * num_bands)``, rounding the score to nine decimals so 0.7 falls in band 7 of 10."""
    return expr(f"int(bigint({score} * 1e9 + 0.5) * {num_bands:d} div 1000000000)")


def each_probability(rows: DataFrame, *kept: str) -> DataFrame:
    """Explode ``logits`` into one row per class with the ``kept`` columns, ``label_id`` and ``probability``."""
    return (
        rows.select(
            *kept,
            "logits",
            array_max("logits").alias("top"),
            max_probability().alias("top_share"),
        )
        .select(
            *kept, "top", "top_share", posexplode("logits").alias("label_id", "logit")
        )
        .selectExpr(*kept, "label_id", "exp(logit - top) * top_share AS probability")
    )


def gap_to_max_logit(class_index: str, logits: str = "logits") -> Column:
    """Return the maximum logit minus the logit at a zero-based class index."""
    return expr(f"array_max({logits}) - get({logits}, {class_index})")


def cross_entropy(class_index: str, logits: str = "logits") -> Column:
    """Return the negative natural log of the softmax probability at a zero-based class index."""
    return gap_to_max_logit(class_index, logits) - ln(max_probability(logits))


def top_two_margin(logits: str = "logits") -> Column:
    """Return the largest logit minus the second largest, or null if there is only one."""
    return expr(f"array_max({logits}) - get(sort_array({logits}), size({logits}) - 2)")


def _bind_max_logit(logits: str, body: str) -> str:
    """Bind ``top`` to the maximum logit so that lambdas in ``body`` do not recompute it per element."""
    return f"transform(array(array_max({logits})), top -> {body})[0]"
