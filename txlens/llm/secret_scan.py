"""Secret scanning: broad patterns find candidates, and a random forest removes the false positives.

MLlib fits the forest on a bounded sample of labelled findings. Its trees are compiled to SQL ``CASE``
expressions, so detection, scoring and redaction run per row, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txlens.llm.columns import bind_once, text_or_empty, expand_struct
from txlens.llm.secret_features import (
    CANDIDATE_PATTERN,
    COMMON_WORDS,
    features,
    findings,
    find_frequent_words,
    prefix_sums,
)
from txlens.llm.starter_findings import generate_synthetic_findings
from txlens.sources.scratch import materialise

REDACTED = "[REDACTED]"

_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SecretScanner:
    """A random forest and its training dictionary. Each tree is a SQL expression over the feature array ``x``."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def scan(
        self, docs: DataFrame, path_col: str = "source", min_score: float = 0.5
    ) -> DataFrame:
        """Score every candidate secret in the full ``text``. ``path_col`` names the source path column.

        Adds ``findings`` and ``redacted`` (the text with each secret replaced). Each finding has a 0-based
        ``start`` and a ``length`` in characters, a ``score`` (the fraction of trees that predict a secret)
        and a ``secret`` flag. Findings don't include the secret values.

        Null and empty texts have no findings and are left unchanged. A null path is treated as empty. The
        ``min_score`` threshold is inclusive. Duplicate rows are preserved. Other columns pass through
        unless their names collide with the added columns. Empty input produces empty output.
        """

        def build_result(values: Column, gaps: Column, scores: Column) -> Column:
            lengths = transform(values, lambda value: F.length(value))
            end_offsets = prefix_sums(
                transform(lengths, lambda length, i: length + F.length(gaps[i]))
            )

            def build_finding(end: Column, i: Column) -> Column:
                length = F.length(values[i]).alias("length")
                score = scores[i].alias("score")
                return struct(
                    (end - length).alias("start"),
                    length,
                    score,
                    (score >= min_score).alias("secret"),
                )

            replacements = zip_with(
                values,
                scores,
                lambda value, score: when(score < min_score, value).otherwise(REDACTED),
            )
            redacted = array_join(
                zip_with(
                    gaps, replacements, lambda gap, value: concat_ws("", gap, value)
                ),
                "",
            )
            return struct(
                transform(end_offsets, build_finding).alias("findings"),
                redacted.alias("redacted"),
            )

        def scan_candidates(values: Column) -> Column:
            def score_and_redact(gaps: Column) -> Column:
                return bind_once(
                    self.scores(findings(values, gaps), col(path_col)),
                    lambda scores: build_result(values, gaps, scores),
                )

            no_findings = struct(
                array().alias("findings"), col("text").alias("redacted")
            )
            return when(
                size(values) > 0,
                bind_once(split("text", CANDIDATE_PATTERN), score_and_redact),
            ).otherwise(no_findings)

        return expand_struct(
            docs,
            bind_once(
                regexp_extract_all(text_or_empty(), lit(CANDIDATE_PATTERN), 0),
                scan_candidates,
            ),
        )

    def redact(
        self, docs: DataFrame, path_col: str = "source", min_score: float = 0.5
    ) -> DataFrame:
        """Redact the secrets in ``text``, preserving all rows and other columns."""
        rows = docs.select(
            struct("*").alias("row"), "text", col(path_col).alias("path")
        )
        redacted = col("row").withField("text", col("redacted"))
        return (
            self.scan(rows, "path", min_score)
            .select(redacted.alias("row"))
            .select("row.*")
        )

    def scores(self, candidates: Column, path: Column) -> Column:
        """Return the mean tree prediction for each ``(value, before, after)`` struct in ``candidates``."""
        feature_arrays = transform(
            candidates, lambda finding: features(finding, path, self.dictionary)
        )
        return call_function(
            "transform",
            feature_arrays,
            expr(f"x -> ({' + '.join(self.trees)}) / {len(self.trees)}"),
        )


def train_secret_scanner(
    labelled: DataFrame,
    dictionary: Sequence[str] = (),
    max_findings: int = 20_000,
    num_trees: int = 21,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretScanner:
    """Fit a random forest on up to ``max_findings`` hash-sampled ``(value, before, after, path, is_secret)`` rows.

    ``dictionary`` adds lowercase words to the built-in list. Rows without a value or a label are ignored,
    and duplicates are dropped. Raises ``ValueError`` unless the sample contains both classes.
    """
    words = tuple(sorted({*COMMON_WORDS, *dictionary}))
    columns = ["value", "before", "after", "path", "is_secret"]
    valid_findings = (
        labelled.select(*columns)
        .where("value != '' AND is_secret IS NOT NULL")
        .distinct()
    )
    feature_array = features(struct("value", "before", "after"), col("path"), words)
    sample = materialise(
        valid_findings.orderBy(xxhash64(*columns, lit(seed)))
        .limit(max_findings)
        .select(
            feature_array.alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
    )
    if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError(
            "the labelled findings must hold both secrets and false positives"
        )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    forest = classifier.fit(sample.withColumn("features", array_to_vector("features")))
    nodes = _TREE_NODE_PATTERN.finditer(forest.toDebugString)
    return SecretScanner(tuple(_tree_to_sql(nodes) for _ in range(num_trees)), words)


def train_starter_scanner(docs: DataFrame) -> SecretScanner:
    """Train a scanner for an unlabelled corpus, using synthetic findings and a dictionary of its frequent words."""
    words = find_frequent_words(docs)
    return train_secret_scanner(
        generate_synthetic_findings(docs.sparkSession, words), words
    )


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Convert the next tree in MLlib's debug string, which lists nodes in preorder, to a SQL expression."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return f"{prediction}D"
    return f"CASE WHEN x[{feature}] <= {threshold}D THEN {_tree_to_sql(nodes)} ELSE {_tree_to_sql(nodes)} END"
