"""Spark SQL expressions that extract candidate secrets and the features used to filter out false positives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    left,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
)

from txlens.llm.columns import bind_once

CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 4, 10

_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{8,}+(?=@)"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:][ \t]{0,3}["']?)(?!//)[^\s"'`,;]{8,}+"""
_LONG_TOKEN_PATTERN = (
    r"(?<![+_-])[A-Za-z0-9][A-Za-z0-9+/_-]{19,}+(?:\.[A-Za-z0-9_-]{10,}+){0,2}={0,2}"
)
# The two leading lookarounds are cheap and rule out most positions.
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?=\S{{8}})(?:{_PRIVATE_KEY_PATTERN}|{_URL_PASSWORD_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"

# Words commonly found in placeholders and identifiers.
COMMON_WORDS = (
    "access account admin auth bearer change class client config create credential data default dummy enter "
    "environ error example false file from goes here hidden index insert local login manager name none null "
    "option pass password path place private public read redacted replace request required response sample "
    "secret server service session setting string test this token true type undefined update user value with your"
).split()

# Well-known access token prefixes.
TOKEN_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

_SECRET_NAME_PATTERN = "key|token|secret|passw|pwd|credential|auth|bearer|://[^/]*:$"
_NON_SECRET_NAME_PATTERN = r"sha\d*\b|md5|hash|commit|checksum|digest|etag|revision|version|uuid|[\W_]id\b|public"
_EXAMPLE_WORD_PATTERN = r"example|sample|dummy|fake|placeholder|e\.g\."


def find_frequent_words(docs: DataFrame, max_words: int = 5000) -> list[str]:
    """Return up to ``max_words`` lowercase words: those with a relative frequency of at least ``1 / max_words``."""
    word_counts = (
        docs.select(explode(split("text", " ")).alias("word"))
        .where(
            octet_length("word").between(SHORTEST_WORD, LONGEST_WORD)
            & col("word").rlike(r"\A[a-z]+\z")
        )
        .groupBy("word")
        .count()
    )
    frequent = word_counts.where(
        (col("count") > 2)
        & (col("count") >= word_counts.agg(F.sum("count")).scalar() / max_words)
    )
    return sorted(row.word for row in frequent.collect())


def findings(values: Column, gaps: Column) -> Column:
    """Build a ``(value, before, after)`` struct per candidate. ``gaps`` holds the text around the candidates."""
    candidates = arrays_zip(
        values.alias("value"),
        F.slice(gaps, 1, size(values)).alias("before"),
        F.slice(gaps, 2, size(values)).alias("after"),
    )
    return transform(
        candidates.cast("array<struct<value: string, before: string, after: string>>"),
        lambda candidate: struct(
            candidate.value.alias("value"),
            right(candidate.before, lit(CONTEXT_CHARS)).alias("before"),
            left(candidate.after, lit(CONTEXT_CHARS)).alias("after"),
        ),
    )


def features(finding: Column, path: Column, dictionary: Sequence[str]) -> Column:
    """Build a finding's feature array: length, character transitions, dictionary coverage, prefix, path, context."""
    value = finding.value
    length = F.length(finding.value)
    before, after = (
        lower(coalesce(context, lit(""))) for context in (finding.before, finding.after)
    )
    key_name = regexp_extract(before, r"\S+\W*$", 0)
    path = lower(coalesce(path, lit("")))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    feature_cols = [
        length,
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio("[0-9](?=[0-9])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio(r"[^A-Za-z0-9]"),
        _dictionary_coverage(lower(value), dictionary) / length,
        value.rlike(f"^(?:{'|'.join(TOKEN_PREFIXES)})"),
        path.rlike(r"test|example|sample|fixture|mock|\bdocs?\b|readme|\.lock"),
        path.rlike(r"\.env|conf|secret|credential|setting|\.pem|\.key"),
        key_name.rlike(_SECRET_NAME_PATTERN),
        key_name.rlike(_NON_SECRET_NAME_PATTERN),
        before.rlike(r"""[=:]\s*["']?$"""),
        concat_ws(" ", before, after).rlike(rf"(?<![\w.@])(?:{_EXAMPLE_WORD_PATTERN})"),
    ]
    return array(*(feature.cast("double") for feature in feature_cols))


def _dictionary_coverage(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters covered by at least one dictionary word."""
    word_lengths = lit(list(range(SHORTEST_WORD, LONGEST_WORD + 1)))

    def update_coverage(acc: Column, lookahead: Column) -> Column:
        prefixes = transform(word_lengths, lambda length: left(lookahead, length))
        longest_match = F.length(
            array_max(F.filter(prefixes, lambda prefix: prefix.isin(*dictionary)))
        )
        remaining = greatest(acc.reach - 1, longest_match)
        return struct(
            (acc.covered + (remaining > 0).cast("int")).alias("covered"),
            remaining.alias("reach"),
        )

    lookaheads = regexp_extract_all(value, lit(f"(?s)(?=(.{{1,{LONGEST_WORD}}}))."))
    return aggregate(
        lookaheads,
        struct(lit(0).alias("covered"), lit(0).alias("reach")),
        update_coverage,
    ).covered


def prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums with a doubling (Hillis-Steele) scan in O(n log n)."""

    def add_shifted(sums: Column, shift: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - shift), lit(0))
        )

    shifts = lit([1 << power for power in range(31)])
    return bind_once(
        values,
        lambda arr: aggregate(
            F.filter(shifts, lambda shift: shift < size(arr)), arr, add_shifted
        ),
    )
