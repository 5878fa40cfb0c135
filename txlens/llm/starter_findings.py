"""Synthetic labelled findings for bootstrapping a secret scanner until real labels are available.

Spark generates every value at random in a publicly known format. None has ever been a real credential.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, split

from txlens.llm.secret_features import COMMON_WORDS, CONTEXT_CHARS, TOKEN_PREFIXES

SECRET_NAMES = (
    "api_key",
    "apikey",
    "auth_token",
    "client_secret",
    "credential",
    "password",
    "pwd",
    "secret",
    "token",
)
NON_SECRET_NAMES = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "md5",
    "public_key",
    "request_id",
    "sha256",
    "uuid",
)
NEUTRAL_NAMES = (
    "class",
    "date",
    "file",
    "host",
    "name",
    "note",
    "title",
    "url",
    "value",
)
PATHS = ("", "forum", "web", "src/app.py", "deploy/run.sh", ".env", "config/prod.yaml")
EXAMPLE_PATHS = ("README.md", "docs/setup.md", "examples/demo.py", "tests/fixtures.py")


class _RandomSqlBuilder:
    """Builds SQL for random strings. Each random choice uses a separately salted hash of the row's ``id``."""

    def __init__(self) -> None:
        self._salts = count()

    def one_of(self, *expressions: str) -> str:
        return f"elt(1 + {self._below(len(expressions))}, {', '.join(expressions)})"

    def text(self, *choices: str) -> str:
        return self.one_of(*(f"'{choice}'" for choice in choices))

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return self._repeated(
            f"substr('{alphabet}', 1 + {self._below(len(alphabet), 'at')}, 1)",
            min_length,
            max_length,
            "''",
        )

    def words(
        self,
        min_words: int,
        max_words: int,
        separators: Sequence[str] = ("",),
        case: str = "lower",
    ) -> str:
        word = f"words[{self._below('size(words)', 'at')}]"
        # Truncate some words, since real identifiers contain abbreviations that aren't in any dictionary.
        word = f"{case}(if({self._below(3, 'at')} = 0, left({word}, 3), {word}))"
        return self._repeated(word, min_words, max_words, self.text(*separators))

    def either_case(self, expression: str) -> str:
        return self.one_of(expression, f"upper({expression})")

    def assignment(self, names: Sequence[str]) -> str:
        return (
            self.either_case(self.text(*names))
            + " || "
            + self.text(' = "', '="', "=", ": ", '": "', " = ")
        )

    def _repeated(
        self, element: str, min_count: int, max_count: int, separator: str
    ) -> str:
        length = f"{min_count} + {self._below(max_count - min_count + 1)}"
        return f"array_join(transform(sequence(1, {length}), at -> {element}), {separator})"

    def _below(self, upper_bound: int | str, index_expr: str = "0") -> str:
        return (
            f"int(pmod(xxhash64(id, {index_expr}, {next(self._salts)}), {upper_bound}))"
        )


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str] = (), num_rows: int = 6000
) -> DataFrame:
    """Generate ``(value, before, after, path, is_secret)`` rows. ``words`` extends the prose and identifier vocabulary."""
    builder = _RandomSqlBuilder()
    templates = _build_finding_templates(builder)
    cases = " ".join(
        f"WHEN {i} THEN named_struct('value', {value}, 'lead', {prefix}, 'path', {path}, 'is_secret', {is_secret})"
        for i, (value, prefix, path, is_secret) in enumerate(templates)
    )
    return (
        spark.range(num_rows)
        .withColumn("words", split(lit(" ".join(sorted({*COMMON_WORDS, *words}))), " "))
        .withColumn("finding", expr(f"CASE id % {len(templates)} {cases} END"))
        .selectExpr(
            "finding.value",
            f"right({builder.words(2, 6, [' '])} || ' ' || finding.lead, {CONTEXT_CHARS}) AS before",
            f"left(' ' || {builder.words(2, 6, [' '])}, {CONTEXT_CHARS}) AS after",
            "finding.path",
            "finding.is_secret",
        )
    )


def _build_finding_templates(
    builder: _RandomSqlBuilder,
) -> list[tuple[str, str, str, bool]]:
    """Return one template per finding type: SQL for the value, preceding text and path, plus the label."""
    alphanumeric = string.ascii_letters + string.digits
    hexadecimal = builder.either_case(builder.chars("0123456789abcdef", 24, 64))
    opaque_token = builder.chars(alphanumeric + "+/_-", 20, 64)
    uuid = "regexp_replace(md5(string(id)), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"
    random_token = builder.one_of(hexadecimal, hexadecimal, opaque_token, uuid)
    prefixed_secret = builder.one_of(
        f"{builder.text(*TOKEN_PREFIXES)} || {builder.chars(alphanumeric, 24, 48)}",
        f"'AKIA' || {builder.chars(string.ascii_uppercase + '234567', 16, 16)}",
        f"'-----BEGIN PRIVATE KEY----- ' || {builder.chars(alphanumeric + '+/', 60, 200)}",
    )
    password = builder.one_of(
        builder.chars(alphanumeric + "!#$%*", 8, 20),
        f"{builder.words(1, 1)} || {builder.chars('0123456789!', 3, 5)}",
    )
    identifier = builder.one_of(
        builder.words(1, 5, ["", "_", "-", ".", "/"]),
        builder.words(2, 5, case="initcap"),
        builder.words(2, 5, ["_"], "upper"),
    )
    masked = builder.one_of(*(builder.chars(char, 8, 40) for char in "xX*0"))
    placeholder = builder.one_of(identifier, f"'<' || {identifier} || '>'", masked)
    letters = builder.one_of(
        builder.words(4, 6), builder.chars(string.ascii_lowercase, 20, 32)
    )
    long_word = builder.one_of(letters, f"initcap({letters})", f"upper({letters})")
    number = builder.chars(string.digits * 3 + "-:.", 8, 32)

    any_path = builder.text(*PATHS, *PATHS, *EXAMPLE_PATHS)
    secret_name = builder.assignment(SECRET_NAMES)
    neutral_name = builder.one_of("''", builder.assignment(NEUTRAL_NAMES))
    non_secret_name = builder.one_of(
        builder.assignment(NON_SECRET_NAMES),
        f"{builder.text(*NON_SECRET_NAMES)} || ' '",
    )
    example_name = f"{builder.text('for example ', 'dummy ', 'fake ')} || {secret_name}"
    return [
        (random_token, secret_name, any_path, True),
        (builder.one_of(random_token, password), secret_name, any_path, True),
        (
            builder.one_of(opaque_token, password),
            builder.text("Authorization: Bearer ", "postgres://app:"),
            any_path,
            True,
        ),
        (prefixed_secret, builder.one_of(secret_name, neutral_name), any_path, True),
        (random_token, non_secret_name, any_path, False),
        (
            builder.one_of(hexadecimal, hexadecimal, uuid, number),
            neutral_name,
            any_path,
            False,
        ),
        (placeholder, secret_name, any_path, False),
        (builder.one_of(identifier, long_word), neutral_name, any_path, False),
        (random_token, example_name, builder.text(*EXAMPLE_PATHS), False),
    ]
