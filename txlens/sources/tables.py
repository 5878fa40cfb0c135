"""Input table schemas and readers with schema validation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from txlens.functions.months import to_utc_timestamp_ntz
from txlens.sources.stored import VersionedTable

Source = str | DataFrame

_CATALOG_NAME = re.compile(r"(\w+|`[^`]+`)(\.(\w+|`[^`]+`)){0,2}")


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class TableSpec:
    """An input table's name and schema. ``optional`` columns are required only by the jobs that read them."""

    name: str
    columns: dict[str, DataType]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The declared schema, with all columns nullable."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def path_in(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``<data_dir>/<name>.parquet``."""
        return self.read(spark, self.path_in(data_dir))

    def read(
        self,
        spark: SparkSession,
        source: Source,
        required_cols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Open a source and validate ``required_cols`` (by default, all but absent optional ones) without a scan.

        Compatible types are coerced to the declared types. Other columns pass through unchanged.
        """
        df = open_source(spark, source)
        dtypes = {field.name.lower(): field.dataType for field in df.schema}
        conversions = {}
        for name in required_cols or [
            name for name in self.columns if name in dtypes or name not in self.optional
        ]:
            if name not in dtypes:
                raise SchemaError(f"{self.name}: column '{name}' is missing")
            expected_type = self.columns[name].simpleString()
            actual_type = dtypes[name].simpleString()
            if actual_type != expected_type:
                conversions[name] = _coerce_column(
                    name, dtypes[name], self.columns[name]
                )
                if conversions[name] is None:
                    raise SchemaError(
                        f"{self.name}: column '{name}' is {actual_type}, expected {expected_type}"
                    )
        return df.withColumns(conversions) if conversions else df


def open_source(spark: SparkSession, source: Source) -> DataFrame:
    """Open a source given as a DataFrame, catalog table name, versioned table path or Parquet path."""
    if isinstance(source, DataFrame):
        return source
    source = str(source)
    if _CATALOG_NAME.fullmatch(source) and spark.catalog.tableExists(source):
        return spark.table(source)
    table = VersionedTable(spark, source)
    return table.read() if table.exists() else spark.read.parquet(source)


def _coerce_column(
    name: str, actual_type: DataType, expected_type: DataType
) -> Column | None:
    """Return an expression that makes the column compatible with ``expected_type``, or None if unsupported."""
    column = col(name)
    match expected_type, actual_type:
        case TimestampNTZType(), TimestampType():
            return to_utc_timestamp_ntz(name)
        case TimestampNTZType(), DateType():
            return column.cast(expected_type)
        case DecimalType(), DecimalType():
            return column
        case DecimalType(), NumericType():
            # Cast via string to preserve a float's printed digits. Only totals are reduced to two decimal places.
            as_string = column.cast("string")
            error = raise_error(
                concat(
                    lit(f"column '{name}' holds "),
                    as_string,
                    lit(", which is no amount"),
                )
            )
            return when(
                column.isNotNull(), coalesce(as_string.try_cast("decimal(28,8)"), error)
            )
        case IntegralType(), IntegralType():
            return column.cast(expected_type)
        case ArrayType(), ArrayType(elementType=NumericType()):
            return column.cast(expected_type)
    return None


_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_MOMENT = TimestampNTZType()
_LOGITS = ArrayType(DoubleType())

TRANSACTIONS = TableSpec(
    "bank_transactions",
    {
        "tx_id": _TEXT,
        "tx_date": _MOMENT,
        "description": _TEXT,
        "amount": DecimalType(18, 2),
        "rule_based_label": _TEXT,
        "account_id": _BIGINT,
        "loaded_at": _MOMENT,
    },
    optional=("tx_id", "account_id", "loaded_at"),
)
DECISIONS = TableSpec(
    "review_decisions",
    {
        "tx_id": _TEXT,
        "label_string": _TEXT,
        "decision_seq": _BIGINT,
        "decided_at": _MOMENT,
    },
)
EVAL_LOGITS = TableSpec(
    "eval_logits",
    {
        "tx_id": _TEXT,
        "run_id": _BIGINT,
        "epoch": _INT,
        "label_id": _INT,
        "logits": _LOGITS,
    },
)
SCORING_LOGITS = TableSpec(
    "scoring_logits", {"tx_id": _TEXT, "run_id": _BIGINT, "logits": _LOGITS}
)
RUN_LABELS = TableSpec(
    "run_labels", {"run_id": _BIGINT, "label_id": _INT, "label_string": _TEXT}
)
VOCABULARY = TableSpec("wordpiece_vocab", {"token_id": _BIGINT, "token": _TEXT})
PRETRAINED_MODELS = TableSpec(
    "pretrained_models", {"kind": _TEXT, "model_file": BinaryType()}
)
EXAMPLES = TableSpec("examples", {"tx_id": _TEXT, "label_string": _TEXT, "text": _TEXT})


def read_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Read transactions, validating the columns required for training and review."""
    return TRANSACTIONS.read(
        spark, source, ("tx_id", "rule_based_label", "description")
    )


def read_decisions(spark: SparkSession, source: Source) -> DataFrame:
    """Read review decisions, validating the columns required to apply them."""
    return DECISIONS.read(spark, source, ("tx_id", "label_string", "decision_seq"))
