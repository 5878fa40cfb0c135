"""Calendar month expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    substring_index,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
)


def truncate_to_month(date_col: str = "tx_date") -> Column:
    """Return the first day of the month as ``month``. Group by this and format after aggregating."""
    return trunc(to_date(date_col), "month").alias("month")


def format_month(month_col: str = "month") -> Column:
    """Format a month as a string like ``2022-01``, aliased to ``timebucket``."""
    return substring_index(col(month_col).cast("string"), "-", 2).alias("timebucket")


def to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp_col), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
