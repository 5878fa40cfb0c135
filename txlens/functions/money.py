"""Exact decimal aggregates for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

TOTAL_TYPE = "decimal(28,2)"


def total_amount(condition: Column | None = None) -> Column:
    """Return the signed sum of ``amount``, optionally filtered by ``condition``. Null if there are no amounts."""
    amount = "amount" if condition is None else when(condition, col("amount"))
    return F.sum(amount).cast(TOTAL_TYPE)


def spend_measures() -> tuple[Column, Column]:
    """Return the aggregates shared by all spend reports: ``amount`` and ``transactions``."""
    return total_amount().alias("amount"), count("*").alias("transactions")
