"""Update spend totals incrementally from additions and retractions, without rescanning historical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from txlens.functions.money import total_amount
from txlens.operators.spend import name_months


def aggregate_deltas(df: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate ``(month, category, amount)`` rows into deltas: additions, or retractions if ``sign`` is -1."""
    return name_months(
        df.groupBy("month", "category").agg(
            expr(f"{sign:d} * sum(amount) AS amount"),
            expr(f"{sign:d} * count(*) AS transactions"),
            expr(f"{sign:d} * count(amount) AS amounts"),
        )
    )


def add_up(deltas: DataFrame) -> DataFrame:
    """Sum deltas, including previous totals, per month and category, dropping groups with no transactions left.

    ``amounts`` counts the non-null amounts, so a total reverts to null once all of them have been retracted.
    """
    return (
        deltas.groupBy("timebucket", "category")
        .agg(
            when(F.sum("amounts") > 0, total_amount()).alias("amount"),
            F.sum("transactions").alias("transactions"),
            F.sum("amounts").alias("amounts"),
        )
        .where("transactions > 0")
    )
