"""Count the rows of a Parquet table from footer metadata, without a full scan."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Spark treats a path containing any of these characters as a glob, which may match other files or none.
_WILDCARD = re.compile(r"[*?\[\]{}\\]")


def read_footer_row_count(df: DataFrame) -> int | None:
    """Return an unfiltered Parquet table's row count from its footers, or None if they cannot be used."""
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    files = [unquote(uri) for uri in df.inputFiles()]
    if not files or any(map(_WILDCARD.search, files)):
        return None
    source_options = getattr(
        spark._jvm, "scala.jdk.javaapi.CollectionConverters"
    ).asJava(plan.relation().options())
    options = {
        name: value
        for name, value in source_options.items()
        if name.lower() not in ("path", "paths")
    }
    # Aggregate pushdown requires the V2 reader. Enable it in a cloned session to leave the caller's config unchanged.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.sources.useV1SourceList", "")
    cloned_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return (
        cloned_session.read.schema(df.schema).options(**options).parquet(*files).count()
    )
