"""The corpus tables and their declared schemas."""

from pyspark.sql.types import IntegerType, LongType, StringType

from txlens.sources.tables import TableSpec

_TEXT, _BIGINT = StringType(), LongType()

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": _BIGINT,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _BIGINT,
    },
)
BENCHMARK = TableSpec("benchmark", {"item_id": _BIGINT, "text": _TEXT})
LABELS = TableSpec("labels", {"doc_id": _BIGINT, "quality": IntegerType()})
PAGES = TableSpec("pages", {"page_id": _BIGINT, "url": _TEXT, "html": _TEXT})
