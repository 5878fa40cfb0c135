"""Constants and predicates for a transaction's ``rule_based_label``."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# The fallback label used when no rule matches, and the categories in the spend report.
UNLABELLED = "Other"
REPORT_CATEGORIES = (
    "Groceries",
    "Takeaway/Fastfood",
    "Cafe",
    "Fuel",
    "Health/Pharmacy",
)


def is_labelled() -> Column:
    """Check whether a rule assigned a category. Labels match exactly; null is neither labelled nor unlabelled."""
    return col("rule_based_label") != UNLABELLED


def is_unlabelled() -> Column:
    """Check whether the rules were applied to the row and none matched."""
    return col("rule_based_label") == UNLABELLED
