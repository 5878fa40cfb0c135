"""Tests that results are unchanged after task retries and after shuffle files are lost with an executor."""

import pytest
from pyspark import TaskContext

from tests.support import assert_same_rows
from txlens.models import naive_bayes
from txlens.operators.examples import labelled_examples
from txlens.operators.ordering import number_rows, shuffle_rows
from txlens.operators.splits import train_test_split
from txlens.sources.tables import TRANSACTIONS

OPERATORS = {
    "numbering": lambda df: number_rows(df, ["tx_id"]),
    "shuffle": shuffle_rows,
    "split": train_test_split,
    "classifier": lambda df: naive_bayes.baseline_suggestions(df, df),
}


def inject_task_failure(df):
    """Fail each task's first attempt after it emits its rows. Retries reverse the row order within each batch."""

    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            yield batch[::-1] if is_retry else batch
        if not is_retry:
            raise ConnectionError("the executor is gone")

    return df.mapInArrow(fail_first_attempt, df.schema)


def simulate_shuffle_loss(spark):
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_deterministic_after_task_failure_and_shuffle_loss(
    spark, awkward_dir, settings, operator
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    examples_df = labelled_examples(TRANSACTIONS.load(spark, awkward_dir))
    expected = operator(examples_df).collect()
    retried_df = operator(inject_task_failure(examples_df))
    assert_same_rows(retried_df.collect(), expected)
    simulate_shuffle_loss(spark)
    assert_same_rows(retried_df.collect(), expected)
