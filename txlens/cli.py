"""Command-line interface: ``python -m txlens <job> ...``.

Each job's arguments come from its function signature, and ``python -m txlens <job> --help`` shows its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txlens.plans import (
    backtests,
    datasets,
    importing,
    labelling,
    publishing,
    reports,
    review,
    runs,
    snapshots,
    training,
    transformers,
    validation,
)
from txlens.queries.catalogue import QUERIES
from txlens.session import build_session
from txlens.sources.tables import Source, open_source
from txlens.streaming import examples, monitors, reviews
from txlens.streaming.arrivals import TriggerConfig


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a report or analysis by name, with its default settings, on the tables in ``data_dir``."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; 'txlens query --help' lists them"
        )
    return QUERIES[name](spark, data_dir)


def show_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read a table, such as the current version of a job's output."""
    return open_source(spark, source)


JOBS: dict[str, Callable] = {
    "import": importing.import_transactions,
    "check": validation.check_transactions,
    "report": reports.spend_report,
    "chart": reports.export_spend_chart,
    "account-reports": reports.store_account_reports,
    "account-report": reports.read_account_report,
    "add-load": reports.apply_spend_increment,
    "labelled-snapshot": snapshots.labelled_snapshot,
    "unlabelled-snapshot": snapshots.unlabelled_snapshot,
    "refresh-snapshot": snapshots.refresh_labelled_snapshot,
    "export-splits": datasets.export_splits,
    "dataset": datasets.model_ready_dataset,
    "encode": datasets.encode_for_newest_model,
    "train": training.train_categoriser,
    "curve": training.training_curve,
    "tune": training.tune_weight_decay,
    "retrain": training.retrain_with_reviews,
    "record-run": runs.record_run,
    "cross-validate": backtests.cross_validate,
    "forward-test": backtests.forward_test,
    "train-head": transformers.train_encoder_head,
    "score-transformer": transformers.score_with_transformer,
    "suggest": labelling.suggest_categories,
    "cluster": labelling.cluster_unlabelled,
    "label": labelling.assisted_labelling,
    "session": labelling.start_review_session,
    "start-review": review.start_review,
    "queue": review.build_review_queue,
    "next": review.resume_review,
    "decide": review.record_decisions,
    "apply-reviews": review.apply_reviews,
    "publish": publishing.publish_labels,
    "stream-spend": monitors.stream_monthly_spend,
    "stream-unlabelled-rate": monitors.stream_unlabelled_rate,
    "stream-f1": monitors.stream_weighted_f1,
    "stream-route": examples.stream_route_examples,
    "stream-suggest": examples.stream_suggest_categories,
    "stream-decisions": reviews.stream_apply_decisions,
    "stream-reviewed-spend": reviews.stream_reviewed_spend,
    "query": run_query,
    "show": show_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. A batch job prints or writes its result; a streaming job runs until it terminates."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    num_rows = args.pop("rows")
    output_path = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txlens").setLevel(logging.INFO)
    spark = build_session(args.pop("master"))
    if "every" in args:
        args["pace"] = TriggerConfig(args.pop("every"), args.pop("max_files"))

    result = job(spark, **args)
    if isinstance(result, training.TrainingResult):
        result = result.metrics
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Keyword-only parameters take Python objects and are skipped."""
    parser = argparse.ArgumentParser(
        prog="txlens", description="Report on, categorise and label transactions."
    )
    parser.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows of a batch job's result to print",
    )
    parser.add_argument(
        "--output",
        help="write a batch job's whole result to this new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    query_help = "\n".join(
        f"  {name:34}{_get_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job).replace("``", ""),
            epilog=f"queries:\n{query_help}" if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_argument(subparser, parameter)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a required parameter as a positional argument, or an optional one as an option typed by its default."""
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    annotation = parameter.annotation
    if default is parameter.empty:
        arg_type = int if annotation.startswith("int") else str
        parser.add_argument(
            parameter.name,
            type=arg_type,
            nargs="+" if annotation.startswith("Sequence") else None,
        )
    elif isinstance(default, TriggerConfig):
        parser.add_argument(
            "--every", help="keep running, with a batch this often, like '1 minute'"
        )
        parser.add_argument("--max-files", type=int, help="the most files in one batch")
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            option,
            nargs="+",
            type=type(default[0]),
            default=default,
            help="default: %(default)s",
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            option, type=arg_type, default=default, help="default: %(default)s"
        )
