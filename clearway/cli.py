"""Load accident exports, train the models, score reports and maintain the live map."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clearway.catalog import all_jobs
from clearway.models.fitted import MAX_BINS, FitSettings
from clearway.models.store import ModelStore, export_models, load_model
from clearway.operators.history import open_history_table
from clearway.operators.metrics import LABEL_COLUMNS
from clearway.plans.loading import load_by_name, load_exports, merge_exports
from clearway.plans.scoring import publish_source_reports
from clearway.plans.training import retrain, train_by_header, train_from_exports
from clearway.session import build_session
from clearway.sources.exports import (
    read_export_lines,
    stored_with_headers,
    stream_export_text,
)
from clearway.sources.foreign import read_csv, stream_json_reports
from clearway.sources.schemas import REPORT_SCHEMA
from clearway.sources.sinks import RETAINED_VERSIONS, SnapshotTable
from clearway.sources.tables import file_stream, save_table, table_path
from clearway.sources.topics import open_topic
from clearway.streaming.consumer import DEFAULT_CONSUMER, ConsumerService
from clearway.streaming.ingest import ExportLoader, ExportMerger
from clearway.streaming.job import POLL_INTERVAL, StreamJob
from clearway.streaming.scorer import ReloadingScoringService, ScoringService


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a data directory, show the result and optionally save it."""
    job = all_jobs()[args.job]
    _, _, *optional_params = inspect.signature(job).parameters
    options = {
        name: _get_fit_settings(args) if name == "settings" else args.output
        for name in optional_params
    }
    result_df = job(spark, args.data_dir, **options)
    if args.output:
        result_df = save_table(result_df, args.output, args.job)
    result_df.show(args.rows)


def _get_fit_settings(args: Namespace) -> FitSettings:
    return FitSettings(args.max_bins, args.fit_partitions)


def _preview_csv(spark: SparkSession, args: Namespace) -> None:
    """Show the size, inferred schema and first rows of well-formed CSV files."""
    df = read_csv(spark, args.csv_dir, infer_types=True)
    print(f"{df.count()} rows, {len(df.columns)} columns")
    df.printSchema()
    df.show(args.rows)


def _load_history(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the history table in a data directory with CSV exports."""
    load = load_by_name if args.by_name else load_exports
    load(spark, args.csv_dir, args.data_dir)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV exports into an existing history table."""
    history = open_history_table(spark, args.data_dir)
    merge_exports(history, read_export_lines(spark, args.csv_dir), args.data_dir)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Append or upsert CSV exports into a history table as they land in a directory."""
    job = (ExportMerger if args.merge else ExportLoader)(spark, args.output_dir)
    _run_stream(job, stream_export_text(spark, args.csv_dir), args)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of a table that its retained versions no longer need."""
    table = SnapshotTable(
        spark, table_path(args.data_dir, args.table), kept_versions=args.keep
    )
    for path in table.superseded().values():
        print(path)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save both models directly from CSV exports, and show their evaluation metrics."""
    train = train_by_header if args.by_name else train_from_exports
    train(
        spark, args.csv_dir, args.model_dir, args.hold_out, _get_fit_settings(args)
    ).show()


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train and save both models from the history table in a data directory."""
    retrain(
        spark, args.data_dir, ModelStore(spark, args.model_dir), _get_fit_settings(args)
    )


def _import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a saved Spark ML pipeline, or a forest in table form, as the current model."""
    model = load_model(spark, args.source_dir, args.name)
    ModelStore(spark, args.model_dir).save({args.name: model})


def _export_models(spark: SparkSession, args: Namespace) -> None:
    """Export the current models to the two model tables that the batch jobs read."""
    export_models(spark, ModelStore(spark, args.model_dir).load(), args.data_dir)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score reports as they land in a directory, and publish a message for each."""
    store = ModelStore(spark, args.model_dir)
    topic = open_topic(spark, args.topic)
    options = args.output_dir, topic, args.aligned, args.in_order
    if args.follow_models:
        service = ReloadingScoringService(spark, store, *options)
    else:
        service = ScoringService(spark, store.load(), *options)
    if args.format == "json":
        _run_stream(service, stream_json_reports(spark, args.report_dir), args)
    else:
        _run_stream(
            service,
            file_stream(spark).schema(REPORT_SCHEMA).parquet(args.report_dir),
            args,
        )


def _score_csv(spark: SparkSession, args: Namespace) -> None:
    """Score CSV reports that use the source column names, with or without IDs."""
    models = ModelStore(spark, args.model_dir).load()
    topic = open_topic(spark, args.topic)
    with stored_with_headers(read_export_lines(spark, args.csv_dir)) as (
        lines,
        headers,
    ):
        publish_source_reports(lines, headers, models, topic, args.output_dir)


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic to update the map, event log and dead-letter tables."""
    service = ConsumerService(spark, args.output_dir, args.name)
    _run_stream(service, open_topic(spark, args.topic).subscribe(args.name), args)


def _show_map(spark: SparkSession, args: Namespace) -> None:
    """Show the markers and the event log that a consumer has stored."""
    service = ConsumerService(spark, args.output_dir, args.name)
    service.map.result().show(args.rows)
    service.log.result().orderBy("entry_no").show(args.rows, truncate=False)


def _run_stream(job: StreamJob, source_df: DataFrame, args: Namespace) -> None:
    if args.once:
        job.catch_up(source_df)
    else:
        job.run_forever(source_df, args.every)


_ARGUMENTS = {
    "csv_dir": {"help": "folder of CSV exports"},
    "data_dir": {"help": "folder of tables"},
    "model_dir": {"help": "folder of saved models"},
    "output_dir": {"help": "folder for the stream's tables and checkpoint"},
    "report_dir": {"help": "folder in which report files land"},
    "source_dir": {"help": "folder of the model to import"},
    "table": {"help": "name of a table"},
    "topic": {"help": "a shared folder, or kafka://host:port/name"},
    "name": {"choices": list(LABEL_COLUMNS)},
    "--aligned": {
        "action": "store_true",
        "help": "derive the inputs by the rules of training",
    },
    "--by-name": {"action": "store_true", "help": "match columns by header name"},
    "--every": {
        "default": POLL_INTERVAL,
        "help": "how often to look for input (%(default)s)",
    },
    "--fit-partitions": {
        "type": int,
        "help": "partitions to fit in; by default by row count",
    },
    "--follow-models": {"action": "store_true", "help": "switch to newly saved models"},
    "--format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--hold-out": {
        "action": "store_true",
        "help": "don't learn from the measured rows",
    },
    "--in-order": {
        "action": "store_true",
        "help": "sort each batch by arrival before sending",
    },
    "--keep": {
        "type": int,
        "default": RETAINED_VERSIONS,
        "help": "versions to keep (%(default)s)",
    },
    "--max-bins": {
        "type": int,
        "default": MAX_BINS,
        "help": "bins of a forest (%(default)s)",
    },
    "--merge": {
        "action": "store_true",
        "help": "upsert by accident id instead of appending",
    },
    "--name": {
        "default": DEFAULT_CONSUMER,
        "help": "the consumer's name (%(default)s)",
    },
    "--once": {"action": "store_true", "help": "stop after catching up"},
    "--output": {"help": "folder for the result and for the job's own tables"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}
_STREAMING_OPTIONS = ("--every", "--once")
_FIT_OPTIONS = ("--max-bins", "--fit-partitions")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clearway", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    add_command("preview", _preview_csv, "csv_dir", "--rows")
    add_command("load", _load_history, "csv_dir", "data_dir", "--by-name")
    add_command("merge", _merge, "csv_dir", "data_dir")
    add_command(
        "watch", _watch, "csv_dir", "output_dir", "--merge", *_STREAMING_OPTIONS
    )
    add_command("superseded", _superseded, "data_dir", "table", "--keep")
    add_command(
        "train",
        _train,
        "csv_dir",
        "model_dir",
        "--by-name",
        "--hold-out",
        *_FIT_OPTIONS,
    )
    add_command("retrain", _retrain, "data_dir", "model_dir", *_FIT_OPTIONS)
    add_command("import-model", _import_model, "name", "source_dir", "model_dir")
    add_command("export-models", _export_models, "model_dir", "data_dir")
    scoring_options = (
        "--format",
        "--follow-models",
        "--aligned",
        "--in-order",
        *_STREAMING_OPTIONS,
    )
    add_command(
        "score",
        _score,
        "model_dir",
        "report_dir",
        "topic",
        "output_dir",
        *scoring_options,
    )
    add_command("score-csv", _score_csv, "model_dir", "csv_dir", "topic", "output_dir")
    add_command(
        "consume", _consume, "topic", "output_dir", "--name", *_STREAMING_OPTIONS
    )
    add_command("show-map", _show_map, "output_dir", "--name", "--rows")

    jobs = all_jobs()
    run_parser = add_command(
        "run", _run_job, "data_dir", "--output", "--rows", *_FIT_OPTIONS
    )
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of those listed below"
    )
    run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    run_parser.epilog = "\n".join(summaries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clearway").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
