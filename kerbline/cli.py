"""Command-line interface. Run `python -m kerbline`, or pass `kerbline/__main__.py` to spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.catalog import jobs
from kerbline.fields import REQUIRED_COLUMNS
from kerbline.operators.columns import MissingColumnsError, require_columns
from kerbline.plans.etl.validation import ValidationError
from kerbline.plans.warehouse.intake import MESSAGE_ORDER
from kerbline.plans.warehouse.store import Warehouse
from kerbline.session import get_session
from kerbline.sources import files
from kerbline.sources import files
from kerbline.sources.csv_files import scan_csv
from kerbline.sources.deliveries import build_lines_table
from kerbline.sources.map_files import read_map_xml
from kerbline.sources.tables import table_path, write_table
from kerbline.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic
from kerbline.streaming import consumer, dashboard, roads, totals
from kerbline.streaming.ingest import FileIngest
from kerbline.streaming.jobs import StreamJob
from kerbline.streaming.warehouse import WarehouseStreamLoader

# Tables that can be imported from CSV, mapped to (row number column, required column types).
CSV_INPUTS = {
    "accidents": ("seq", REQUIRED_COLUMNS),
    "road_points": (
        "point_id",
        {"road_name": "string", "latitude": "double", "longitude": "double"},
    ),
}

STREAM_JOBS: dict[str, Callable[[DataFrame, str], StreamJob]] = {
    "log": consumer.MessageLog,
    "decoded_rows": consumer.decoded_rows,
    "rejected_messages": consumer.rejected_messages,
    "first_deliveries": consumer.MessageDeduplicator,
    "current_rows": consumer.current_rows,
    "latest_messages": dashboard.LatestMessages,
    "live_summary": dashboard.LiveSummary,
    "delivery_summary": lambda messages, target: dashboard.LiveSummary(
        messages, target, order=MESSAGE_ORDER
    ),
    "running_panels": dashboard.running_panels,
    "daily_severity": totals.daily_severity,
    "feed_health": totals.feed_health,
    "daily_variety": totals.daily_variety,
    "field_types": totals.field_types,
    "road_episodes": roads.RoadEpisodes,
    "warehouse": lambda messages, target: WarehouseStreamLoader(
        messages,
        files.join(target, "feed"),
        Warehouse(messages.sparkSession, files.join(target, "warehouse")),
    ),
}

# Job parameters supplied by the session or by dedicated options rather than `--set`.
_NON_SETTING_PARAMS = ("spark", "data_dir", "output", "topic", "database")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in jobs().items():
            print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "describe":
        print(_describe_job(options.job))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        options.action(get_session(options.cores, dict(options.conf)), options)
    except (FileNotFoundError, MissingColumnsError, ValidationError) as error:
        raise SystemExit(f"kerbline: {error}") from error


def _describe_job(name: str) -> str:
    job = jobs()[name]
    settings = [
        f"  --set {parameter.name}={json.dumps(parameter.default)}"
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name not in _NON_SETTING_PARAMS
    ]
    return "\n".join(
        [
            inspect.getdoc(job),
            *(["", "Settings and their defaults:", *settings] if settings else []),
        ]
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: _parse_setting_value(text) for name, text in options.set}
    if options.output:
        job_kwargs["output"] = options.output
    elif "output" in parameters:
        raise SystemExit(f"{options.job} writes tables and needs --output")
    if options.kafka:
        job_kwargs["topic"] = KafkaTopic(spark, options.kafka, options.topic)
    if unknown_params := sorted(job_kwargs.keys() - parameters.keys()):
        raise SystemExit(f"{options.job} takes no {', '.join(unknown_params)}")
    if options.result and files.exists(spark, options.result):
        raise SystemExit(f"--result takes a new path, and {options.result} exists")
    result_df = job(spark, options.data, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
        result_df = spark.read.parquet(options.result)
    result_df.show(truncate=40)


def _import_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    row_number_col, column_types = CSV_INPUTS[options.table]
    df = scan_csv(spark, options.path, column_types, row_number_col, options.multi_line)
    write_table(
        require_columns(df, column_types, options.path),
        table_path(options.data, options.table),
    )


def _import_map(spark: SparkSession, options: argparse.Namespace) -> None:
    write_table(read_map_xml(spark, options.path), table_path(options.data, "ways"))


def _import_deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    write_table(
        build_lines_table(spark.read.text(options.path)),
        table_path(options.data, "accident_lines"),
    )


def _consume_topic(spark: SparkSession, options: argparse.Namespace) -> None:
    topic = (
        KafkaTopic(spark, options.kafka, options.topic)
        if options.kafka
        else FolderTopic(spark, options.topic)
    )
    STREAM_JOBS[options.job](topic.subscribe(), options.output).start(
        options.interval
    ).awaitTermination()


def _ingest_files(spark: SparkSession, options: argparse.Namespace) -> None:
    FileIngest(spark, options.inbox, options.output).start(
        options.interval
    ).awaitTermination()


def _parse_setting_value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Road accident data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_spark_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=help_text)
        command_parser.set_defaults(action=action)
        command_parser.add_argument(
            "--cores", type=int, help="run on this many local threads"
        )
        command_parser.add_argument(
            "--conf", **key_value_kwargs, help="a Spark setting"
        )
        return command_parser

    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does, writes and returns"
    )
    describe_parser.add_argument("job", choices=jobs(), metavar="JOB")

    run_parser = add_spark_command("run", _run_job, "run a job on a data folder")
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="the folder for the tables that the job writes"
    )
    run_parser.add_argument(
        "--result", help="also write the job's result here, as Parquet"
    )
    run_parser.add_argument(
        "--set", **key_value_kwargs, help="a parameter of the job, such as radius_m=60"
    )

    csv_parser = add_spark_command(
        "import-csv", _import_csv, "make an input table from header CSV"
    )
    csv_parser.add_argument("table", choices=CSV_INPUTS)
    csv_parser.add_argument(
        "path", help="a CSV file, or a folder of files with the same header"
    )
    csv_parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks inside fields"
    )
    map_parser = add_spark_command(
        "import-map", _import_map, "make the ways table from OpenStreetMap XML"
    )
    map_parser.add_argument("path", help="an extract, or a folder of extracts")
    deliveries_parser = add_spark_command(
        "import-deliveries",
        _import_deliveries,
        "make the accident_lines table from CSV files",
    )
    deliveries_parser.add_argument(
        "path", help="a folder of files whose headers may differ"
    )
    for subparser in (csv_parser, map_parser, deliveries_parser):
        subparser.add_argument(
            "--data", required=True, help="the folder for the input tables"
        )

    follow_parser = add_spark_command(
        "follow", _consume_topic, "run a streaming job on a message topic"
    )
    follow_parser.add_argument("job", choices=STREAM_JOBS)
    ingest_parser = add_spark_command(
        "ingest", _ingest_files, "ingest the accident CSV files that arrive in a folder"
    )
    ingest_parser.add_argument("inbox")

    for subparser in (run_parser, follow_parser):
        subparser.add_argument(
            "--kafka", metavar="SERVERS", help="use Kafka at these bootstrap servers"
        )
        subparser.add_argument(
            "--topic",
            default=DEFAULT_TOPIC,
            help="the Kafka topic, or the folder to follow",
        )
    for subparser in (follow_parser, ingest_parser):
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for the job's tables and checkpoint",
        )
        subparser.add_argument(
            "--interval",
            help="keep running, with a batch every interval, like '10 seconds'",
        )
    return parser
