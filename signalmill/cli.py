"""The command line: one command per job. ``python -m signalmill COMMAND --help`` lists its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from signalmill.ingest import queries as ingest_queries
from signalmill.ingest.duplicates import find_duplicate_files
from signalmill.ingest.publishing import publish_logs, publish_until_first_error
from signalmill.lake import queries as lake_queries
from signalmill.lake.backfill import backfill_status_hours
from signalmill.lake.compaction import TARGET_FILE_BYTES, compact_table
from signalmill.lake.history import roll_up_kpis, roll_up_mixed_kpis
from signalmill.lake.listing import list_lake, build_table_inventory
from signalmill.lake.retention import apply_retention
from signalmill.models import queries as model_queries
from signalmill.plans import queries as plan_queries
from signalmill.plans.analyst_sql import register_measurements, run_statement
from signalmill.plans.dashboard import refresh_all_dashboards, refresh_dashboard
from signalmill.plans.end_to_end import run_end_to_end
from signalmill.plans.exploration import explore_logs
from signalmill.plans.kpi_page import refresh_kpi_page
from signalmill.profiling import queries as profiling_queries
from signalmill.reports import queries as report_queries
from signalmill.schemas import BATCH_INTERVAL, LOG_HEADER, NULL_TOKENS
from signalmill.session import build_session
from signalmill.sources.catalog import crawl_lake
from signalmill.sources.csv_logs import read_numbered_lines
from signalmill.sources.topics import BATCH_BYTES, Topic, open_topic
from signalmill.streaming import queries as streaming_queries
from signalmill.streaming.intake import start_log_watcher
from signalmill.streaming.job import StreamJob
from signalmill.streaming.kpi_job import CLOCKS, run_kpi_job
from signalmill.streaming.monitors import MONITORS
from signalmill.streaming.redrive import redrive_dead_letters

logger = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

QUERY_MODULES = (
    ingest_queries,
    report_queries,
    profiling_queries,
    lake_queries,
    streaming_queries,
    model_queries,
    plan_queries,
)
QUERIES = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
DATA_HELP = "a folder with one NAME.parquet per table"
REQUIRED_OPTIONS = {
    "--daily": "the folder of the daily table",
    "--dead-letters": "the folder of the dead-letter table",
    "--folder": "a new folder for what the command writes",
    "--lake": "the lake's root folder",
    "--logs": "a CSV log, or a folder of them",
    "--measurements": "the archive of measurements",
    "--name": "the job's name, under which its progress is saved",
    "--skipped": "a new folder for the rows that cannot be published",
    "--statement": "a SELECT statement",
    "--table": "a lake table: its name if --lake is given, else its folder",
    "--topic": "a folder of messages, or kafka://HOST:PORT/NAME",
    "--work-folder": "where stream jobs keep their progress and their own tables",
}


def _get_trigger_interval(options: Options) -> timedelta | None:
    return None if options.catch_up else timedelta(seconds=options.interval)


def _open_topic_from_options(options: Options) -> Topic:
    return open_topic(options.topic, getattr(options, "batch_bytes", BATCH_BYTES))


def publish(spark: SparkSession, options: Options) -> DataFrame:
    """Publish CSV logs as messages, and count the rows skipped for each reason."""
    skipped = publish_logs(
        spark,
        options.logs,
        _open_topic_from_options(options),
        options.skipped,
        options.null_tokens,
    )
    return skipped.groupBy("reason").count()


def publish_strict(spark: SparkSession, options: Options) -> DataFrame:
    """Publish each CSV log up to its first bad number, and report how far it got."""
    lines = read_numbered_lines(spark, options.logs)
    return publish_until_first_error(
        lines, _open_topic_from_options(options), options.null_tokens
    )


def find_copies(spark: SparkSession, options: Options) -> DataFrame:
    """Find the CSV logs that were uploaded more than once."""
    return find_duplicate_files(read_numbered_lines(spark, options.logs))


def watch_logs(spark: SparkSession, options: Options) -> None:
    """Publish each CSV log that lands in a folder."""
    job = StreamJob(
        spark, options.name, options.work_folder, _get_trigger_interval(options)
    )
    start_log_watcher(
        job,
        options.logs,
        _open_topic_from_options(options),
        options.header,
        options.null_tokens,
    ).awaitTermination()


def stream(spark: SparkSession, options: Options) -> None:
    """Run the main stream job, which fills both KPI tables of the lake."""
    run_kpi_job(
        spark,
        options.name,
        _open_topic_from_options(options),
        options.lake,
        options.work_folder,
        interval=_get_trigger_interval(options),
        clock=options.clock,
        skip_backlog=options.skip_backlog,
    )


def monitor(spark: SparkSession, options: Options) -> None:
    """Run one of the other stream jobs."""
    chosen = MONITORS[options.kind]
    if chosen.history and not options.history:
        raise SystemExit(f"{options.kind} needs --history: {chosen.history}.")
    history = [spark.read.parquet(options.history)] if chosen.history else []
    job = StreamJob(
        spark, options.name, options.work_folder, _get_trigger_interval(options)
    )
    chosen.start(
        job, _open_topic_from_options(options).stream(spark), *history
    ).awaitTermination()


def monitor_results(spark: SparkSession, options: Options) -> DataFrame:
    """Report what a monitor has found so far. It may be running."""
    return MONITORS[options.kind].read(
        StreamJob(spark, options.name, options.work_folder)
    )


def redrive(spark: SparkSession, options: Options) -> None:
    """Repair the dead letters that only their form spoilt, and add them to the lake."""
    redrive_dead_letters(spark, options.dead_letters, options.lake)


def explore(spark: SparkSession, options: Options) -> DataFrame:
    """Profile CSV logs and report their KPIs."""
    return explore_logs(spark, options.logs, options.folder, options.null_tokens)


def end_to_end(spark: SparkSession, options: Options) -> DataFrame:
    """Take CSV logs through messages, the stream job and the lake to headline KPIs."""
    return run_end_to_end(
        spark, options.logs, options.folder, options.database, options.null_tokens
    )


def dashboard(spark: SparkSession, options: Options) -> None:
    """Store every panel of the dashboard for one lake table."""
    page = refresh_dashboard(
        spark, options.lake, options.table, options.x, options.y, options.lenient
    )
    page.write(options.folder)


def dashboards(spark: SparkSession, options: Options) -> DataFrame:
    """Store the dashboard of every lake table, and report their main figures."""
    return refresh_all_dashboards(
        spark,
        options.lake,
        options.folder,
        {table: (x, y) for table, x, y in options.axes},
    )


def kpi_page(spark: SparkSession, options: Options) -> None:
    """Store the management page: bars and a table for each KPI, scatter data and first rows."""
    refresh_kpi_page(spark, options.lake).write(options.folder)


def inventory(spark: SparkSession, options: Options) -> DataFrame:
    """List the lake's tables with their files, size and freshness."""
    return build_table_inventory(list_lake(spark, options.lake), prefix="")


def crawl(spark: SparkSession, options: Options) -> None:
    """Register the lake's tables in the catalog, or update them."""
    logger.info("Registered %s", crawl_lake(spark, options.lake, options.database))


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Crawl the lake, run a SQL query over its tables and store the answer."""
    crawl_lake(spark, options.lake, options.database)
    spark.catalog.setCurrentDatabase(options.database)
    if options.measurements:
        register_measurements(spark.read.parquet(options.measurements))
    return run_statement(spark, options.statement, options.folder)


def roll_up(spark: SparkSession, options: Options) -> DataFrame:
    """Report true means per carrier and postal code from a range of the operator table."""
    return (roll_up_mixed_kpis if options.mixed else roll_up_kpis)(
        spark, options.table, options.since, options.until
    )


def compact(spark: SparkSession, options: Options) -> DataFrame:
    """Merge the small files in each hourly folder of a lake table."""
    return compact_table(spark, options.table, options.target_bytes, options.before)


def backfill(spark: SparkSession, options: Options) -> None:
    """Recompute hours of the status table from archived measurements."""
    measurements = spark.read.parquet(options.measurements)
    hours = backfill_status_hours(
        measurements, options.table, options.since, options.until
    )
    logger.info("Wrote %d hourly folders", len(hours))


def retain(spark: SparkSession, options: Options) -> None:
    """Condense the status table's days before a cut-off into a daily table."""
    logger.info(
        "Condensed %d days",
        len(apply_retention(spark, options.table, options.daily, options.cutoff)),
    )


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the ready-made queries on a data folder."""
    where = {"folder": options.folder} if "folder" in options else {}
    return QUERIES[options.name](spark, options.data, **where)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. Times are ISO 8601, in UTC unless they name a zone."""
    parser = argparse.ArgumentParser(
        "signalmill", description="Mobile-network telemetry analytics on Spark."
    )
    parser.add_argument(
        "--output",
        help="store the command's result as a new Parquet table instead of showing it",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, *required: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for flag in required:
            command.add_argument(flag, required=True, help=REQUIRED_OPTIONS[flag])
        if "--logs" in required and run is not find_copies:
            command.add_argument(
                "--null-tokens",
                nargs="*",
                default=NULL_TOKENS,
                help="texts for a missing value",
            )
        return command

    def add_stream(run: Command, *required: str) -> argparse.ArgumentParser:
        command = add(run, "--name", "--work-folder", "--topic", *required)
        command.add_argument(
            "--interval",
            type=float,
            default=BATCH_INTERVAL.total_seconds(),
            help="in seconds",
        )
        command.add_argument(
            "--catch-up", action="store_true", help="end once the source is worked off"
        )
        command.add_argument(
            "--batch-bytes",
            type=int,
            default=BATCH_BYTES,
            help="how much of a backlog a batch takes",
        )
        return command

    add(publish, "--logs", "--topic", "--skipped")
    add(publish_strict, "--logs", "--topic")
    add(find_copies, "--logs")
    add_stream(watch_logs, "--logs").add_argument(
        "--header", default=LOG_HEADER, help="for logs without one"
    )
    command = add_stream(stream, "--lake")
    command.add_argument(
        "--clock", choices=CLOCKS, default="wall", help="what names the hourly folders"
    )
    command.add_argument(
        "--skip-backlog",
        action="store_true",
        help="on the first start, begin at the newest message",
    )
    command = add_stream(monitor)
    command.add_argument("kind", choices=MONITORS)
    command.add_argument(
        "--history",
        help="the status table for status-totals, the archive for weak-signal",
    )
    add(monitor_results, "--name", "--work-folder").add_argument(
        "kind", choices=MONITORS
    )
    add(redrive, "--dead-letters", "--lake")

    add(explore, "--logs", "--folder")
    command = add(dashboard, "--lake", "--table", "--folder")
    command.add_argument(
        "--x", help="the column to group the charts by; by default the first"
    )
    command.add_argument("--y", help="the numeric column to chart; by default the last")
    command.add_argument(
        "--lenient",
        action="store_true",
        help="skip damaged files and widen clashing types",
    )
    command = add(dashboards, "--lake", "--folder")
    command.add_argument(
        "--axes", nargs=3, action="append", default=[], metavar=("TABLE", "X", "Y")
    )
    add(kpi_page, "--lake", "--folder")
    add(inventory, "--lake")
    add(end_to_end, "--logs", "--folder").add_argument("--database", default="default")
    add(crawl, "--lake").add_argument("--database", default="default")
    command = add(sql, "--lake", "--statement", "--folder")
    command.add_argument("--database", default="default")
    command.add_argument(
        "--measurements", help="an archive to expose as network_metrics_table"
    )

    history = add(roll_up, "--table")
    history.add_argument(
        "--mixed",
        action="store_true",
        help="also report old rows that hold means without counts",
    )
    for command, required in (
        (history, False),
        (add(backfill, "--table", "--measurements"), True),
    ):
        command.add_argument(
            "--since", type=datetime.fromisoformat, required=required, help="inclusive"
        )
        command.add_argument(
            "--until", type=datetime.fromisoformat, required=required, help="exclusive"
        )
    command = add(compact, "--table")
    command.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    command.add_argument(
        "--before",
        type=datetime.fromisoformat,
        help="leave the folders from this time on alone",
    )
    add(retain, "--table", "--daily").add_argument(
        "--cutoff", type=date.fromisoformat, required=True
    )
    names = add(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in QUERIES.items():
        command = names.add_parser(name, help=function.__doc__)
        command.add_argument("--data", required=True, help=DATA_HELP)
        if "folder" in inspect.signature(function).parameters:
            command.add_argument("--folder", help=REQUIRED_OPTIONS["--folder"])
    return parser


def run_command(spark: SparkSession, options: Options) -> None:
    """Run a parsed command, and store or show its result if it has one."""
    result = options.run(spark, options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command line."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("signalmill").setLevel(logging.INFO)
    with build_session(f"signalmill {options.run.__name__}") as spark:
        run_command(spark, options)
