"""Run the call-record jobs from a scheduler or a shell."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, posexplode

from callstrata.catalogue import get_all_queries
from callstrata.functions.clock import DEFAULT_ZONE
from callstrata.models.risk import DropRiskModel, add_call_context
from callstrata.plans import warehouse
from callstrata.plans.dashboard import refresh_dashboard
from callstrata.plans.increment import (
    daily_increment,
    read_delivery,
    replace_tower_registry,
)
from callstrata.plans.merge import merge_delivery
from callstrata.plans.rebuild import RebuildSettings, daily_rebuild
from callstrata.plans.refresh import refresh_gold
from callstrata.plans.stages import Landing, read_by_header
from callstrata.plans.stored_reports import SCOPED_REPORTS, STORED_REPORTS, StoredLayers
from callstrata.plans.warehouse_history import sync_warehouse
from callstrata.schemas import RAW_CALLS, TOWER_CHANGES, TOWER_TEXT
from callstrata.session import build_session
from callstrata.sources.tables import Namespace, ensure_namespace
from callstrata.standins.calls import (
    LOAD_TEST_PATTERN,
    pseudorandom_int,
    pseudorandom_choice,
    generate_calls,
    plan_traffic,
)
from callstrata.standins.faults import render_raw_calls, inject_standard_faults
from callstrata.standins.towers import generate_towers
from callstrata.streaming.inbox import read_csv_call_stream, read_feed_stream
from callstrata.streaming.jobs import start_silver
from callstrata.streaming.live import DOWNSTREAM_UPDATERS

Arguments = argparse.Namespace


def generate(spark: SparkSession, arguments: Arguments) -> None:
    """Land a stand-in network with planted faults as CSV files."""
    cities = spark.range(1).select(posexplode(lit(arguments.cities)))
    towers = generate_towers(
        cities.selectExpr("pos + 1 AS ordinal", "col AS city"), arguments.towers
    )
    hourly_calls = col("capacity_channels") * LOAD_TEST_PATTERN.by_band(
        arguments.calls_per_channel
    )
    calls = generate_calls(
        plan_traffic(towers, arguments.first_day, arguments.last_day, hourly_calls),
        subscriber_id=format_string(
            "U%09d", pseudorandom_int("subscriber_id", arguments.subscribers)
        ),
        direction=pseudorandom_choice("direction", ("MO", "MT")),
        technology=pseudorandom_choice("technology", arguments.technologies),
    )
    landing = Landing(arguments.landing)
    records = inject_standard_faults(render_raw_calls(calls, "end_cause"))
    print({"towers": landing.land_towers(towers), "calls": landing.land_calls(records)})


def rebuild(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild bronze, silver, gold and the export from the landed CSV files, or resume a run that stopped."""
    expected = {layer: int(rows) for layer, rows in arguments.expect}
    folders = arguments.tables, arguments.landing, arguments.export
    settings = RebuildSettings(
        arguments.namespace,
        *folders,
        arguments.export_files,
        expected,
        arguments.time_zone,
    )
    print(daily_rebuild(spark, settings))


def increment(spark: SparkSession, arguments: Arguments) -> None:
    """Carry new call files and tower changes through bronze, silver and gold to the export, without a rebuild."""
    changes = (
        spark.read.schema(TOWER_CHANGES).parquet(arguments.tower_changes)
        if arguments.tower_changes
        else None
    )
    print(
        daily_increment(
            _namespace(spark, arguments), arguments.calls, changes, arguments.export
        )
    )


def merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a folder of newly delivered call files into silver and gold."""
    namespace = _namespace(spark, arguments)
    towers = StoredLayers(namespace).towers
    print(merge_delivery(namespace, read_delivery(namespace, arguments.calls), towers))
    refresh_gold(namespace, towers)


def recover(spark: SparkSession, arguments: Arguments) -> None:
    """Take over an updated tower register, and release the calls that waited for its new towers."""
    namespace = _namespace(spark, arguments)
    print(
        replace_tower_registry(
            namespace, read_by_header(spark, arguments.register, TOWER_TEXT)[0]
        )
    )
    refresh_gold(namespace, StoredLayers(namespace).towers)


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep silver, gold and chosen live tables current from the call files that arrive in a folder."""
    namespace = _namespace(spark, arguments)
    towers = StoredLayers(namespace).towers
    followers = [
        partial(refresh_gold, towers=towers),
        *(DOWNSTREAM_UPDATERS[name] for name in arguments.live),
    ]
    if arguments.parquet:
        arrivals = read_feed_stream(spark, arguments.inbox, RAW_CALLS)
    else:
        arrivals = read_csv_call_stream(
            spark, arguments.inbox, zone=namespace.zone, check_headers=True
        )
    start_silver(
        namespace, arrivals, towers, followers, arguments.interval
    ).awaitTermination()


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Hand stored gold over to a warehouse namespace and store the standard reports there."""
    gold = StoredLayers(_namespace(spark, arguments)).gold
    warehouse.publish(
        spark, gold, arguments.warehouse, arguments.warehouse_tables, arguments.staging
    ).show()


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Append the staged tower-hour files that were not loaded before to the warehouse table."""
    print(
        warehouse.StagedFileLoader(_namespace(spark, arguments)).load_folder(
            arguments.staging, arguments.abort_all
        )
    )


def sync(spark: SparkSession, arguments: Arguments) -> None:
    """Merge staged tower-hour files and an export of gold into the warehouse history, one row per tower-hour."""
    print(sync_warehouse(_namespace(spark, arguments), arguments.staging))


def train(spark: SparkSession, arguments: Arguments) -> None:
    """Learn the drop risk model from stored silver and save it in a new folder."""
    stored = StoredLayers(_namespace(spark, arguments))
    DropRiskModel.fit(add_call_context(stored.calls, stored.towers)).save(
        arguments.model
    )


def score(spark: SparkSession, arguments: Arguments) -> None:
    """Give every call in stored silver its drop risk under a saved model."""
    stored = StoredLayers(_namespace(spark, arguments))
    scored = DropRiskModel.load(spark, arguments.model).score(
        add_call_context(stored.calls, stored.towers)
    )
    _write_or_show(
        scored.select("call_id", "tower_id", "start_time", "is_dropped", "risk"),
        arguments,
    )


def dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Compute all dashboard panels from stored gold."""
    _write_or_show(
        refresh_dashboard(
            _namespace(spark, arguments), arguments.cities, arguments.towers
        ),
        arguments,
    )


def report(spark: SparkSession, arguments: Arguments) -> None:
    """Compute a report from the stored tables."""
    stored = StoredLayers(_namespace(spark, arguments))
    choice = (arguments.cities, arguments.towers)
    if arguments.name in SCOPED_REPORTS:
        _write_or_show(SCOPED_REPORTS[arguments.name](stored, *choice), arguments)
    elif choice == (None, None):
        _write_or_show(STORED_REPORTS[arguments.name](stored), arguments)
    else:
        raise SystemExit(
            f"only these reports take cities and towers: {', '.join(SCOPED_REPORTS)}"
        )


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run any report, model or job straight on a folder of input feeds, without a deployment."""
    _write_or_show(get_all_queries()[arguments.name](spark, arguments.data), arguments)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(build_session(arguments.master), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callstrata", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--tables", required=True, help="folder of the stored tables")
    stored.add_argument(
        "--namespace", default="callstrata", help="their namespace in the catalog"
    )
    stored.add_argument(
        "--time-zone",
        default=DEFAULT_ZONE,
        help="zone of the network's clock, for arrival times",
    )
    choice = argparse.ArgumentParser(add_help=False)
    choice.add_argument("--cities", nargs="*", help="by default all named cities")
    choice.add_argument(
        "--towers", nargs="*", help="by default all towers of those cities"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, rows are shown",
    )
    result.add_argument("--rows", type=int, default=50, help="how many rows to show")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        purpose = command.__doc__
        options = commands.add_parser(
            command.__name__, parents=shared, help=purpose, description=purpose
        )
        options.set_defaults(command=command)
        return options

    options = add(generate)
    options.add_argument(
        "--landing", required=True, help="folder whose towers/ and calls/ are replaced"
    )
    options.add_argument("--cities", nargs="+", required=True)
    options.add_argument("--towers", type=int, required=True)
    options.add_argument("--first-day", type=date.fromisoformat, required=True)
    options.add_argument("--last-day", type=date.fromisoformat, required=True)
    options.add_argument(
        "--calls-per-channel",
        type=int,
        nargs=3,
        required=True,
        metavar=("QUIET", "SHOULDER", "PEAK"),
    )
    options.add_argument("--subscribers", type=int, required=True)
    options.add_argument("--technologies", nargs="+", default=["3G", "4G", "5G"])

    options = add(rebuild, stored)
    options.add_argument(
        "--landing", required=True, help="folder with towers/ and calls/"
    )
    options.add_argument(
        "--export", required=True, help="folder that the gold CSV files replace"
    )
    options.add_argument(
        "--export-files", type=int, help="number of files; by default one per task"
    )
    options.add_argument(
        "--expect", nargs=2, action="append", default=[], metavar=("LAYER", "ROWS")
    )

    options = add(increment, stored)
    options.add_argument("--calls", help="folder of call CSV files")
    options.add_argument(
        "--tower-changes", help="Parquet file or folder of change records"
    )
    options.add_argument(
        "--export", required=True, help="folder that the gold CSV files replace"
    )

    add(merge, stored).add_argument(
        "--calls", required=True, help="folder of call CSV files"
    )
    add(recover, stored).add_argument(
        "--register", required=True, help="folder of tower CSV files"
    )

    options = add(stream, stored)
    options.add_argument(
        "--inbox", required=True, help="folder in which the call files arrive"
    )
    options.add_argument(
        "--parquet",
        action="store_true",
        help="they are parts of the call feed, not CSV files",
    )
    options.add_argument(
        "--live",
        nargs="+",
        choices=DOWNSTREAM_UPDATERS,
        default=[],
        help="further tables to keep",
    )
    options.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, the job ends when it has caught up",
    )

    options = add(publish, stored)
    options.add_argument(
        "--warehouse", default="callstrata_warehouse", help="the warehouse's namespace"
    )
    options.add_argument(
        "--warehouse-tables", required=True, help="folder of its tables"
    )
    options.add_argument(
        "--staging", required=True, help="folder that the staged CSV files replace"
    )

    options = add(load, stored)
    options.add_argument("--staging", required=True, help="folder of the staged files")
    options.add_argument(
        "--abort-all",
        action="store_true",
        help="load nothing if any file has a bad line",
    )

    add(sync, stored).add_argument(
        "--staging",
        required=True,
        help="folder of the staged files; gold goes to export/",
    )
    add(train, stored).add_argument(
        "--model", required=True, help="new folder for the model"
    )
    add(score, stored, result).add_argument(
        "--model", required=True, help="folder of the model"
    )
    add(dashboard, stored, choice, result)

    reports = [*STORED_REPORTS, *SCOPED_REPORTS]
    add(report, stored, choice, result).add_argument(
        "name", choices=reports, metavar="name", help=", ".join(reports)
    )

    options = add(query, result)
    options.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of the queries below",
    )
    options.add_argument("--data", required=True, help="folder of the input feeds")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name:26} {inspect.getdoc(function)}"
        for name, function in get_all_queries().items()
    )
    return parser


def _namespace(spark: SparkSession, arguments: Arguments) -> Namespace:
    return ensure_namespace(
        spark, arguments.namespace, arguments.tables, zone=arguments.time_zone
    )


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)
