"""End-to-end runs of each job on a folder of input feeds, with tables written to scratch space.

These show how the jobs fit together, and exercise them on real feeds without affecting a deployment.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, struct, when

from callstrata import schemas
from callstrata.layers import register as register_layer
from callstrata.layers.bronze import to_bronze
from callstrata.layers.gold import TOWER_ATTRIBUTES
from callstrata.layers.network import Network
from callstrata.layers.silver import explode_reject_reasons
from callstrata.plans import (
    dashboard,
    increment,
    merge,
    rebuild,
    register,
    stages,
    tables,
    warehouse,
)
from callstrata.plans.refresh import refresh_gold
from callstrata.plans.silver_store import read_committed
from callstrata.plans.stages import Landing
from callstrata.plans.warehouse_history import merge_lines, sync_warehouse, tower_hours
from callstrata.reports.dashboard import FilterSelection
from callstrata.reports.estimates import daily_reach_sketches, subscriber_reach
from callstrata.sources.csv_files import read_export
from callstrata.sources.feeds import feed_path, read_feed
from callstrata.sources.scratch import materialise, create_scratch_folder
from callstrata.sources.staged import build_load_report, parse_lines
from callstrata.sources.tables import BATCH_COLUMN, Namespace, create_scratch_namespace

# Default filter selections for the dashboard and its data explorer.
DASHBOARD_CITIES = ("Arvenmoor", "Belquay", "Dovrenné")
EXPLORER_CITIES = ("Belquay", "Cindrath")
EXPLORER_TOWERS = (
    "BS000001",
    "BS000006",
    "BS000007",
    "BS000008",
    "BS000011",
    "BS000012",
)


def daily_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feeds as CSV files (calls gzipped), run the full daily rebuild and read back its export."""
    namespace = create_scratch_namespace(spark)
    files = create_scratch_folder(spark, "files")
    landing = Landing(f"{files}/landing")
    landed_counts = {
        "bronze_towers": landing.land_towers(read_feed(spark, data_dir, "raw_towers")),
        "bronze_calls": landing.land_calls(
            read_feed(spark, data_dir, "raw_calls"), gzip=True
        ),
    }
    export_folder = f"{files}/export"
    rebuild.daily_rebuild(
        spark,
        rebuild.RebuildSettings(
            namespace.name,
            namespace.location,
            landing.folder,
            export_folder,
            expected=landed_counts,
        ),
    )
    return read_export(spark, export_folder, schemas.GOLD)


def daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, apply the tower changes and the next delivery, and return gold with a ``row_change`` column."""
    network = Network(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    namespace.overwrite(tables.BRONZE_TOWERS, to_bronze(network.feed("raw_towers")))
    stages.build_silver_towers(namespace, namespace.read(tables.BRONZE_TOWERS))
    merge.merge_delivery(namespace, network.bronze_calls, network.towers)
    refresh_gold(namespace, network.towers)
    traffic = struct(
        "calls", "dropped_calls", "peak_concurrent", "avg_duration_seconds"
    ).alias("traffic")
    tower = struct(*TOWER_ATTRIBUTES).alias("tower")
    before = materialise(
        namespace.read(tables.GOLD_TOWER_HOUR).select(
            *schemas.TOWER_HOUR, traffic, tower
        )
    )

    export_folder = f"{create_scratch_folder(spark, 'export')}/gold"
    increment.daily_increment(
        namespace,
        feed_path(data_dir, "call_lines"),
        network.feed("tower_changes"),
        export_folder,
    )
    row_change = (
        when(col("traffic").isNull(), "inserted")
        .when(traffic != col("traffic"), "calls_changed")
        .when(tower != col("tower"), "tower_changed")
        .otherwise("unchanged")
    )
    joined = namespace.read(tables.GOLD_TOWER_HOUR).join(
        before, schemas.TOWER_HOUR, "left"
    )
    return joined.select(*schemas.GOLD.names, row_change.alias("row_change"))


def bronze_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the calls as CSV files and ingest them as text, with lineage."""
    namespace = create_scratch_namespace(spark)
    landing = Landing(create_scratch_folder(spark, "landing"))
    landed_count = landing.land_calls(read_feed(spark, data_dir, "raw_calls"))
    return stages.ingest(
        namespace, tables.BRONZE_CALLS, landing.calls, landed_count
    ).rows


def bronze_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tower register as CSV files and ingest it as text, with lineage."""
    namespace = create_scratch_namespace(spark)
    landing = Landing(create_scratch_folder(spark, "landing"))
    landed_count = landing.land_towers(read_feed(spark, data_dir, "raw_towers"))
    return stages.ingest(
        namespace, tables.BRONZE_TOWERS, landing.towers, landed_count
    ).rows


def bronze_call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered call files into bronze, preserving every line."""
    namespace = create_scratch_namespace(spark)
    stages.ingest_call_lines(namespace, read_feed(spark, data_dir, "call_lines"))
    return namespace.read(tables.BRONZE_CALL_FILES)


def silver_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed tower register."""
    namespace = create_scratch_namespace(spark)
    stages.build_silver_towers(namespace, read_feed(spark, data_dir, "raw_towers"))
    return namespace.read(tables.SILVER_TOWERS)


def silver_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated, typed and valid calls, and quarantine the invalid ones."""
    return read_committed(_build_silver_namespace(Network(spark, data_dir))).select(
        *schemas.SILVER_CALLS.names
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row for each validation rule that a call fails."""
    rejects = explode_reject_reasons(Network(spark, data_dir).screened)
    return (
        create_scratch_namespace(spark).store(tables.SILVER_REJECTS.name, rejects).rows
    )


def gold_tower_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the call count, dropped calls, peak concurrency and utilisation per tower-hour."""
    return _build_gold_namespace(Network(spark, data_dir)).read(tables.GOLD_TOWER_HOUR)


def export_gold_csv(
    spark: SparkSession, data_dir: str, files: int | None = 1
) -> DataFrame:
    """Export the gold table as CSV, by default as a single file for manual upload, and read it back."""
    folder = f"{create_scratch_folder(spark, 'export')}/gold"
    stages.export_gold(_build_gold_namespace(Network(spark, data_dir)), folder, files)
    return read_export(spark, folder, schemas.GOLD)


def export_gold_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold table as one CSV part file per task, which scales to any size, and read it back."""
    return export_gold_csv(spark, data_dir, files=None)


def explore_scope(
    spark: SparkSession,
    data_dir: str,
    cities: FilterSelection = EXPLORER_CITIES,
    towers: FilterSelection = EXPLORER_TOWERS,
) -> DataFrame:
    """Return the data explorer's tower options and preview from the gold table."""
    return dashboard.explore_scope(
        _build_gold_namespace(Network(spark, data_dir)), cities, towers
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    cities: FilterSelection = DASHBOARD_CITIES,
    towers: FilterSelection = None,
) -> DataFrame:
    """Build all dashboard panels from the gold table."""
    return dashboard.refresh_dashboard(
        _build_gold_namespace(Network(spark, data_dir)), cities, towers
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold to a warehouse table, run reports on it and return the control totals."""
    namespace = create_scratch_namespace(spark)
    staging_folder = f"{create_scratch_folder(spark, 'staging')}/gold"
    return warehouse.publish(
        spark,
        Network(spark, data_dir).gold,
        namespace.name,
        namespace.location,
        staging_folder,
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid staged file into a new typed table, including duplicate uploads."""
    loader = warehouse.StagedFileLoader(create_scratch_namespace(spark))
    loader.recreate()
    loader.load_lines(read_feed(spark, data_dir, "staged_lines"), once_per_name=False)
    return loader.rows()


def warehouse_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file name once across three runs: the first half of the uploads, all uploads, then a rerun."""
    lines = read_feed(spark, data_dir, "staged_lines")
    median_upload_id = lines.agg(percentile_approx("upload_id", 0.5)).first()[0]
    loader = warehouse.StagedFileLoader(create_scratch_namespace(spark))
    for available_lines in (
        lines.filter(col("upload_id") <= lit(median_upload_id)),
        lines,
        lines,
    ):
        loader.load_lines(available_lines)
    return loader.rows()


def warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged files and then an export of gold into one table with a single row per tower-hour."""
    namespace = _build_gold_namespace(Network(spark, data_dir))
    merge_lines(namespace, read_feed(spark, data_dir, "staged_lines"))
    sync_warehouse(namespace, create_scratch_folder(spark, "staging"))
    return tower_hours(namespace)


def warehouse_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged file would load, with the reason for any failure."""
    return build_load_report(
        parse_lines(read_feed(spark, data_dir, "staged_lines"), schemas.GOLD)
    )


def merge_silver_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, merge the next delivery into it and return the updated table."""
    network = Network(spark, data_dir)
    namespace = _build_silver_namespace(network)
    merge.merge_delivery(namespace, network.delivery, network.towers)
    return read_committed(namespace).select(*schemas.SILVER_CALLS.names)


def refresh_gold_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, apply the next delivery and return the updated table with a ``previous_calls`` column."""
    network = Network(spark, data_dir)
    namespace = _build_silver_namespace(network)
    refresh_gold(namespace, network.towers)
    previous_calls = col("calls").alias("previous_calls")
    before = materialise(
        namespace.read(tables.GOLD_TOWER_HOUR).select(
            *schemas.TOWER_HOUR, previous_calls
        )
    )
    merge.merge_delivery(namespace, network.delivery, network.towers)
    refresh_gold(namespace, network.towers)
    joined = namespace.read(tables.GOLD_TOWER_HOUR).join(
        before, schemas.TOWER_HOUR, "left"
    )
    return joined.select(*schemas.GOLD.names, "previous_calls")


def recover_rejected_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then release the quarantined calls of towers since added by a change record."""
    network = Network(spark, data_dir)
    namespace = _build_silver_namespace(network)
    known_tower_ids = network.towers.select("tower_id").unionByName(
        network.tower_changes.select("tower_id")
    )
    recovered = merge.recover_rejected_calls(namespace, known_tower_ids)
    return (
        read_committed(namespace)
        .filter(col(BATCH_COLUMN) == recovered.batch)
        .select(*schemas.SILVER_CALLS.names)
    )


def upsert_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tower register and upsert all change records into it."""
    network = Network(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    register.init_current_towers(namespace, network.towers)
    register.apply_tower_changes(namespace, network.tower_changes)
    return namespace.read(tables.CURRENT_TOWERS).drop("last_changed_at")


def tower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the effective-dated history of every tower's attributes."""
    network = Network(spark, data_dir)
    history = register_layer.build_tower_history(network.towers, network.tower_changes)
    return create_scratch_namespace(spark).store("tower_history", history).rows


def approx_subscriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily subscriber sketches and use them to estimate reach per tower, city and day, and network-wide."""
    network = Network(spark, data_dir)
    sketches = create_scratch_namespace(spark).store(
        "daily_reach_sketches", daily_reach_sketches(network.calls)
    )
    return subscriber_reach(sketches.rows, network.towers)


def _build_silver_namespace(network: Network) -> Namespace:
    namespace = create_scratch_namespace(network.spark)
    stages.build_silver_calls(namespace, network.bronze_calls, network.towers)
    return namespace


def _build_gold_namespace(network: Network) -> Namespace:
    namespace = create_scratch_namespace(network.spark)
    stages.build_gold(namespace, network.calls, network.towers)
    return namespace
