"""Data quality reports for the call feed: column profiles, duplicates, missing records and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    regexp_extract,
    row_number,
    struct,
    to_date,
    when,
)

from callstrata.functions.clock import (
    DAY,
    HOUR,
    floor_to_slot,
    from_seconds,
    to_seconds,
)
from callstrata.functions.parsing import ascii_lower, normalise_code
from callstrata.functions.rates import exceeds_drop_rate, percent
from callstrata.layers.silver import KNOWN_CAUSES
from callstrata.operators.joins import semi_join_null_safe
from callstrata.operators.ordinals import with_previous
from callstrata.schemas import CALL_TEXT

PUBLISH_HOUR = 6
NUMBERS_PER_WINDOW = 4_096

_NUMBERED_ID_PATTERN = r"(?s)\A(.+)-([0-9]{1,18})\z"


def field_profile(records: DataFrame) -> DataFrame:
    """Profile each string column: null count, distinct count, space-padded rows, maximum length and mode.

    All columns are profiled in one scan, and each distinct value is evaluated only once.
    """
    value, row_count = col("value"), col("rows")
    unpivoted = records.unpivot([], records.columns, "field", "value").withColumn(
        "rows", lit(1)
    )
    # Add an uncounted placeholder row per field so that every field is reported even for empty input.
    fields = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(records.columns)).alias("field")
    )
    unpivoted = unpivoted.unionByName(fields, allowMissingColumns=True)
    value_counts = unpivoted.groupBy("field", "value").agg(
        count(row_count).alias("rows")
    )
    is_padded = value.startswith(" ") | value.endswith(" ")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rarity"), value))
    )
    return value_counts.groupBy("field").agg(
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
        count(value).alias("distinct_values"),
        F.sum(when(is_padded, row_count).otherwise(0)).alias("padded_rows"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_rows"),
    )


def duplicate_audit(raw_calls: DataFrame) -> DataFrame:
    """Report duplicate call ids. A ``variants`` count above one means that the duplicates conflict."""
    duplicate_ids = raw_calls.groupBy("call_id").count().filter(col("count") > 1)
    return (
        semi_join_null_safe(raw_calls, duplicate_ids, ["call_id"])
        .groupBy("call_id")
        .agg(
            count("*").alias("copies"),
            count_distinct(struct(*CALL_TEXT.names[1:])).alias("variants"),
            count_distinct("source_file").alias("files"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def delivery_quality(bronze_calls: DataFrame, validated_calls: DataFrame) -> DataFrame:
    """Count each source file's records by outcome: duplicate, valid, rejected or unparseable start time only."""
    received_counts = bronze_calls.groupBy("_source_file").agg(
        count("*").alias("received")
    )
    deduplicated_counts = validated_calls.groupBy("_source_file").agg(
        count("*").alias("kept"),
        count_if("is_valid").alias("valid"),
        count("reasons").alias("rejected"),
    )
    return (
        received_counts.join(deduplicated_counts, "_source_file", "left")
        .fillna(0)
        .select(
            col("_source_file").alias("source_file"),
            "received",
            (col("received") - col("kept")).alias("repeats"),
            "valid",
            "rejected",
            (col("kept") - col("valid") - col("rejected")).alias("bad_start_only"),
        )
    )


def unknown_towers(validated_calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Report unregistered tower ids found in calls, with any registered id that differs only in case or spaces."""
    unregistered = (
        validated_calls.filter(~col("tower_known"))
        .groupBy("tower_id")
        .agg(
            count("*").alias("calls"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    normalised_id = normalise_code("tower_id").alias("spelling")
    registered = towers.groupBy(normalised_id).agg(
        F.min("tower_id").alias("likely_tower_id")
    )
    return (
        unregistered.select("*", normalised_id)
        .join(registered, "spelling", "left")
        .drop("spelling")
    )


def end_cause_breakdown(calls: DataFrame) -> DataFrame:
    """Count silver calls by end cause per start date, radio technology and direction."""
    cause = col("end_cause_clean")
    cause_counts = calls.groupBy(
        to_date("start_time").alias("call_date"), "technology", "direction"
    ).agg(
        count("*").alias("calls"),
        *[
            count_if(cause == known_cause).alias(known_cause.lower())
            for known_cause in KNOWN_CAUSES
        ],
        count_if(cause.isNull()).alias("no_cause"),
        count_if(~cause.isin(*KNOWN_CAUSES)).alias("other_cause"),
    )
    return cause_counts.withColumn("drop_rate_pct", percent("dropped"))


def gold_restatements(calls: DataFrame, publish_hour: int = PUBLISH_HOUR) -> DataFrame:
    """Return tower-days changed by late-arriving calls after first publication at ``publish_hour`` the next day."""
    published_at = from_seconds(
        floor_to_slot(to_seconds("start_time"), DAY) + DAY + publish_hour * HOUR
    )
    is_on_time = col("_ingested_at") <= published_at
    is_dropped = col("is_dropped") == 1
    tower_days = calls.groupBy(
        "tower_id", to_date("start_time").alias("call_date")
    ).agg(
        count_if(is_on_time).alias("first_calls"),
        count_if(is_on_time & is_dropped).alias("first_drops"),
        count("*").alias("final_calls"),
        count_if(is_dropped).alias("final_drops"),
    )
    breach_changed = exceeds_drop_rate(
        "first_drops", "first_calls"
    ) != exceeds_drop_rate("final_drops", "final_calls")
    return tower_days.filter(col("final_calls") > col("first_calls")).withColumn(
        "breach_changed", breach_changed
    )


def sequence_gaps(raw_calls: DataFrame) -> DataFrame:
    """Find gaps between each collector's delivered sequence numbers, with the source files before and after each.

    Call ids have the form ``<collector>-<sequence number>``, ignoring ASCII case; other ids are skipped. Numbers are
    first collapsed into contiguous ranges within blocks of a few thousand, so only range endpoints are compared.
    """
    collector, digits = (
        regexp_extract("call_id", _NUMBERED_ID_PATTERN, group) for group in (1, 2)
    )
    grouped_ids = raw_calls.groupBy(
        ascii_lower(collector).alias("collector"),
        digits.try_cast("long").alias("number"),
    )
    first_file = F.min(struct("ingested_at", "source_file"))["source_file"]
    first_deliveries = grouped_ids.agg(first_file.alias("file")).dropna(subset="number")

    seq_num = col("number")
    blocks = first_deliveries.withColumn(
        "block", seq_num - seq_num % NUMBERS_PER_WINDOW
    )
    range_id = seq_num - row_number().over(
        Window.partitionBy("collector", "block").orderBy("number")
    )
    ranges = (
        blocks.withColumn("stretch", range_id)
        .groupBy("collector", "block", "stretch")
        .agg(
            F.min(struct("number", "file")).alias("first"),
            F.max(struct("number", "file")).alias("last"),
        )
    )
    prev_end = col("before.number")
    next_start = col("first.number")
    gaps = with_previous(ranges, ["collector"], ["first"], {"before": "last"}).filter(
        next_start - prev_end > 1
    )
    return gaps.select(
        "collector",
        (prev_end + 1).alias("first_missing"),
        (next_start - 1).alias("last_missing"),
        (next_start - prev_end - 1).alias("missing_records"),
        col("before.file").alias("file_before"),
        col("first.file").alias("file_after"),
    )
