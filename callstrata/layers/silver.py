"""Silver layer: one typed, validated record per call id, plus reject reasons for invalid records.

Deduplication runs before validation. Only the first record of each call id is validated, so a later
correction neither replaces a valid call nor reinstates a rejected one.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    octet_length,
    split,
    struct,
    timestamp_add,
    when,
)

from callstrata.functions.parsing import normalise_code, parse
from callstrata.layers.bronze import pack_row_hash, unpack_row_hash
from callstrata.operators.dedupe import dedupe_first
from callstrata.operators.joins import join_dimension
from callstrata.operators.sieve import prefilter_matching, prefilter_duplicates
from callstrata.schemas import (
    CALL_TEXT,
    DATE,
    INT,
    SILVER_CALLS,
    SILVER_TOWERS,
    TIMESTAMP_NTZ,
)

MAX_DURATION_SECONDS = 7200
DROPPED = "DROPPED"
KNOWN_CAUSES = ("NORMAL", DROPPED, "BUSY", "NO_ANSWER")
UNKNOWN_TOWER = "unknown_tower"

# Deduplication keeps the first record per call id, in ascending order of these columns.
DEDUPE_ORDER = ["_ingested_at", "_row_hash", "_field_lengths", "_source_file"]

Rules = Mapping[str, Column]


def cast_tower_columns(towers: DataFrame) -> DataFrame:
    """Cast the tower capacity and commissioning date. Unparseable values become null."""
    return towers.withColumns(
        {
            "capacity_channels": parse("capacity_channels", INT),
            "commissioned_on": parse("commissioned_on", DATE),
        }
    )


def silver_towers(towers: DataFrame) -> DataFrame:
    """Return the typed tower dimension without lineage columns. No tower is rejected."""
    return cast_tower_columns(towers).select(*SILVER_TOWERS.names)


def add_field_lengths(records: DataFrame) -> DataFrame:
    """Add ``_field_lengths``, a tie-breaker that sorts records with equal hashes as their raw fields would.

    Equal hashes imply equal concatenated text. At the first field where two such records differ, one value is null
    or a prefix of the other, so lengths determine the order. They are far cheaper to shuffle and store than raw text.
    """
    return records.withColumn(
        "_field_lengths", array(*[octet_length(name) for name in CALL_TEXT.names[1:]])
    )


def deduplicate_calls(bronze_calls: DataFrame) -> DataFrame:
    """Return the first record for each call id. All null ids are treated as one id."""
    unique, deduplicated = _split_and_deduplicate(bronze_calls)
    return unique.unionByName(deduplicated)


def type_calls(records: DataFrame) -> DataFrame:
    """Add ``duration_int`` and ``start_time``. Unparseable values become null."""
    typed = struct(
        parse("duration_seconds", INT).alias("duration_int"),
        parse("start_ts", TIMESTAMP_NTZ).alias("start_time"),
    )
    # With plain columns, the parse expressions would be copied into every validation filter and re-evaluated.
    return records.select("*", inline(array(typed)))


def add_end_time(calls: DataFrame) -> DataFrame:
    """Add ``end_ts``, the exclusive end time of the call."""
    return calls.withColumn(
        "end_ts", timestamp_add("SECOND", "duration_int", "start_time")
    )


def normalise_cause(calls: DataFrame) -> DataFrame:
    """Add ``end_cause_clean``. Any cause is accepted; known causes skip the expensive Unicode case mapping."""
    cause = col("end_cause")
    normalised = when(cause.isin(*KNOWN_CAUSES), cause).otherwise(normalise_code(cause))
    return calls.withColumn("end_cause_clean", normalised)


def flag_dropped(calls: DataFrame, cause: str = DROPPED) -> DataFrame:
    """Add ``is_dropped``: 1 or 0, or null if the call has no cause."""
    return calls.withColumn("is_dropped", (col("end_cause_clean") == cause).cast("int"))


def flag_known_tower(calls: DataFrame, towers: DataFrame | None) -> DataFrame:
    """Add ``tower_known``. Ids must match exactly, and duplicate towers do not fan out the join.

    If ``towers`` is None, every call passes. This is for callers that join the dimension later, on far fewer rows.
    """
    if towers is None:
        return calls.withColumn("tower_known", lit(True))
    known_towers = towers.select("tower_id", lit(True).alias("tower_known")).distinct()
    return join_dimension(calls, known_towers, "tower_id").fillna(
        {"tower_known": False}
    )


def validation_rules(
    shortest: int = 0, longest: int = MAX_DURATION_SECONDS
) -> dict[str, Column]:
    """Return the default rules as a mapping from reject reason to failure condition.

    An unparseable start time excludes a call from silver but has no reject reason. To report it, add
    ``"start_unreadable": F.col("start_time").isNull()``.
    """
    duration = col("duration_int")
    return {
        "duration_not_numeric": duration.isNull(),
        "duration_out_of_range": ~duration.between(shortest, longest),
        UNKNOWN_TOWER: ~col("tower_known"),
    }


def validate_calls(
    records: DataFrame, towers: DataFrame | None, rules: Rules | None = None
) -> DataFrame:
    """Add the typed columns, the reject ``reasons`` (null if there are none) and ``is_valid``."""
    typed = (
        records.transform(type_calls)
        .transform(flag_known_tower, towers)
        .transform(add_end_time)
        .transform(normalise_cause)
        .transform(flag_dropped)
    )
    rules = validation_rules() if rules is None else rules
    violations = [when(condition, reason) for reason, condition in rules.items()] or [
        lit(None)
    ]
    is_rejected = coalesce(*violations).isNotNull()
    validation_columns = {
        "reasons": when(is_rejected, split(concat_ws("\n", *violations), "\n")),
        "is_valid": ~is_rejected & col("start_time").isNotNull(),
    }
    return typed.withColumns(validation_columns)


def deduplicate_and_validate_calls(
    bronze_calls: DataFrame, towers: DataFrame | None, rules: Rules | None = None
) -> DataFrame:
    """Return one record per call id with its validation result. Silver, rejects and quarantine derive from these."""
    unique, deduplicated = (
        validate_calls(records, towers, rules)
        for records in _split_and_deduplicate(bronze_calls)
    )
    return unique.unionByName(deduplicated)


def find_quarantine_candidates(
    bronze_calls: DataFrame, towers: DataFrame | None, rules: Rules | None = None
) -> DataFrame:
    """Return all records of call ids that have an invalid record, plus those of a few false-positive ids.

    No other id can be quarantined, so these records yield the full quarantine without counting every id.
    """
    invalid = validate_calls(bronze_calls, towers, rules).filter(~col("is_valid"))
    return prefilter_matching(bronze_calls, invalid, ["call_id"]).suspects


def filter_valid_calls(validated: DataFrame) -> DataFrame:
    """Return the valid records, projected to the silver schema."""
    return validated.filter("is_valid").select(*SILVER_CALLS.names)


def explode_reject_reasons(validated: DataFrame) -> DataFrame:
    """Return one (``call_id``, ``reason``) row per rule violation."""
    return validated.select("call_id", explode("reasons").alias("reason"))


def _split_and_deduplicate(bronze_calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records with known-unique ids, which skip the sort and shuffle, and the deduplicated remainder."""
    candidates, unique = map(
        add_field_lengths, prefilter_duplicates(bronze_calls, ["call_id"])
    )
    return unique, unpack_row_hash(
        dedupe_first(pack_row_hash(candidates), ["call_id"], DEDUPE_ORDER)
    )
