"""Declared schemas of the input feeds and of the bronze, silver and gold layers.

Call times are ``timestamp_ntz`` because the network uses a single wall clock with no time zone or daylight saving.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def array_of(element_type: DataType) -> ArrayType:
    """Return an array type with the given element type."""
    return ArrayType(element_type)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CALL_TEXT = schema(
    call_id=TEXT,
    subscriber_id=TEXT,
    tower_id=TEXT,
    start_ts=TEXT,
    duration_seconds=TEXT,
    end_cause=TEXT,
    direction=TEXT,
    technology=TEXT,
)
SITE = schema(tower_id=TEXT, site_name=TEXT, city=TEXT, district=TEXT)
TOWER_TEXT = schema(SITE, capacity_channels=TEXT, commissioned_on=TEXT)

RAW_CALLS = schema(CALL_TEXT, source_file=TEXT, ingested_at=TIMESTAMP_NTZ)
TOWER_CHANGES = schema(schema(change_id=LONG), TOWER_TEXT, changed_at=TIMESTAMP_NTZ)
CALL_LINES = schema(
    source_file=TEXT, line_no=LONG, line=TEXT, ingested_at=TIMESTAMP_NTZ
)
STAGED_LINES = schema(upload_id=LONG, file_name=TEXT, line_no=LONG, line=TEXT)

# Feeds record file arrival in the network's wall-clock time; folder ingestion records the run's absolute timestamp.
FEED_LINEAGE = schema(_source_file=TEXT, _ingested_at=TIMESTAMP_NTZ, _row_hash=TEXT)
RUN_LINEAGE = schema(_source_file=TEXT, _ingested_at=TIMESTAMP, _row_hash=TEXT)

SILVER_TOWERS = schema(SITE, capacity_channels=INT, commissioned_on=DATE)
SILVER_CALLS = schema(
    schema(
        call_id=TEXT,
        subscriber_id=TEXT,
        tower_id=TEXT,
        start_time=TIMESTAMP_NTZ,
        end_ts=TIMESTAMP_NTZ,
        duration_int=INT,
        end_cause_clean=TEXT,
        direction=TEXT,
        technology=TEXT,
        is_dropped=INT,
    ),
    FEED_LINEAGE,
)
SILVER_REJECTS = schema(call_id=TEXT, reason=TEXT)

GOLD = schema(
    SITE,
    capacity_channels=INT,
    call_date=DATE,
    hour_of_day=INT,
    calls=LONG,
    dropped_calls=LONG,
    drop_rate=DOUBLE,
    peak_concurrent=LONG,
    utilisation=DOUBLE,
    avg_duration_seconds=DOUBLE,
)
TOWER_HOUR = ["tower_id", "call_date", "hour_of_day"]
