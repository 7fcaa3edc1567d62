"""Table definitions for each layer."""

from callstrata import schemas
from callstrata.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    array_of,
    schema,
)
from callstrata.sources.tables import BATCH_COLUMN, Table

BRONZE_TOWERS = Table("bronze_towers", schema(schemas.TOWER_TEXT, schemas.RUN_LINEAGE))
BRONZE_CALLS = Table("bronze_calls", schema(schemas.CALL_TEXT, schemas.RUN_LINEAGE))
BRONZE_CALL_FILES = Table(
    "bronze_call_files", schema(schemas.CALL_TEXT, schemas.FEED_LINEAGE)
)

# Data received between rebuilds, outside the landing folder. Retained permanently and included in every rebuild.
BRONZE_DELIVERIES = Table(
    "bronze_deliveries", schema(BRONZE_CALL_FILES.schema, kept_on=DATE), ("kept_on",)
)
BRONZE_TOWER_CHANGES = Table("bronze_tower_changes", schemas.TOWER_CHANGES)

SILVER_TOWERS = Table("silver_towers", schemas.SILVER_TOWERS)

_METADATA_SCHEMA = schema(_field_lengths=array_of(INT), batch_no=INT, call_date=DATE)
SILVER_CALLS = Table(
    "silver_calls",
    schema(schemas.SILVER_CALLS, _METADATA_SCHEMA),
    ("call_date",),
    folder="screened_calls/is_valid=true",
)

# Invalid records, stored with their raw text to allow revalidation and detection of later duplicates. Their
# call_date is null.
SILVER_QUARANTINE = Table(
    "silver_quarantine",
    schema(BRONZE_CALL_FILES.schema, _METADATA_SCHEMA, reasons=array_of(TEXT)),
    ("call_date",),
    folder="screened_calls/is_valid=false",
)

# The union of valid and quarantined calls: one record for every call id ever ingested.
_REJECT_DETAILS_SCHEMA = schema(
    start_ts=TEXT, duration_seconds=TEXT, end_cause=TEXT, reasons=array_of(TEXT)
)
SCREENED_CALLS = Table(
    "screened_calls",
    schema(SILVER_CALLS.schema, _REJECT_DETAILS_SCHEMA, is_valid=BOOLEAN),
    ("is_valid", "call_date"),
    parts=(SILVER_CALLS, SILVER_QUARANTINE),
)

SILVER_REJECTS = Table("silver_rejects", schema(schemas.SILVER_REJECTS, batch_no=INT))

# Records superseded by a later batch. ``stored_in`` is their original batch; call_date is null if they were quarantined.
SILVER_WITHDRAWN = Table(
    "silver_withdrawn",
    schema(schemas.SILVER_CALLS, call_date=DATE, stored_in=INT, batch_no=INT),
)

GOLD_TOWER_HOUR = Table("gold_tower_hour", schemas.GOLD, ("call_date",))
WAREHOUSE_TOWER_HOUR = Table(
    "warehouse_tower_hour", schema(schemas.GOLD, batch_no=INT), (BATCH_COLUMN,)
)

CURRENT_TOWERS = Table(
    "current_towers",
    schema(schemas.SILVER_TOWERS, last_change_id=LONG, last_changed_at=TIMESTAMP_NTZ),
)
