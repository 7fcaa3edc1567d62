"""Live tables. Each ``keep_...`` function is a downstream updater that incrementally applies new silver changes.

A late or retracted call can delete rows as well as insert them, for example by removing a tower from the watchlist.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    row_number,
    to_date,
)

from callstrata.functions.clock import (
    HOUR,
    date_of,
    floor_to_slot,
    from_seconds,
    slots_between,
    to_seconds,
)
from callstrata.functions.rates import exceeds_drop_rate
from callstrata.operators.joins import join_dimension, anti_join_null_safe
from callstrata.operators.sieve import (
    PrefilterResult,
    prefilter_matching,
    prefilter_recent,
)
from callstrata.plans.refresh import (
    ChangeSet,
    PartitionUpdate,
    refresh_counts,
    keep_current,
    upsert,
)
from callstrata.reports.reliability import WATCHLIST_DAYS
from callstrata.reports.subscribers import (
    SESSION_GAP_SECONDS,
    broken_sessions,
    call_sessions,
    filter_with_subscriber_id,
)
from callstrata.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SILVER_CALLS,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
)
from callstrata.sources.scratch import materialise_with_metrics
from callstrata.sources.tables import Namespace, Table

ALLOWED_LATENESS_SECONDS = 4 * HOUR
QUARTER_HOUR = 900
ALERT_MIN_DROPS = 3

_DATE_PARTITION_COLUMNS = ("call_date",)
CLOSED_HOURS = Table(
    "closed_hours",
    schema(
        tower_id=TEXT,
        hour_start=TIMESTAMP_NTZ,
        calls=LONG,
        drops=LONG,
        late_calls=LONG,
        call_date=DATE,
    ),
    _DATE_PARTITION_COLUMNS,
)
LATE_CALLS = Table(
    "late_calls", schema(SILVER_CALLS, call_date=DATE), _DATE_PARTITION_COLUMNS
)

TOWER_DAYS = Table(
    "tower_days",
    schema(tower_id=TEXT, calls=LONG, drops=LONG, call_date=DATE),
    _DATE_PARTITION_COLUMNS,
)
WATCHLIST = Table(
    "live_watchlist",
    schema(
        tower_id=TEXT, days_above_5_pct=LONG, qualified_on=DATE, last_breach_on=DATE
    ),
)

QUARTER_HOURS = Table(
    "quarter_hours",
    schema(tower_id=TEXT, quarter=LONG, calls=LONG, drops=LONG, call_date=DATE),
    _DATE_PARTITION_COLUMNS,
)
DROP_ALERTS = Table(
    "drop_alerts",
    schema(
        tower_id=TEXT,
        span_start=TIMESTAMP_NTZ,
        calls=LONG,
        drops=LONG,
        drop_rate=DOUBLE,
        call_date=DATE,
    ),
    _DATE_PARTITION_COLUMNS,
)

_SESSION_SCHEMA = schema(
    subscriber_id=TEXT,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    calls=LONG,
    drops=LONG,
)
SESSIONS = Table("call_sessions", schema(_SESSION_SCHEMA, end_date=DATE), ("end_date",))
BROKEN_SESSIONS = Table(
    "broken_sessions",
    schema(_SESSION_SCHEMA, towers=LONG, end_date=DATE),
    ("end_date",),
)


def keep_closed_hours(namespace: Namespace) -> None:
    """Update each tower-hour's counts as of three hours after its end, and write later arrivals to ``late_calls``.

    Lateness is based on a call's ingestion time, never on processing time.
    """
    hour = floor_to_slot(to_seconds("start_time"), HOUR)
    is_late = col("_ingested_at") > from_seconds(hour + ALLOWED_LATENESS_SECONDS)
    keys = [col("tower_id"), from_seconds(hour).alias("hour_start")]
    refresh_counts(
        namespace,
        CLOSED_HOURS,
        keys,
        calls=~is_late,
        drops=~is_late & _is_drop(),
        late_calls=is_late,
    )

    def build_update(_: DataFrame, changes: ChangeSet) -> PartitionUpdate:
        late_changes = changes.calls.filter(is_late)
        inserts = late_changes.filter(col("sign") > 0).select(*LATE_CALLS.schema.names)
        return PartitionUpdate(
            lambda df: anti_join_null_safe(df, late_changes, ["call_id"]).unionByName(
                inserts
            ),
            _call_date_filter(changes.dates),
        )

    keep_current(
        namespace, LATE_CALLS, lambda calls: calls.filter(is_late), build_update
    )


def keep_watchlist(namespace: Namespace) -> None:
    """Update the watchlist of towers with more than ten breach days, with qualification and latest breach dates."""
    refresh_counts(
        namespace, TOWER_DAYS, [col("tower_id")], calls=lit(True), drops=_is_drop()
    )
    daily_counts = namespace.read(TOWER_DAYS)

    def build_update(_: DataFrame, changes: ChangeSet) -> PartitionUpdate:
        affected_towers = changes.calls.select("tower_id").distinct()
        return upsert(
            _build_watchlist(
                daily_counts.join(affected_towers, "tower_id", "left_semi")
            ),
            affected_towers,
        )

    keep_current(
        namespace, WATCHLIST, lambda _: _build_watchlist(daily_counts), build_update
    )


def keep_drop_alerts(namespace: Namespace) -> None:
    """Update tower alerts for one-hour windows (15-minute slide) with at least three drops and a drop rate over 5%."""
    quarter = floor_to_slot(to_seconds("start_time"), QUARTER_HOUR).alias("quarter")
    refresh_counts(
        namespace,
        QUARTER_HOURS,
        [col("tower_id"), quarter],
        calls=lit(True),
        drops=_is_drop(),
    )
    quarter_hours = namespace.read(QUARTER_HOURS)

    def build_update(_: DataFrame, changes: ChangeSet) -> PartitionUpdate:
        affected_windows = (
            _explode_sliding_windows(changes.calls.select("tower_id", quarter))
            .select("tower_id", "span_start")
            .distinct()
        )
        # A window containing a changed call may start on the previous day or end on the next.
        nearby_windows = _explode_sliding_windows(
            quarter_hours.filter(_call_date_filter(changes.dates, shifts=(-1, 0, 1)))
        )
        candidates = prefilter_matching(
            nearby_windows, affected_windows, affected_windows.columns
        ).suspects
        alerts = _build_drop_alerts(
            candidates.join(affected_windows, affected_windows.columns, "left_semi")
        )
        return upsert(
            alerts, affected_windows, _call_date_filter(changes.dates, shifts=(-1, 0))
        )

    keep_current(
        namespace,
        DROP_ALERTS,
        lambda _: _build_drop_alerts(_explode_sliding_windows(quarter_hours)),
        build_update,
    )


def keep_broken_sessions(namespace: Namespace) -> None:
    """Update all subscriber sessions, and store those interrupted by a dropped call in ``broken_sessions``.

    A changed call can only affect the sessions it could belong to and later ones, so only those are recomputed.
    This lets a late call merge two sessions and a retracted call split one.
    """

    def build_sessions_update(calls: DataFrame, changes: ChangeSet) -> PartitionUpdate:
        open_sessions = _OpenSessions(changes)
        session_starts = open_sessions.among(namespace.read(SESSIONS)).select(
            "subscriber_id", "session_start"
        )
        changed_starts = filter_with_subscriber_id(changes.calls).select(
            "subscriber_id", col("start_time").alias("session_start")
        )
        return open_sessions.replace_with(
            call_sessions(
                _calls_since(calls, session_starts.unionByName(changed_starts))
            )
        )

    def build_broken_sessions(calls: DataFrame) -> DataFrame:
        return broken_sessions(namespace.read(SESSIONS), calls)

    def build_broken_sessions_update(
        calls: DataFrame, changes: ChangeSet
    ) -> PartitionUpdate:
        open_sessions = _OpenSessions(changes)
        broken_df = open_sessions.among(namespace.read(SESSIONS)).filter(
            col("drops") > 0
        )
        return open_sessions.replace_with(
            broken_sessions(broken_df, _calls_since(calls, broken_df))
        )

    keep_current(
        namespace,
        SESSIONS,
        lambda calls: _with_end_date(call_sessions(calls)),
        build_sessions_update,
    )
    keep_current(
        namespace, BROKEN_SESSIONS, build_broken_sessions, build_broken_sessions_update
    )


class _OpenSessions:
    """The sessions a change set can affect: those not yet closed when a subscriber's earliest changed call starts."""

    def __init__(self, changes: ChangeSet):
        cutoff = from_seconds(to_seconds(F.min("start_time")) - SESSION_GAP_SECONDS)
        self._cutoffs = changes.calls.groupBy("subscriber_id").agg(
            cutoff.alias("cutoff")
        )
        self._partitions = col("end_date") >= date_sub(lit(changes.dates[0]), 1)
        self._is_open = coalesce(col("session_end") >= col("cutoff"), lit(False))

    def among(self, sessions: DataFrame) -> DataFrame:
        return self._select(
            self._sift(sessions.filter(self._partitions)).suspects, self._is_open
        )

    def replace_with(self, sessions: DataFrame) -> PartitionUpdate:
        def replace_open_sessions(existing_df: DataFrame) -> DataFrame:
            candidates, closed = self._sift(existing_df)
            return closed.unionByName(
                self._select(candidates, ~self._is_open)
            ).unionByName(_with_end_date(sessions))

        return PartitionUpdate(replace_open_sessions, self._partitions)

    def _sift(self, sessions: DataFrame) -> PrefilterResult:
        return prefilter_recent(
            sessions, "session_end", self._cutoffs, "cutoff", ["subscriber_id"]
        )

    def _select(self, sessions: DataFrame, condition: Column) -> DataFrame:
        return (
            join_dimension(sessions, self._cutoffs, "subscriber_id")
            .filter(condition)
            .drop("cutoff")
        )


def _calls_since(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each subscriber's calls at or after their earliest ``session_start``, pruning older date partitions."""
    cutoffs = sessions.groupBy("subscriber_id").agg(
        F.min("session_start").alias("since")
    )
    cutoffs, metrics = materialise_with_metrics(
        cutoffs, first_day=to_date(F.min("since"))
    )
    pruned_calls = calls.filter(col("call_date") >= lit(metrics["first_day"]))
    candidates = prefilter_recent(
        pruned_calls, "start_time", cutoffs, "since", ["subscriber_id"]
    ).suspects
    return join_dimension(candidates, cutoffs, "subscriber_id", "inner").filter(
        col("start_time") >= col("since")
    )


def _with_end_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("end_date", to_date("session_end"))


def _build_watchlist(daily_counts: DataFrame) -> DataFrame:
    breach_no = row_number().over(Window.partitionBy("tower_id").orderBy("call_date"))
    excess_breaches = (
        daily_counts.filter(exceeds_drop_rate())
        .withColumn("breach_no", breach_no)
        .filter(col("breach_no") > WATCHLIST_DAYS)
    )
    return excess_breaches.groupBy("tower_id").agg(
        F.max("breach_no").cast("long").alias("days_above_5_pct"),
        F.min("call_date").alias("qualified_on"),
        F.max("call_date").alias("last_breach_on"),
    )


def _explode_sliding_windows(quarter_hours: DataFrame) -> DataFrame:
    """Explode each quarter hour into the four sliding windows that contain it, with each window's start and date."""
    window_starts = slots_between(
        col("quarter") + QUARTER_HOUR - HOUR, "quarter", QUARTER_HOUR
    )
    return quarter_hours.withColumn("span", explode(window_starts)).withColumns(
        {"span_start": from_seconds("span"), "call_date": date_of("span")}
    )


def _build_drop_alerts(windowed_counts: DataFrame) -> DataFrame:
    window_totals = windowed_counts.groupBy("tower_id", "span_start", "call_date").agg(
        F.sum("calls").alias("calls"), F.sum("drops").alias("drops")
    )
    alerts = window_totals.filter(
        (col("drops") >= ALERT_MIN_DROPS) & exceeds_drop_rate()
    )
    return alerts.withColumn("drop_rate", col("drops") / col("calls"))


def _is_drop() -> Column:
    return col("is_dropped") == 1


def _call_date_filter(dates: list[date], shifts: tuple[int, ...] = (0,)) -> Column:
    return col("call_date").isin(
        sorted({day + timedelta(shift) for day in dates for shift in shifts})
    )


DOWNSTREAM_UPDATERS = {
    "closed_hours": keep_closed_hours,
    "watchlist": keep_watchlist,
    "drop_alerts": keep_drop_alerts,
    "broken_sessions": keep_broken_sessions,
}
