"""Streaming jobs. Each stores a checkpoint in its namespace and resumes from it on restart.

Without a trigger ``interval`` such as ``"5 minutes"``, a job processes all available data and then stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callstrata.layers.bronze import bronze_from_feed
from callstrata.plans.merge import merge_delivery
from callstrata.plans.tables import BRONZE_CALL_FILES
from callstrata.sources.tables import Namespace, Table

BRONZE_STREAM = Table("bronze_call_stream", BRONZE_CALL_FILES.schema)

DownstreamUpdater = Callable[[Namespace], None]


def start_bronze(
    namespace: Namespace, bronze_rows: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of bronze rows to ``bronze_call_stream``. The file sink's log ensures exactly-once writes."""
    namespace.register(BRONZE_STREAM)
    writer = bronze_rows.writeStream.format(namespace.file_format).option(
        "path", namespace.path(BRONZE_STREAM)
    )
    return _start(writer, namespace, BRONZE_STREAM.name, interval)


def start_silver(
    namespace: Namespace,
    raw_calls: DataFrame,
    towers: DataFrame,
    followers: Sequence[DownstreamUpdater] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of raw calls into silver, then run the downstream updaters in ``followers``.

    Spark retries uncommitted batches. Processing is idempotent: replayed records are detected as duplicates,
    and each updater tracks its own progress.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_delivery(namespace, bronze_from_feed(batch_df), towers)
        for updater in followers:
            updater(namespace)

    return _start(
        raw_calls.writeStream.foreachBatch(process_batch), namespace, "silver", interval
    )


def _start(
    writer: DataStreamWriter, namespace: Namespace, name: str, interval: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{namespace.location}/checkpoints/{name}"
    ).start()
