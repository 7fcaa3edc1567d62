"""Materialise intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from callstrata.session import session_setting
from callstrata.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_temp_folder(spark, label).path


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, delete the scratch tables created by ``materialise`` within this context or decorated job.

    Use this for jobs that persist their results elsewhere, to keep storage bounded in long-running streams.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialise its result and then delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_cleanup_stack = _cleanup_stack.get()
        with short_lived_steps():
            return _write_scratch_table(job(*args, **kwargs), outer_cleanup_stack)

    return wrapper


def materialise(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table with the given writer ``options`` and read it back.

    This computes the DataFrame once and truncates its lineage. Downstream steps benefit from column
    pruning, and the planner has accurate size statistics when deciding whether to broadcast.
    """
    return _write_scratch_table(rows, _cleanup_stack.get(), options)


def materialise_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialised_df, observation.get


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``rows`` and return the result with its row count."""
    materialised_df, metrics = materialise_with_metrics(rows, rows_written=count("*"))
    return materialised_df, metrics["rows_written"]


def _write_scratch_table(
    rows: DataFrame,
    cleanup_stack: ExitStack | None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a scratch table and read it back. Its shuffle files are no longer needed, so Spark deletes them eagerly."""
    spark = rows.sparkSession
    temp_dir = _create_temp_folder(spark, "step")
    if cleanup_stack:
        cleanup_stack.callback(temp_dir.remove)
    path = f"{temp_dir.path}/rows"
    with session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_scratch_root(spark), f"callstrata-{label}")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a warehouse subdirectory that all executors can also access."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/callstrata-scratch"
    )
