"""Layers computed on demand from a directory of input feeds instead of read from stored tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from callstrata.layers.bronze import bronze_from_feed, bronze_from_lines
from callstrata.layers.gold import (
    join_tower_attributes,
    gold_tower_hour,
    hourly_traffic,
)
from callstrata.layers.register import typed_changes
from callstrata.layers.silver import (
    filter_valid_calls,
    deduplicate_and_validate_calls,
    silver_towers,
)
from callstrata.sources.feeds import read_feed


class Network:
    """Lazy access to a network's input feeds and derived layers, for ad hoc analysis without a deployment."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def feed(self, name: str) -> DataFrame:
        """Read a raw input feed by name."""
        return read_feed(self.spark, self._data_dir, name)

    @cached_property
    def towers(self) -> DataFrame:
        """Silver towers."""
        return silver_towers(self.feed("raw_towers"))

    @cached_property
    def tower_changes(self) -> DataFrame:
        """Typed change records for the tower registry."""
        return typed_changes(self.feed("tower_changes"))

    @cached_property
    def bronze_calls(self) -> DataFrame:
        """The call feed as bronze rows."""
        return bronze_from_feed(self.feed("raw_calls"))

    @cached_property
    def delivery(self) -> DataFrame:
        """The next batch of call files as bronze rows."""
        return bronze_from_lines(self.feed("call_lines"))

    @cached_property
    def screened(self) -> DataFrame:
        """Calls deduplicated by call ID, including those that failed validation."""
        return deduplicate_and_validate_calls(self.bronze_calls, self.towers)

    @cached_property
    def calls(self) -> DataFrame:
        """Silver calls."""
        return filter_valid_calls(self.screened)

    @cached_property
    def traffic(self) -> DataFrame:
        """Gold metrics without ``peak_concurrent`` and ``utilisation``, computed in a single aggregation."""
        return join_tower_attributes(
            hourly_traffic(self._calls_at_any_tower), self.towers
        )

    @cached_property
    def gold(self) -> DataFrame:
        """The gold table."""
        return gold_tower_hour(self._calls_at_any_tower, self.towers)

    @cached_property
    def _calls_at_any_tower(self) -> DataFrame:
        """Calls validated without the tower lookup. The downstream inner join drops unregistered towers."""
        return filter_valid_calls(
            deduplicate_and_validate_calls(self.bronze_calls, towers=None)
        )
