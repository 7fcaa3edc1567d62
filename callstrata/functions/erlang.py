"""Trunk sizing using the Erlang B loss formula."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from callstrata.functions import ColumnLike, to_column

_NEGLIGIBLE_WEIGHT = 1e-17


def required_channels(erlangs: ColumnLike, max_blocking: float) -> Column:
    """Return a struct of the minimum ``channels`` that meet ``max_blocking`` and their ``blocking`` probability.

    Uses the recurrence ``B(n) = A B(n-1) / (n + A B(n-1))``. With ``p = max_blocking``, the result lies
    between ``A (1 - p)`` and ``1 / p`` channels above that, and each iteration below that range scales any error
    in the initial value by at most ``1 - p``. The recurrence therefore starts a fixed number of steps below the
    range, from the heavy-traffic limit ``1 - n / A``, so the iteration count does not grow with the offered load.
    """
    if not 0 < max_blocking < 1:
        raise ValueError("max_blocking must lie strictly between 0 and 1")
    offered_load = to_column(erlangs)
    warmup_steps = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log1p(-max_blocking))
    carried_load = floor(offered_load * (1 - max_blocking))
    start_channels = greatest(carried_load - warmup_steps, lit(0))

    def make_state(channels: Column, blocking: Column) -> Column:
        return struct(channels.alias("channels"), blocking.alias("blocking"))

    def add_channel(acc: Column, channels: Column) -> Column:
        overflow = offered_load * acc["blocking"]
        next_state = make_state(channels, overflow / (channels + overflow))
        return when(acc["blocking"] > max_blocking, next_state).otherwise(acc)

    initial = make_state(
        start_channels, coalesce(1 - try_divide(start_channels, offered_load), lit(0.0))
    )
    return aggregate(
        sequence(start_channels + 1, carried_load + math.ceil(1 / max_blocking) + 1),
        initial,
        add_channel,
    )
