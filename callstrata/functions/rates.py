"""Drop rate expressions. A rate is always a ratio of sums, never a mean of rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from callstrata.functions import ColumnLike, to_column

BREACH_RATE = 0.05


def percent(
    numerator: ColumnLike = "drops", denominator: ColumnLike = "calls"
) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or null if ``denominator`` is 0."""
    return try_divide(100.0 * to_column(numerator), to_column(denominator))


def rounded_percent(
    numerator: ColumnLike = "drops", denominator: ColumnLike = "calls"
) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimal places.

    Integer division avoids floating-point error: 23 in 4,000 gives 0.58, although the double nearest 0.575 is below it.
    """
    numerator = to_column(numerator).cast("long")
    denominator = to_column(denominator).cast("long")
    return when(
        denominator > 0,
        call_function("div", 20000 * numerator + denominator, 2 * denominator) / 100.0,
    )


def exceeds_drop_rate(
    drops: ColumnLike = "drops", calls: ColumnLike = "calls", rate: float = BREACH_RATE
) -> Column:
    """Return whether ``drops / calls`` is strictly greater than ``rate``, or false if the ratio is undefined."""
    return coalesce(try_divide(drops, calls) > rate, lit(False))


def drop_indicator() -> Column:
    """Return 1 for a dropped silver call and 0 otherwise, including calls with no end cause."""
    return coalesce("is_dropped", lit(0))


def sum_or_zero(values: ColumnLike) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))
