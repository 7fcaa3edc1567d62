"""Column expressions. All use Spark built-in functions, so they run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, lit

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def array_sum(array: ColumnLike) -> Column:
    """Return the sum of an array's elements as a double."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that it can contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")
