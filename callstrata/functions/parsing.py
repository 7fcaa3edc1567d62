"""Strict parsing of raw strings into typed values. Malformed input returns null instead of raising an error.

Spark's casts alone are too lenient: they accept ``2026`` as a date and ``1d`` or ``NaN`` as a double. A regex
therefore validates the format, and the cast validates numeric ranges and calendar dates.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate, trim, upper, when
from pyspark.sql.types import DataType

from callstrata.functions import ColumnLike, to_column
from callstrata.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP_NTZ

ASCII_WHITE_SPACE = r"\s"

_INTEGER_PATTERN = r"[+-]?\d+"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    DATE: _ISO_DATE_PATTERN,
    TIMESTAMP_NTZ: _ISO_DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d",
}


def parse(
    text: ColumnLike, data_type: DataType, padding: str = ASCII_WHITE_SPACE
) -> Column:
    """Parse ``text`` as ``data_type``, or return null if invalid. Characters matching ``padding`` may surround it."""
    text = to_column(text)
    if data_type == TEXT:
        return text
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"^{padding}*{_TYPE_PATTERNS[data_type]}{padding}*\z")
    if data_type == DOUBLE:
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def normalise_code(text: ColumnLike) -> Column:
    """Uppercase a code and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return upper(trim(text))


def radio_generation(technology: ColumnLike = "technology") -> Column:
    """Normalise the technology to ``3G``, ``4G`` or ``5G``. Any other value, including null, maps to ``other``."""
    code = normalise_code(technology)
    return when(code.isin("3G", "4G", "5G"), code).otherwise("other")


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
