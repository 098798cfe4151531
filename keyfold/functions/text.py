"""Splitting, strict number parsing and formatting of delimited lines."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    collate,
    concat,
    lit,
    lower,
    rtrim,
    split,
    when,
)

# Valid numeric formats in the feeds. Spark's casts alone would also accept " 5", "NaN" and "1d".
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a line on a single-character separator, dropping trailing empty fields.

    Quotes are treated as literal characters. A line containing only separators has no fields.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, got {separator!r}")
    content = rtrim(line, lit(separator))
    return when(content == "", array()).otherwise(split(content, re.escape(separator)))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign; return null if malformed or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional exponent and padding as a double; return null if malformed."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def format_line(template: str) -> Column:
    """Fill a template such as ``"{total}--{key}"`` from the columns it names.

    The line is null if any of those columns is, so a missing value never passes for text.
    """
    parts = []
    for literal, name, spec, conversion in Formatter().parse(template):
        if spec or conversion:
            raise ValueError(f"placeholders must be plain column names: {template!r}")
        parts.append(lit(literal))
        if name is not None:
            parts.append(col(name).cast("string"))
    return concat(*parts)


def has_line_break(text: Column) -> Column:
    """Check for LF, CR or a byte order mark, which do not round-trip through a line reader."""
    return text.contains("\n") | text.contains("\r") | text.contains(BYTE_ORDER_MARK)


def equals_label(text: Column, label: str, *, ignore_case: bool = False) -> Column:
    """Compare text with a label, using locale-independent lowercasing if ``ignore_case`` is set."""
    if not ignore_case:
        return text == label
    return _lower(text) == _lower(lit(label))


def _lower(text: Column) -> Column:
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
