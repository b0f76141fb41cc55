"""Split raw CSV lines and parse their fields with strict type checks.

Spark's CSV reader assumes one column order for all files, accepts many formats for a value and
doesn't report why it rejected a line. Landed files vary in column order, and repairing them
requires a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers match lines of any length without backtracking.
_CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'

# The only accepted format for each type.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
    TimestampNTZType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    BooleanType: r"True|False",
}


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if the line is empty or has an unclosed quote."""
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)),
        _unquote,
    )
    return (
        F.when(line == "", None)
        .when(n_quotes == 0, F.split(line, ","))
        .when(n_quotes % 2 == 0, unquoted_fields)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Return null if the format is invalid or the value doesn't fit the type."""
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[type(data_type)]})\z"),
        text.try_cast(data_type),
    )
