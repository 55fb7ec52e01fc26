"""Strict validation and parsing of CSV lines and fields.

``from_csv`` repairs bad quoting and accepts numbers such as ``12d``, so it cannot identify which lines to reject.
The patterns use possessive quantifiers to avoid backtracking, so matching is linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from clickrank.functions.values import nan_to_null

# RFC 4180: a field is either quoted, with inner quotes doubled, or free of quotes and commas.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_NUMBER_PATTERNS = {
    "double": r"\A(?:NaN|[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\z",
    "long": r"\A[+-]?+[0-9]++\z",
}


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null unless the line is a single valid record."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),")),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_record`. Empty fields, quoted or not, become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def is_parseable(text: Column, type_name: str) -> Column:
    """Check whether a field is null or a well-formed ``string``, ``double`` or ``long``."""
    if type_name == "string":
        return lit(True)
    return text.isNull() | (
        text.rlike(_NUMBER_PATTERNS[type_name]) & text.try_cast(type_name).isNotNull()
    )


def parse_field(text: Column, type_name: str) -> Column:
    """Cast a parseable field to its declared type, converting NaN to null."""
    value = text.try_cast(type_name)
    return nan_to_null(value) if type_name == "double" else value
