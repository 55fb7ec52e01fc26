"""Strict parsers for the two date formats in the user tables. Neither depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, dayofmonth, month, when, year

DATE_PARTS = {"day": dayofmonth, "month": month, "year": year}

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def calendar_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date. Return null if the format or date is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def packed_date(packed: Column) -> Column:
    """Extract the date from a 14-digit ``yyyyMMddHHmmss`` number. Return null if the date or time is invalid."""
    digits = packed.cast("string")
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    is_valid_time = (
        (packed % 1_000_000 < 240_000) & (packed % 10_000 < 6_000) & (packed % 100 < 60)
    )
    return when(
        packed.between(10**13, 10**14 - 1) & is_valid_time, iso_date.try_cast("date")
    )


def date_parts(date: Column, prefix: str) -> dict[str, Column]:
    """Return the ``<prefix>_day``, ``<prefix>_month`` and ``<prefix>_year`` columns for a date."""
    return {f"{prefix}_{part}": extract(date) for part, extract in DATE_PARTS.items()}
