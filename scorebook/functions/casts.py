"""String casts that return null for invalid values.

Results are independent of ANSI mode and the session time zone. Strings are validated with a
regex before casting, because Spark handles a failed cast by throwing and catching an exception,
which is very slow on columns with many invalid values. Single digits, by far the most common
values, take a fast path that skips the regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    TimestampType,
)

_PADDING = r"[\x00-\x20]*+"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_ISO_TIME = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"


def lenient_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, ignoring surrounding whitespace."""
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, BooleanType):
        return to_boolean(text)
    if isinstance(data_type, DateType):
        return to_date(text)
    if isinstance(data_type, TimestampType):
        return to_timestamp(text)
    return text.try_cast(data_type)


def to_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse a signed decimal number, truncating the fractional part. Out-of-range values return null."""
    decimal_pattern = _anchor_with_padding(r"([+-]?)(?=\.?\d)(\d*)\.\d*")
    is_digit = text.between("0", "9") & (F.octet_length(text) == 1)
    integer_text = F.when(
        is_digit | text.rlike(_anchor_with_padding(r"[+-]?\d+")), text
    )
    return integer_text.when(
        text.rlike(decimal_pattern), F.regexp_replace(text, decimal_pattern, r"$1\0$2")
    ).try_cast(data_type)


def to_boolean(text: Column) -> Column:
    """Parse 1, t, true, y, yes as true and 0, f, false, n, no as false (case-insensitive)."""
    parsed = F.when(
        text.rlike(_anchor_with_padding("(?i:1|0|true|false|t|f|yes|no|y|n)")), text
    ).try_cast("boolean")
    return F.when(text == "1", True).when(text == "0", False).otherwise(parsed)


def to_date(text: Column) -> Column:
    """Parse an ISO date, with or without a time component."""
    return F.when(
        text.rlike(_anchor_with_padding(f"{_ISO_DATE}(?:[ T]{_ISO_TIME})?")), text
    ).try_cast("date")


def to_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as UTC. Date-only values default to midnight."""
    date_pattern = _anchor_with_padding(f"({_ISO_DATE})")
    timestamp_pattern = _anchor_with_padding(f"({_ISO_DATE}[ T]{_ISO_TIME})")
    with_seconds = F.regexp_replace(
        F.regexp_extract(text, timestamp_pattern, 1), r"([ T]\d+:\d+)\z", "$1:00"
    )
    utc_text = F.when(text.rlike(timestamp_pattern), F.concat(with_seconds, F.lit("Z")))
    return utc_text.when(
        text.rlike(date_pattern), F.regexp_replace(text, date_pattern, "$1 00:00:00Z")
    ).try_cast("timestamp")


def to_logged_date(text: Column) -> Column:
    """Parse a date in either log format: 2019-04-01 or 2019/04/01."""
    return to_date(
        F.when(
            text.rlike(rf"\A *{_YEAR}([-/])\d\d\1\d\d *\z"), F.translate(text, "/", "-")
        )
    )


def to_logged_timestamp(text: Column) -> Column:
    """Parse a timestamp as UTC in either log format: 2019-04-01 15:05:00 or 2019/04/01 3:05PM."""
    am_pm_pattern = rf"\A *({_YEAR}/\d\d/\d\d) (0?[1-9]|1[0-2]):([0-5]\d)[AP]M *\z"
    date, hour, minute = (
        F.regexp_extract(text, am_pm_pattern, group) for group in (1, 2, 3)
    )
    hour_of_day = hour.try_cast("int") % 12 + text.contains("PM").cast("int") * 12
    text_24h = F.format_string(
        "%s %d:%s", F.translate(date, "/", "-"), hour_of_day, minute
    )
    iso_text = F.when(
        text.rlike(rf"\A *{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d *\z"),
        F.concat(F.trim(text), F.lit("Z")),
    )
    return iso_text.when(
        text.rlike(am_pm_pattern), F.concat(text_24h, F.lit(":00Z"))
    ).try_cast("timestamp")


def _anchor_with_padding(pattern: str) -> str:
    return rf"\A{_PADDING}{pattern}{_PADDING}\z"
