"""Column expressions for decoding bytes, splitting text into lines and parsing CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid recursion in the regex engine, so fields can be of any length.
_QUOTED_BODY = r'(?:[^"\\]++|\\.?)*+'

# Captures the contents of a quoted field, or the entire field if it is unquoted or has text after the closing quote.
_CSV_FIELD_PATTERN = (
    rf'(?s)"?((?<="){_QUOTED_BODY}|(?<!")(?:"{_QUOTED_BODY}"?)?[^,]*+)"?(?:,|\z)'
)


def has_text(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and control characters.

    Most lines short-circuit on their first character and skip the regex.
    """
    return (line >= "!") | line.rlike(r"[^\x00-\x20]")


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes, stripping a leading byte-order mark and replacing invalid sequences with U+FFFD."""
    return F.regexp_replace(F.make_valid_utf8(content.cast("string")), r"\A\uFEFF", "")


def split_lines(text: Column) -> Column:
    """Split text on CRLF, LF or CR into an array of non-blank lines."""
    return F.filter(F.split(text, r"[\r\n]+"), has_text)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array for :func:`get_csv_field`. The array may have an extra trailing empty field.

    Commas in quoted fields are preserved, and an unterminated quoted field extends to the end of the line.
    Unlike ``from_csv``, this accepts any number of fields and any character, so it never fails.
    """
    return F.when(
        line.contains('"'), F.regexp_extract_all(line, F.lit(_CSV_FIELD_PATTERN), 1)
    ).otherwise(F.split(line, ","))


def get_csv_field(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index with quotes unescaped, or null if it is empty or missing."""
    return F.nullif(
        F.replace(F.get(fields, index), F.lit('\\"'), F.lit('"')), F.lit("")
    )
