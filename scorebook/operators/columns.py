"""Operators that filter rows and select, rename, convert or split columns.

Names are taken literally: a dot, a space or a backtick in a name needs no quoting.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType

from scorebook.functions.casts import lenient_cast
from scorebook.functions.maps import map_to_json

TypeMap = Mapping[str | DataType, Sequence[str]]


def quote_name(name: str) -> str:
    """Quote a name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Refer to the top-level column that has this name."""
    return F.col(quote_name(name))


def filter_tag(
    records: DataFrame, tag: str, tag_column: str = "event_type"
) -> DataFrame:
    """Keep the records of one type. Case and spaces matter."""
    return records.filter(column(tag_column) == tag)


def filter_tags(
    records: DataFrame, tags: Iterable[str], tag_column: str = "event_type"
) -> DataFrame:
    """Keep the records of any of several types."""
    return records.filter(column(tag_column).isin(*tags))


def filter_contains(rows: DataFrame, name: str, text: str) -> DataFrame:
    """Keep the rows whose column holds ``text`` at any position."""
    return rows.filter(column(name).contains(text))


def filter_not_contains(rows: DataFrame, name: str, text: str) -> DataFrame:
    """Keep the rows whose column is not null and does not hold ``text``."""
    return rows.filter(~column(name).contains(text))


def project(rows: DataFrame, /, *names: str, **computed: Column) -> DataFrame:
    """Select columns in order. A computed column replaces the one of its name, or else comes last."""
    selected = dict.fromkeys([*names, *computed])
    return rows.select(
        *(
            computed[name].alias(name) if name in computed else column(name)
            for name in selected
        )
    )


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that two can swap names. Unknown names are ignored."""
    return rows.toDF(*(new_names.get(name, name) for name in rows.columns))


def parse_column_types(types: TypeMap) -> dict[str, DataType]:
    """Check a ``{type: [columns]}`` mapping and turn it around. A column listed twice takes its last type."""
    by_column = {}
    for target, names in types.items():
        if isinstance(names, str):
            raise TypeError(
                f"the columns to convert to {target} must be a list, not the single name {names!r}"
            )
        by_column |= dict.fromkeys(
            names, DataType.fromDDL(target) if isinstance(target, str) else target
        )
    return by_column


def cast_columns(rows: DataFrame, types: TypeMap) -> DataFrame:
    """Convert groups of columns in place, given as ``{type: [columns]}``. Unfit values become null."""
    text_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    }
    converted = {
        name: (
            lenient_cast(column(name), target)
            if name in text_columns
            else column(name).try_cast(target)
        )
        for name, target in parse_column_types(types).items()
    }
    return rows.withColumns(converted) if converted else rows


def split_to_columns(
    rows: DataFrame, name: str, width: int | None = None, prefix: str = "csv"
) -> DataFrame:
    """Split a column at every comma, ignoring quotes, and append the pieces as ``csv0``, ``csv1`` and so on.

    Empty pieces stay empty strings and missing ones are null. Without ``width``, one pass over
    the column finds how many columns the row with the most pieces needs.
    """
    pieces = F.split(column(name), ",")
    if width is None:
        width = rows.agg(F.max(F.array_size(pieces))).first()[0] or 0
    numbered = (
        f"get(_pieces, {index}) AS {quote_name(f'{prefix}{index}')}"
        for index in range(width)
    )
    return rows.withColumn("_pieces", pieces).selectExpr("*", *numbered).drop("_pieces")


def serialize_maps_to_json(rows: DataFrame) -> DataFrame:
    """Replace every map column by its JSON text, for sinks that cannot hold maps."""
    names = [field.name for field in rows.schema if isinstance(field.dataType, MapType)]
    return (
        rows.withColumns({name: map_to_json(column(name)) for name in names})
        if names
        else rows
    )
