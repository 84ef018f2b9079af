"""Build map columns whose keys depend on a record's tag, and serialise them to JSON."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tagged_map(
    tag: Column,
    fields: Sequence[Column],
    tag_specs: Mapping[str, Sequence[str]],
    label_key: str = "event_name",
) -> Column:
    """Build a string map per record, or null if its tag is not in ``tag_specs``.

    ``tag_specs`` maps each tag to a label followed by one key per field. The label is stored under
    ``label_key``, and null fields are kept as entries with null values.
    """
    maps = []
    for tag_name, (label, *keys) in tag_specs.items():
        entries = [
            column
            for key, field in zip(keys, fields, strict=True)
            for column in (F.lit(key), field)
        ]
        maps.append(
            F.when(
                tag == tag_name, F.create_map(F.lit(label_key), F.lit(label), *entries)
            )
        )
    return F.coalesce(*maps)


def map_to_json(map_col: Column) -> Column:
    """Serialise a map to compact JSON, preserving entry order and null values."""
    return F.to_json(map_col, {"ignoreNullFields": "false"})
