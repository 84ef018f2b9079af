"""Pivot key-value rows with dynamic keys into one row per entity and one column per key."""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_KEY = "null"

# Up to this many keys are pivoted with one conditional aggregate each. Beyond that, testing every
# row against every key costs more than a second shuffle.
_MAX_KEYS_IN_ONE_PASS = 48


class PivotKeys(NamedTuple):
    """The pivot columns in code-point order, and a mapping from each dropped key to the name it collides with."""

    columns: list[str]
    clashes: dict[str, str]

    def clash_report(self, spark: SparkSession) -> DataFrame:
        """Return one row per dropped ``key``, with the colliding name in ``clashes_with``."""
        collisions = F.from_json(F.lit(json.dumps(self.clashes)), "map<string, string>")
        return spark.range(0, 1, 1, 1).select(
            F.explode(collisions).alias("key", "clashes_with")
        )


def find_pivot_keys(
    df: DataFrame, entity_cols: Sequence[str], key_col: str, always: Iterable[str] = ()
) -> PivotKeys:
    """Collect the distinct keys in the data, plus those in ``always``.

    Column names are case-insensitive, so among keys that differ only in case, the last in
    code-point order is kept. Keys that collide with an entity column are dropped. Like Spark's own
    pivot, this raises if the data has more than ``spark.sql.pivotMaxValues`` distinct keys.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    key_rows = (
        df.select(_fill_null_key(key_col).alias("name"))
        .distinct()
        .orderBy("name")
        .take(limit + 1)
    )
    if len(key_rows) > limit:
        raise ValueError(
            f"{key_col} has more than {limit} distinct values; raise spark.sql.pivotMaxValues to widen it"
        )
    names = sorted({row.name for row in key_rows}.union(always))
    canonical_names = {name.lower(): name for name in [*names, *entity_cols]}
    collisions = {
        name: canonical_names[name.lower()]
        for name in names
        if canonical_names[name.lower()] != name or name in entity_cols
    }
    return PivotKeys([name for name in names if name not in collisions], collisions)


def pivot_attributes(
    df: DataFrame,
    entity_cols: Sequence[str],
    key_col: str,
    value_col: str,
    order_col: str,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per entity with a column per key, holding the key's first non-null value by ``order_col``.

    Keys match exactly, and a null key is treated as ``"null"``. Passing ``keys`` skips the key
    discovery scan; an entity that has none of those keys still gets a row.
    """
    if keys is None:
        keys = find_pivot_keys(df, entity_cols, key_col).columns
    rank = F.when(F.col(value_col).isNotNull(), F.col(order_col))
    cells = df.select(
        *entity_cols,
        _fill_null_key(key_col).alias("_key"),
        F.col(value_col).alias("_value"),
        rank.alias("_rank"),
    )
    if 0 < len(keys) <= _MAX_KEYS_IN_ONE_PASS:
        cell_key = F.col("_key")
        cell_value = F.col("_value")
        cell_rank = F.col("_rank")
        first_values = (
            F.min_by(cell_value, F.when(cell_key == name, cell_rank)).alias(name)
            for name in keys
        )
        return cells.groupBy(*entity_cols).agg(*first_values)

    # Collapse unselected keys into one null key, so an entity's map is no larger than its output row.
    cells = cells.withColumn(
        "_key", F.when(F.col("_key").isin(list(keys)), F.col("_key"))
    )
    first_values = cells.groupBy(*entity_cols, "_key").agg(
        F.min_by("_value", "_rank").alias("_value")
    )
    entry = F.when(F.col("_key").isNotNull(), F.struct("_key", "_value"))
    entity_maps = first_values.groupBy(*entity_cols).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_cells")
    )
    return entity_maps.select(
        *entity_cols,
        *(F.try_element_at("_cells", F.lit(name)).alias(name) for name in keys),
    )


def _fill_null_key(key_col: str) -> Column:
    return F.coalesce(key_col, F.lit(NULL_KEY))
