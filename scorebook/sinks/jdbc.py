"""Load tables into a relational database using batched inserts from the executors."""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from scorebook.operators.columns import column, serialize_maps_to_json
from scorebook.storage import is_local

BATCH_ROWS = 1000
URL_SETTING = "spark.scorebook.jdbc.url"

_MAX_LOAD_ATTEMPTS = 3
_SAMPLES_PER_PARTITION = 200
_MAX_BOUND_LENGTH = 32


@dataclass(frozen=True)
class JdbcSink:
    """A JDBC sink. ``properties`` holds the credentials and any other JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32
    rows_per_slice: int = 50_000

    @classmethod
    def for_session(cls, spark: SparkSession) -> Self:
        """Create a sink for ``spark.scorebook.jdbc.url``, falling back to a new in-memory Derby database.

        An in-memory database is only visible within its own process, so the fallback requires local mode.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(f"jdbc:derby:memory:scorebook{uuid.uuid4().hex};create=true")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the database table ``name`` and return its rows. Maps are serialized as JSON strings.

        A task that fails after committing is retried and inserts duplicate rows. The row count is
        therefore validated after the load, and the load is retried on a mismatch.
        """
        spark = df.sparkSession
        serialized_df = serialize_maps_to_json(df)
        expected = serialized_df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._insert(name, serialized_df)
            reader = spark.read.format("jdbc").options(url=self.url, **self.properties)
            if (
                reader.load(query=f"SELECT COUNT(*) AS loaded FROM {name}").first()[0]
                == expected
            ):
                return self._read_in_slices(name, serialized_df, expected)
        raise RuntimeError(
            f"{name} does not hold the {expected} rows sent to it after {_MAX_LOAD_ATTEMPTS} loads"
        )

    def reopen(self, name: str, df: DataFrame) -> DataFrame:
        """Read a table that was previously published from ``df``."""
        return self._read_in_slices(name, serialize_maps_to_json(df), df.count())

    def read(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        predicates: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table with the given schema, using one connection per entry in ``predicates``."""
        properties = {
            **self.properties,
            "fetchsize": str(BATCH_ROWS),
            "customSchema": schema.toDDL(),
        }
        return spark.read.jdbc(
            self.url, name, predicates=list(predicates) or None, properties=properties
        )

    def _read_in_slices(self, name: str, df: DataFrame, row_count: int) -> DataFrame:
        num_partitions = min(
            math.ceil(row_count / self.rows_per_slice), self.max_connections
        )
        return self.read(
            df.sparkSession,
            name,
            df.schema,
            build_partition_predicates(df, row_count, num_partitions),
        )

    def _insert(self, name: str, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=BATCH_ROWS, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, name, "overwrite", dict(self.properties))


def build_partition_predicates(
    df: DataFrame, row_count: int, num_partitions: int
) -> list[str]:
    """Return standard SQL predicates that split a copy of ``df`` into about ``num_partitions`` equal partitions.

    The bounds are sample quantiles of the first string or integer column. Each row matches
    exactly one predicate, regardless of the database's collation.
    """
    key_field = next(
        (f for f in df.schema if isinstance(f.dataType, (StringType, IntegralType))),
        None,
    )
    if key_field is None or num_partitions < 2:
        return []
    quoted_key = '"' + key_field.name.replace('"', '""') + '"'
    bound_col, key_expr = column(key_field.name), quoted_key
    if isinstance(key_field.dataType, StringType):
        # Any string is a valid bound, so use only a prefix that needs no escaping.
        bound_col = F.regexp_extract(bound_col, rf"\A[\w-]{{0,{_MAX_BOUND_LENGTH}}}", 0)
        padded_key = f"{quoted_key} || '{' ' * _MAX_BOUND_LENGTH}'"
        key_expr = f"CAST(SUBSTR({padded_key}, 1, {_MAX_BOUND_LENGTH}) AS CHAR({_MAX_BOUND_LENGTH}))"
    sample_df = (
        df.select(bound_col.alias("bound"))
        .sample(min(1.0, _SAMPLES_PER_PARTITION * num_partitions / row_count), seed=0)
        .dropna()
    )
    sample = sorted(
        row[0] for row in sample_df.take(2 * _SAMPLES_PER_PARTITION * num_partitions)
    )
    bounds = sorted(
        {
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        }
    )
    bound_predicates = [
        f"({quoted_key} IS NULL OR {key_expr} < {bound!r})" for bound in bounds
    ]
    return [
        " AND ".join(
            [
                *(f"NOT {predicate}" for predicate in bound_predicates[:i]),
                *bound_predicates[i:][:1],
            ]
        )
        for i in range(len(bound_predicates) + 1)
        if bound_predicates
    ]
