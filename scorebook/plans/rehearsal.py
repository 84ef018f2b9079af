"""Fault injection for table writes, used to test how a job recovers from a failure."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.plans.publish import TableSet

_SIMULATED_FAILURE_MESSAGE = "this write is stopped on purpose"


@contextmanager
def failing_write(table_set: TableSet, name: str) -> Iterator[TableSet]:
    """Yield a table set in which the last task of table ``name`` fails. Only the injected error is suppressed."""

    def build_failing_table(log: DataFrame) -> DataFrame:
        df = table_set[name](log)
        error_columns = (
            F.raise_error(_SIMULATED_FAILURE_MESSAGE).cast(field.dataType)
            for field in df.schema
        )
        return df.union(log.sparkSession.range(0, 1, 1, 1).select(*error_columns))

    try:
        yield TableSet({**table_set, name: build_failing_table})
    except Exception as error:
        if _SIMULATED_FAILURE_MESSAGE not in str(error):
            raise
