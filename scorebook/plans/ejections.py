"""An ejections table. It is not built in, and serves as an example of a custom table for ``TableSet.register``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.columns import filter_tag, project


def ejections(log: DataFrame) -> DataFrame:
    """Return one row per comment of the form ``ej,person,role,umpire,reason``. The reason may contain commas."""
    field_names = ["person_id", "role", "umpire_id", "reason"]
    parts = F.split("col2", ",", len(field_names) + 1)
    fields = {
        name: F.get(parts, index) for index, name in enumerate(field_names, start=1)
    }
    return project(
        filter_tag(log, "com").filter(F.col("col2").startswith("ej,")),
        "record_id",
        "game_id",
        **fields
    )
