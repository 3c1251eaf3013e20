"""Named catalog tables over versioned Parquet folders, and SQL text over them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def point_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Make ``name`` the table stored at ``path``, with the declared schema.

    A table of that schema is moved in one step, so readers find either the old rows or the new ones. Only where the
    schema has changed is it dropped and made again. Files of earlier versions are kept.
    """
    columns = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields] == columns:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    declared = ", ".join(f"`{column}` {kind}" for column, kind in columns)
    spark.sql(f"CREATE TABLE {name} ({declared}) USING parquet LOCATION '{path}'")
