"""Readers and writers for the raw deliveries and the typed tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.sources import specs


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table as Parquet with its declared schema.

    Parquet binds columns by name, so a delivery with reordered columns reads
    correctly; the declared schema keeps column pruning and filter pushdown.
    """
    return spark.read.schema(specs.RAW_TABLES[name]).parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None,
                partition_by: tuple[str, ...] = ()) -> int:
    """Replace the table at ``path`` and return the number of rows written.

    The count is taken by an observation on the write itself, so the data is
    scanned once.
    """
    if schema is not None:
        df = conform(df, schema)
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def counts_frame(spark: SparkSession, counts: dict[str, int],
                 names: tuple[str, str] = ("table_name", "row_count")) -> DataFrame:
    """A small result frame of (name, count) pairs gathered from write observations."""
    schema = T.StructType([T.StructField(names[0], T.StringType()),
                           T.StructField(names[1], T.LongType())])
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)
