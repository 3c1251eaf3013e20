"""Incremental loading of monthly trip deliveries, each exactly once.

A run finds the deliveries (distinct ``source_file`` values; rows without one are a
delivery of their own) missing from the load log, writes their cleaned rows into the trip table's partitions for
those files with dynamic partition overwrite, and only then appends them to
the log. If a run stops between the two steps, the next run rewrites the same
partitions instead of adding rows twice, and a delivery is never logged
before its rows are in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans import rentals

LOG_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("row_count", T.LongType())])


def _loaded(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def load_new_deliveries(spark: SparkSession, trip_raw: DataFrame, target: str) -> DataFrame:
    """Append the clean rows of every delivery not loaded before; return the load log."""
    log_path, table_path = f"{target}/_loaded", f"{target}/trip"
    file, logged = F.col("source_file"), F.col("__logged")
    known = _loaded(spark, log_path).select(file.alias("__logged"))
    # One name per delivered file; as a filter the names reach the scan, which skips older deliveries.
    names = [r.source_file for r in trip_raw.select("source_file").distinct()
             .join(known, file.eqNullSafe(logged), "left_anti").collect()]
    if not names:
        return _loaded(spark, log_path)
    is_new = file.isin([x for x in names if x is not None])
    if None in names:
        is_new = is_new | file.isNull()
    rows = rentals.clean_trips(trip_raw.where(is_new))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(table_path))
    written = (spark.read.schema(rows.schema).parquet(table_path).where(is_new)
               .groupBy(file.alias("__logged")).agg(F.count(F.lit(1)).alias("row_count")))
    new = spark.createDataFrame([(x,) for x in names], "source_file string")
    entries = new.join(written, file.eqNullSafe(logged), "left").select(
        "source_file", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))
    entries.write.mode("append").parquet(log_path)
    return _loaded(spark, log_path)


# Reference SQL (DuckDB) for the load log once every delivery is loaded.
INCREMENTAL_TRIP_LOAD_SQL = """
SELECT source_file, count(*) FILTER (WHERE user_type IS NOT NULL) AS row_count
FROM trip_raw GROUP BY 1
"""
