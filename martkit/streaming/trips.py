"""Structured Streaming over ride deliveries.

The live aggregates keep no unbounded state: each micro-batch is reduced to
partial counts and written under its batch id, replacing any earlier attempt
of the same batch, so a restart from the checkpoint neither loses nor doubles
a batch. Readers sum the partials, which also counts late records in their
own hour, however late they arrive. The ingest stream appends cleaned rows
through the file sink, whose commit log makes every batch land exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import calendar as cal
from martkit.plans import fleet, rentals
from martkit.sources import specs


def _landing(source: str) -> tuple[str, str | None]:
    """The folder to watch and a file-name filter: a single local file is watched
    through its folder, limited to that file's name; anything else is a folder."""
    local = source.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local) or ".", os.path.basename(local)
    return source, None


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ride records arriving as Parquet files under ``source``, with the declared schema."""
    folder, name = _landing(source)
    reader = spark.readStream.schema(specs.TRIP_RAW)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Trips and ride seconds per clock hour of one micro-batch."""
    clean = rentals.clean_trips(batch).where(F.col("start_time").isNotNull())
    return clean.groupBy(cal.hour_start("start_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("trip_duration").alias("total_duration"))


def station_hourly_partials(batch: DataFrame) -> DataFrame:
    """Departures and arrivals per dock and hour of one micro-batch."""
    return fleet.station_hourly_counts(rentals.clean_trips(batch))


def run_partials(stream: DataFrame, partials, work_dir: str) -> None:
    """Run ``stream`` to the end of the available input, writing ``partials(batch)``
    of each micro-batch to ``work_dir/partials/batch_id=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partials(batch).write.mode("overwrite").parquet(f"{work_dir}/partials/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{work_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def hourly_demand(spark: SparkSession, work_dir: str) -> DataFrame:
    """Trips and ride seconds per clock hour, summed over all written batches."""
    parts = spark.read.parquet(f"{work_dir}/partials")
    return parts.groupBy("hour_start").agg(
        F.sum("trip_count").cast("long").alias("trip_count"),
        F.sum("total_duration").cast("long").alias("total_duration"))


def station_hourly_flow(spark: SparkSession, work_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per dock and hour, summed over all batches."""
    parts = spark.read.parquet(f"{work_dir}/partials")
    agg = parts.groupBy("station_id", "hour_start").agg(
        F.sum("departures").cast("long").alias("departures"),
        F.sum("arrivals").cast("long").alias("arrivals"))
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))


def stream_hourly_demand(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Run the hourly demand stream to the end of the input and return its totals."""
    run_partials(trip_stream(spark, source), hourly_partials, work_dir)
    return hourly_demand(spark, work_dir)


def stream_station_hourly_flow(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Run the dock flow stream to the end of the input and return its totals."""
    run_partials(trip_stream(spark, source), station_hourly_partials, work_dir)
    return station_hourly_flow(spark, work_dir)


def stream_trip_ingest(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Clean each arriving record and append it to the trip table at ``work_dir/trip``."""
    clean = rentals.clean_trips(trip_stream(spark, source))
    query = (clean.writeStream.format("parquet").outputMode("append")
             .option("path", f"{work_dir}/trip")
             .option("checkpointLocation", f"{work_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{work_dir}/trip")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables giving each stream's final result, for the tests.

_PARSE = rentals.SQL_PARSE_TIMESTAMP

STREAM_HOURLY_DEMAND_SQL = f"""
SELECT date_trunc('hour', s) AS hour_start, count(*) AS trip_count,
       CAST(sum(trip_duration) AS BIGINT) AS total_duration
FROM (SELECT *, {_PARSE.format(c='start_time')} AS s FROM trip_raw WHERE user_type IS NOT NULL)
WHERE s IS NOT NULL GROUP BY 1
"""

STREAM_STATION_HOURLY_FLOW_SQL = f"""
WITH t AS ({rentals.CLEAN_TRIPS_SQL}),
e AS (SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour_start, 1 AS dep, 0 AS arr
      FROM t WHERE start_time IS NOT NULL
      UNION ALL SELECT end_station_id, date_trunc('hour', stop_time), 0, 1 FROM t WHERE stop_time IS NOT NULL)
SELECT station_id, hour_start, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM e GROUP BY 1, 2
"""

STREAM_TRIP_INGEST_SQL = rentals.CLEAN_TRIPS_SQL
