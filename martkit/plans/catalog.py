"""The rental mart as named tables with lasting report views.

A run writes its four tables to a new version folder, checks their keys there, and only then points the
names at them, each in one step. A failed check leaves readers where they were. The reports are
persistent views in SQL over the names, so any session of the catalog reads them, and they follow every new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import integrity
from martkit.plans import mart
from martkit.session import new_work_dir
from martkit.sources import publish, specs
from martkit.sources.named import point_table

DATABASE = "rental_mart"

_DAYS = ("SELECT to_date(start_time) AS day, count(*) AS n, sum(duration) AS seconds, count(duration) AS timed "
         "FROM {db}.trip WHERE start_time IS NOT NULL GROUP BY 1")
_MATCHED = f"({_DAYS}) JOIN {{db}}.weather ON day = date"


def _banded(measure: str, n: int, band: str, low: str, high: str) -> str:
    return (f"SELECT {band}, min({measure}) AS {low}, max({measure}) AS {high}, sum(n) AS trip_count FROM ({_DAYS}) JOIN "
            f"(SELECT date, {measure}, ntile({n}) OVER (ORDER BY {measure} ASC NULLS LAST, date) AS {band} FROM {{db}}.weather) "
            f"ON day = date GROUP BY {band} ORDER BY {band}")


REPORT_VIEWS = {
    "trips_per_month": f"SELECT date_format(day, 'MMMM') AS month, sum(n) AS trip_count FROM {_MATCHED} GROUP BY 1 ORDER BY 2 DESC, 1",
    "trips_per_season": (
        "SELECT CASE WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) < 6 THEN 'Spring' WHEN month(day) < 9 THEN 'Summer' "
        f"ELSE 'Fall' END AS season, sum(n) AS trip_count FROM {_MATCHED} GROUP BY 1 ORDER BY 2 DESC, 1"),
    "avg_duration_per_month": (
        f"SELECT date_format(day, 'MMMM') AS month, sum(seconds) / sum(timed) AS avg_duration FROM {_MATCHED} GROUP BY 1 ORDER BY 2 DESC, 1"),
    "trips_per_hour": ("SELECT hour(start_time) AS hour, count(*) AS trip_count FROM {db}.trip WHERE start_time IS NOT NULL "
                       "GROUP BY 1 ORDER BY 2 DESC, 1"),
    "trips_per_temp_range": _banded("avg_temp", 6, "heptile", "lowest_temp", "highest_temp"),
    "trips_per_wind_speed": _banded("avg_wind_speed", 4, "part", "lowest_wind_speed", "highest_wind_speed"),
    "trips_with_prec": (
        "SELECT prec, coalesce(sum(n), 0) AS trip_count, count(n) AS day_count, try_divide(coalesce(sum(n), 0), count(n)) AS trips_per_day, "
        "count(date) AS total_days_prec, try_divide((count(date) - count(n)) * 100, count(date)) AS unused_days_percentage "
        "FROM VALUES ('Precipitation', true), ('No precipitation', false) AS kinds(prec, wet) "
        f"LEFT JOIN (SELECT date, precipitation > 0 AS rained, n FROM {{db}}.weather LEFT JOIN ({_DAYS}) ON day = date WHERE precipitation >= 0) "
        "ON wet = rained GROUP BY prec"),
}


def broken_keys(tables: dict[str, DataFrame]) -> list[str]:
    """What is wrong with the declared primary and foreign keys of the rental mart's tables, in words."""
    out = []
    for name, spec in specs.RENTAL_SPECS.items():
        if bad := integrity.key_findings(tables[name], spec.key[0], name).count():
            out.append(f"{name}.{spec.key[0]} has {bad} null or repeated keys")
        for key in spec.foreign_keys:
            if bad := integrity.orphan_keys(tables[name], key.column, tables[key.parent], key.parent_column).count():
                out.append(f"{name}.{key.column} has {bad} keys that {key.parent} lacks")
    return out


def publish_rental_catalog(spark: SparkSession, trip_raw: DataFrame, weather_raw: DataFrame, database: str = DATABASE,
                           root: str | None = None) -> dict[str, int]:
    """Build the mart below ``root``, point the names ``station``, ``weather``, ``bike`` and ``trip`` of ``database`` at it,
    and define the seven report views; return the rows of each table.

    Raises ``KeyCheckError`` and changes no name if a declared key does not hold. The database is made if it is missing.
    A session that has read a table before sees its new rows after ``REFRESH TABLE``.
    """
    root = root or new_work_dir(spark, database)
    version = publish.new_version(root)
    counts = mart.write_tables(spark, trip_raw, weather_raw, version)
    tables = {name: spark.read.schema(spec.schema).parquet(f"{version}/{name}") for name, spec in specs.RENTAL_SPECS.items()}
    if wrong := broken_keys(tables):
        raise integrity.KeyCheckError(f"names left unchanged: {'; '.join(wrong)}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/database'")
    for name, spec in specs.RENTAL_SPECS.items():
        point_table(spark, f"{database}.{name}", spec.schema, f"{version}/{name}")
    for name, text in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {text.format(db=database)}")
    return counts


def read_reports(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """All seven report views, read by name: ``view_name, label, measure, value``, a row for each view row and measure."""
    out = None
    for name in REPORT_VIEWS:
        view = spark.table(f"{database}.{name}")
        label, *measures = view.columns
        rows = view.select(F.lit(name).alias("view_name"), F.col(label).cast("string").alias("label"), F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])))
        out = rows if out is None else out.unionByName(rows)
    return out
