"""Load CSV deliveries whose column types nobody declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import new_work_dir
from martkit.sources import csv
from martkit.sources.tables import write_table


def load_untyped(spark: SparkSession, patterns: dict[str, str], target: str, multi_line: bool = False) -> DataFrame:
    """Find each column's type from all its values and write a typed table below ``target`` for each name in ``patterns``.

    A pattern names the files of one table, whose columns are matched by header. Returns ``table_name,
    column_name, data_type, row_count, missing_count``.
    """
    findings = None
    for name, pattern in patterns.items():
        text = csv.scan_text(spark, csv.list_files(spark, pattern), multi_line=multi_line)
        folder = new_work_dir(spark, "column_types")
        write_table(csv.column_types(text), folder)
        found = spark.read.parquet(folder)
        write_table(csv.with_types(text, {r.column_name: r.data_type for r in found.collect()}), f"{target}/{name}")
        found = found.select(F.lit(name).alias("table_name"), "*")
        findings = found if findings is None else findings.unionByName(found)
    return findings
