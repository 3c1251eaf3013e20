"""Table profiles computed in one aggregate pass per table.

Each profile builds all per-column figures in a single ``agg`` and turns the
one-row result into rows with ``inline``, so a table is scanned once however
many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators import dedupe, ordered


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, null_count)`` for every column of every table."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        frames.append(one.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"c{i}").alias("null_count"))
            for i, c in enumerate(cols)]))))
    return _union(frames)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: position, stored type, table row count and non-null count."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        one = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
        frames.append(one.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("rows").alias("row_count"), F.col(f"c{i}").alias("non_null_count"))
            for i, f in enumerate(fields)]))))
    return _union(frames)


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (nulls equal) and the difference, per table."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*dedupe.row_key(df, df.columns)).agg(F.count(F.lit(1)).alias("n"))
        frames.append(groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows",
                 (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows")))
    return _union(frames)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer, floating and decimal columns of ``df``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType,
                                       T.ShortType, T.DecimalType))]


def exact_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles of numeric columns, interpolated between order statistics at p*(n-1): ``column_name, q0, q1, ...``.

    Equal values are counted first, then put in order in ranges that lie in tasks of their own. The
    ranges' counts say in which of them each wanted rank lies, and only those are gone through. So no task sees more than a
    range of distinct values, even if all values differ. Nulls are left out; a column without values gives no row.
    """
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))
    counts = values.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = ordered.in_ranges(counts, [F.col("column_name"), F.col("value")])
    whole = Window.partitionBy("column_name")
    ranges = ranged.groupBy("column_name", "__range").agg(F.sum("n").alias("held")).select(
        "column_name", "__range", "held", (F.sum("held").over(whole.orderBy("__range")) - F.col("held")).alias("before"),
        F.sum("held").over(whole).alias("total"))
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("total") - 1)).alias("at"))
                                 for i, p in enumerate(probabilities)]))
    places = ranges.select("*", wanted.alias("w")).select(
        "column_name", "__range", "before", "held", "w.i", "w.at",
        F.explode(F.array_distinct(F.array(F.floor("w.at"), F.ceil("w.at")))).alias("place")).where("place >= before and place < before + held")
    running = F.sum("n").over(Window.partitionBy("column_name", "__range").orderBy("value"))
    searched = ranged.join(places.select("column_name", "__range", "before").distinct(), ["column_name", "__range"]).withColumn(
        "end", F.col("before") + running).select("column_name", "__range", "value", "end", (F.col("end") - F.col("n")).alias("start"))
    found = places.join(searched, ["column_name", "__range"]).where("place >= start and place < end")
    low, high = F.min_by("value", "place"), F.max_by("value", "place")
    each = found.groupBy("column_name", "i").agg(
        F.when(low == high, low).otherwise(low + (high - low) * (F.first("at") - F.min("place"))).alias("q"))
    return each.groupBy("column_name").agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probabilities))])


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column.

    Quartiles interpolate linearly between order statistics at p*(n-1) (see ``exact_quantiles``). With
    ``exact=False`` they come from ``percentile_approx`` (rank error at
    most n / ``accuracy``, fixed memory), without a second pass.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
        if not exact:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    rows = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
                 *([] if exact else [F.col(f"q{i}")[k].alias(f"q{k}") for k in range(3)]))
        for i, c in enumerate(cols)])))
    if exact:
        rows = rows.join(exact_quantiles(df, cols, [0.25, 0.5, 0.75]), "column_name", "left")
    return rows.select("column_name", "n", "mean", "stddev", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                       F.col("q2").alias("q3"), "max")
