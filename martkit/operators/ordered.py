"""Order-dependent operators: gap interpolation, equal-count bands, dense ids.

Spark rows have no position, so every operator here takes explicit order
columns. None of them runs a window over a fact-sized table in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators import dedupe
from martkit.session import new_work_dir


def interpolate_linear(df: DataFrame, cols: Sequence[str], order_by: str,
                       partition_by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls on a straight line between the nearest known neighbours.

    Rows are placed by their rank in ``order_by`` within each series
    (``partition_by``), so a missing step in the order column adds no step.
    A null at position ``i`` between known values at ``p`` and ``n`` becomes
    ``vp + (vn - vp) * (i - p) / (n - p)``; after the last known value it takes
    that value; before the first it stays null. Known values are unchanged.

    The previous anchor comes from an ascending running frame and the next from
    a descending one, so each series costs two sorts and no quadratic frame.
    One series occupies one task; it should be of calendar size (a daily record
    per station), and many series run in parallel. ``interpolate_long_series`` spreads a series over tasks.
    """
    pos = "__pos"
    part = list(partition_by)
    out = df.withColumn(pos, F.row_number().over(Window.partitionBy(*part).orderBy(order_by)))
    fwd = (Window.partitionBy(*part).orderBy(F.col(pos))
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bwd = (Window.partitionBy(*part).orderBy(F.col(pos).desc())
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    anchors = {}
    for c in cols:
        anchor = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))
        anchors[f"__prev_{c}"] = F.last(anchor, ignorenulls=True).over(fwd)
        anchors[f"__next_{c}"] = F.last(anchor, ignorenulls=True).over(bwd)
    out = out.withColumns(anchors)
    return out.withColumns({c: _on_line(c, pos, F.col(f"__prev_{c}"), F.col(f"__next_{c}")) for c in cols}).drop(pos, *anchors.keys())


def _on_line(c: str, pos: str, prev: Column, nxt: Column) -> Column:
    """Column ``c``, with nulls filled from the known values before and after, each with its position."""
    vp, p, vn, n = prev["v"], prev["p"], nxt["v"], nxt["p"]
    return (F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev.isNull(), F.lit(None))
            .when(nxt.isNull(), vp)
            .otherwise(vp + (vn - vp) * (F.col(pos) - p) / (n - p)))


def interpolate_long_series(df: DataFrame, cols: Sequence[str], order_by: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``interpolate_linear`` for series of any length, such as readings by the second.

    Rows are sorted in ranges that lie in tasks of their own. The last and first known values of each range, a
    row each, are carried to the ranges after and before it; with them, every range fills its gaps by itself.
    """
    series = F.struct(F.lit(0).alias("all"), *partition_by)
    ranged = _with_position(in_ranges(df.withColumn("__series", series), [F.col("__series"), F.col(order_by)]), "__pos")

    def known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col("__pos").alias("p"), F.col(c).alias("v")))

    edges = ranged.groupBy(F.col("__series").alias("__s"), F.col("__range").alias("__r")).agg(
        *[f(known(c)).alias(f"__{name}_{c}") for c in cols for name, f in (("last", F.max), ("first", F.min))])
    ranges = Window.partitionBy("__s").orderBy("__r")
    before, after = ranges.rowsBetween(Window.unboundedPreceding, -1), ranges.rowsBetween(1, Window.unboundedFollowing)
    edges = edges.select("__s", "__r", *[x for c in cols for x in (
        F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__before_{c}"),
        F.first(f"__first_{c}", ignorenulls=True).over(after).alias(f"__after_{c}"))])
    out = ranged.join(edges, (F.col("__series") == F.col("__s")) & (F.col("__range") == F.col("__r")))
    rows = Window.partitionBy("__series", "__range")
    up, down = (rows.orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.col("__pos"), F.col("__pos").desc()))
    near = {f"__{name}_{c}": F.coalesce(F.last(known(c), ignorenulls=True).over(w), F.col(f"__{carried}_{c}"))
            for c in cols for name, w, carried in (("prev", up, "before"), ("next", down, "after"))}
    return out.withColumns(near).withColumns(
        {c: _on_line(c, "__pos", F.col(f"__prev_{c}"), F.col(f"__next_{c}")) for c in cols}).select(*df.columns)


def equal_count_bands(df: DataFrame, n: int, order_by: Sequence[Column], band_col: str) -> DataFrame:
    """Cut rows into ``n`` bands of consecutive rows in ``order_by`` order.

    With N rows the first N mod n bands hold floor(N/n)+1 rows, the rest
    floor(N/n). The band is a global ranking, so it runs in one task: use it on
    tables of calendar size (one row per day); ``equal_count_bands_by_position``
    is the distributed form for large tables.
    """
    return df.withColumn(band_col, F.ntile(n).over(Window.orderBy(*order_by)))


def band_of_position(pos: Column, total: Column, n: int) -> Column:
    """The band (1..n) of 1-based position ``pos`` among ``total`` rows, with the
    first ``total mod n`` bands one row larger, as ``ntile`` assigns them."""
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(pos <= big, F.ceil(pos / (q + 1))).otherwise(r + F.ceil((pos - big) / q)).cast("int")


def equal_count_bands_by_position(df: DataFrame, n: int, order_by: Sequence[str], bucket: Column,
                                  super_bucket: Column, band_col: str) -> DataFrame:
    """``equal_count_bands`` for large tables: bands from the dense positions of
    ``dense_ids`` and the row count, with no global window."""
    numbered = dense_ids(df, order_by, bucket, super_bucket, "__pos")
    total = numbered.agg(F.count(F.lit(1)).alias("__total")).withColumn("__one", F.lit(1))
    joined = numbered.withColumn("__one", F.lit(1)).join(total, "__one")
    return joined.withColumn(band_col, band_of_position(F.col("__pos"), F.col("__total"), n)).drop(
        "__one", "__total", "__pos")


def dense_ids(df: DataFrame, order_by: Sequence[str], bucket: Column, super_bucket: Column,
              id_col: str = "id") -> DataFrame:
    """Number rows 1..N without gaps in ``order_by`` order, without a global sort.

    Identical rows are interchangeable, so they are first collapsed to one row
    with a copy count by a map-side partial aggregate: a group of copies never
    reaches a sort or window whole. The distinct rows are then numbered inside
    buckets: ``bucket`` must be a fine prefix of the order (for example the
    start second) and ``super_bucket`` a coarser prefix of it (the start day);
    both are non-null structs whose fields may be null, and nulls sort first.
    Copy counts per bucket become running offsets, per super bucket and then
    across super buckets, so no window holds more than one super bucket's
    buckets. Each distinct row gets the id range after its bucket offset and
    the copies before it in the bucket; long ranges are expanded in chunks
    spread over tasks (``dedupe.expand_counts``). Columns
    not in ``order_by`` are appended to the order, so ties are broken the same
    way under any partitioning.
    """
    b, sb, c = "__bucket", "__super", "__copies"
    cols = list(df.columns)
    order = list(order_by) + [x for x in cols if x not in order_by]
    groups = (df.withColumns({b: bucket, sb: super_bucket})
              .groupBy(sb, b, *cols).agg(F.count(F.lit(1)).alias(c)))
    per_bucket = groups.groupBy(sb, b).agg(F.sum(c).alias("__n"))
    per_super = per_bucket.groupBy(sb).agg(F.sum("__n").alias("__sn"))
    super_offsets = per_super.withColumn(
        "__soff",
        F.coalesce(F.sum("__sn").over(
            Window.orderBy(F.col(sb).asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(sb, "__soff")
    offsets = (
        per_bucket.withColumn(
            "__boff",
            F.coalesce(F.sum("__n").over(
                Window.partitionBy(sb).orderBy(F.col(b).asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .join(super_offsets, sb)
        .select(F.col(b).alias("__ob"), (F.col("__soff") + F.col("__boff")).alias("__off"))
    )
    # Buckets are non-null structs (their fields may be null and compare equal),
    # so a plain equi-join keys on the bucket itself. A shuffled hash join
    # (hashing the per-bucket offsets, streaming the rows) keeps the rows
    # hash-partitioned on the bucket, exactly as the numbering window needs, so
    # the trips are exchanged once for both and sorted only by the window.
    joined = groups.join(offsets.hint("shuffle_hash"), groups[b] == offsets["__ob"])
    before = (Window.partitionBy(b).orderBy(*[F.col(x).asc_nulls_first() for x in order])
              .rowsBetween(Window.unboundedPreceding, -1))
    ranged = joined.withColumn(
        "__first", F.col("__off") + F.coalesce(F.sum(c).over(before), F.lit(0)) + 1)
    expanded = dedupe.expand_counts(ranged.select(*cols, "__first", c), c, "__i")
    return expanded.select(*cols, (F.col("__first") + F.col("__i")).alias(id_col))


def in_ranges(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """``df`` in ``order_by`` order, cut into ranges that lie in tasks of their own: ``__range`` and, inside each, ``__place`` from 0.

    The rows are stored sorted, so that every later pass finds the same borders
    (Spark draws them from a sample that differs from run to run). Rows equal in ``order_by`` share a range.
    """
    path = f"{new_work_dir(df.sparkSession, 'ranges')}/rows"
    (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
     .withColumn("__at", F.monotonically_increasing_id()).write.parquet(path))
    stored = df.sparkSession.read.parquet(path)
    return stored.withColumns({"__range": F.shiftright("__at", 33), "__place": F.col("__at").bitwiseAND((1 << 33) - 1)}).drop("__at")


def number_rows(df: DataFrame, order_by: Sequence[Column], id_col: str) -> DataFrame:
    """Number rows from 1 without gaps in ``order_by`` order; ranges of rows are sorted side by side.

    Only the sizes of the ranges, one row each, are added up in one place.
    For rows that may hold large groups of equals, see ``dense_ids``.
    """
    return _with_position(in_ranges(df, order_by), id_col).drop("__range")


def _with_position(ranged: DataFrame, id_col: str) -> DataFrame:
    """Replace each row's place in its range by its place, from 1, among all rows."""
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    return ranged.join(sizes, "__range").withColumn(id_col, F.col("__before") + F.col("__place") + 1).drop(
        "__place", "__before")
