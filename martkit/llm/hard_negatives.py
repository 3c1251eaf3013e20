"""Mine hard negatives: rows of another label that score nearly as high against an anchor as its positives do.

Scores are inner products of whole numbers, so they are exact. Both searches, for positives and for negatives,
are threshold joins between blocks of anchors and blocks of vectors. A block of vectors is indexed by
dimension, strongest first, and a vector's last dimensions stay out of the index while their norm is too small to
reach the threshold by itself. Partial scores are accumulated over the index, vectors that cannot
reach any anchor's threshold with what remains are pruned, and only the others are completed. The threshold starts
high and is lowered until each anchor's windows are full or nothing is left to find.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import new_work_dir

#: Rows in a block of vectors and in a block of anchors.
VECTORS, ANCHORS = 2048, 256
#: Blocks of vectors that one cell of the join's grid holds, once there are more blocks than tasks.
CELL = 16
#: Dimensions accumulated at once.
STEP = 8
#: Thresholds, as shares of the highest score that the norms allow. The last one lets everything through.
LEVELS = (0.6, -np.inf)
#: Anchors that one cell of the join's grid holds, about.
MOST_HELD = 100_000
FOUND = ["anchor_id", "window", "id", "score"]


def usable(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int = 256) -> DataFrame:
    """``id, label, vector`` with components ``floor(scale * x)``, without rows that miss any of the three or hold a component that is missing or not finite."""
    values = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), values.alias("vector"))
    return rows.where("id is not null and label is not null and vector is not null and size(vector) > 0 "
                      "and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('Infinity'))").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


class Finds:
    """The best ``k`` vectors found so far in each window of each anchor of a block."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.window, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = low.copy()

    def add(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new finds and raise ``least``, the score below which a find cannot enter a window any more."""
        at, window = np.nonzero((scores[:, None] <= self.high[anchors]) & (scores[:, None] >= self.least[anchors]))
        windows = np.concatenate([self.window, anchors[at] * self.low.shape[1] + window])
        ids, scores = np.concatenate([self.ids, ids[at]]), np.concatenate([self.scores, scores[at]])
        order = np.lexsort((ids, -scores, windows))
        windows = windows[order]
        place = np.arange(len(windows)) - np.searchsorted(windows, windows)
        best = order[place < self.k]
        self.window, self.ids, self.scores = windows[place < self.k], ids[best], scores[best]
        full = order[place == self.k - 1]
        self.least.reshape(-1)[windows[place == self.k - 1]] = scores[full]


def search(finds: Finds, anchors: tuple[np.ndarray, ...], block: tuple[np.ndarray, ...], same_label: bool) -> None:
    """Add a block's vectors that belong in the windows of ``finds``. Both sides are ids, labels and vectors."""
    (a_ids, a_labels, a), (ids, labels, v) = anchors, block
    order = np.argsort(-(v * v).sum(0), kind="stable")
    a, v = a[:, order], v[:, order]
    cuts = [*range(0, v.shape[1], STEP), v.shape[1]]
    # Norms of what lies behind each cut, a little too large so that rounding never prunes a find.
    a_left, v_left = (np.sqrt(np.stack([(x[:, c:] ** 2).sum(1) for c in cuts])) * (1 + 1e-9) for x in (a, v))
    longest, whole = v_left[0].max(initial=0.0), len(cuts) - 1
    sums, depth = np.zeros((len(v), len(a))), np.zeros(len(v), np.int64)
    allowed = ((labels[:, None] == a_labels) == same_label) & (ids[:, None] != a_ids)
    wanting, above = np.ones(len(a), bool), np.full(len(a), np.inf)

    def accumulate(to: np.ndarray) -> None:
        spans = np.where(to > depth, depth * (whole + 1) + to, -1)
        for span in np.unique(spans[spans >= 0]).tolist():
            rows, part = np.flatnonzero(spans == span), slice(cuts[span // (whole + 1)], cuts[span % (whole + 1)])
            if len(rows) == len(sums):
                sums[:] += v[:, part] @ a[:, part].T
            else:
                sums[rows] += v[rows, part] @ a[:, part].T
        np.maximum(depth, to, out=depth)

    # Once an anchor block has finds, their scores say how low the threshold must go, in one step.
    levels = LEVELS
    if len(finds.ids) and longest:
        norms = longest * a_left[0]
        levels = [np.divide(finds.least.min(1), norms, out=np.ones(len(a)), where=norms > 0).min() * (1 - 1e-9), -np.inf]
    for level in levels:
        threshold = level * longest * a_left[0] if level > 0 else np.full(len(a), -np.inf)
        accumulate((v_left[:-1] >= level * longest).sum(0))
        target = np.maximum(threshold, finds.least.min(1))
        reach = sums + v_left[depth, np.arange(len(v))][:, None] * a_left[depth]
        hopeful = ((reach >= target) & allowed & wanting).any(1)
        accumulate(np.where(hopeful, whole, 0))
        row, anchor = np.nonzero((sums >= target) & (sums < above) & (sums <= finds.high.max(1)) & allowed & wanting & hopeful[:, None])
        finds.add(anchor, ids[row], sums[row, anchor])
        above = threshold
        wanting = (finds.least < threshold[:, None]).any(1)
        if not wanting.any():
            break


def _arrays(rows: pa.StructScalar) -> tuple[np.ndarray, ...]:
    rows = rows.values
    ids = rows.field("id").to_numpy()
    return ids, rows.field("label").to_numpy(), rows.field("vector").flatten().to_numpy().reshape(len(ids), -1)


def _search_cell(k: int, same_label: bool):
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [pa.table([pa.array([], pa.int64())] * 4, FOUND)]
        blocks = [_arrays(block) for block in vectors["block"]] if len(anchors) else []
        for rows in anchors["anchors"] if blocks else ():
            low, high = (rows.values.field(c).flatten().to_numpy().reshape(len(rows), -1) for c in ("low", "high"))
            own, finds = _arrays(rows), Finds(low.copy(), high, k)
            for block in blocks:
                search(finds, own, block, same_label)
            anchor, window = np.divmod(finds.window, low.shape[1])
            found.append(pa.table([own[0][anchor], window, finds.ids, finds.scores.astype(np.int64)], FOUND))
        return pa.concat_tables(found)
    return run


def _blocks(rows: DataFrame, size: int, name: str, *columns: str) -> tuple[DataFrame, int]:
    """Rows gathered by chance into blocks of about ``size``, vectors of one length in each, and the number of blocks."""
    n = max(1, -(-rows.count() // size))
    return rows.groupBy(F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(n)).alias("number")).agg(
        F.collect_list(F.struct("id", "label", "vector", *columns)).alias(name)), n


def best_in_windows(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` highest scores in each window of each anchor: ``anchor_id, window, rank, id, score``.

    ``vectors`` is what ``usable`` returns; ``anchors`` too, with arrays ``low`` and ``high``: the bounds of its windows,
    as many for each anchor. Only vectors of the same label count, or only those of others. Ties go to the smaller id.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (a, a_blocks), (v, v_blocks) = _blocks(anchors, ANCHORS, "anchors", "low", "high"), _blocks(vectors, VECTORS, "block")
    rows, columns = -(-a_blocks * ANCHORS // MOST_HELD), max(-(-v_blocks // CELL), min(-(-v_blocks // 4), tasks))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Cells are brought together, not joined: a row for each pair of blocks would repeat both blocks.
    a = a.select("width", "anchors", F.pmod("number", F.lit(rows)).cast("int").alias("row"), every(columns).alias("column"))
    v = v.select("width", "block", F.pmod("number", F.lit(columns)).cast("int").alias("column"), every(rows).alias("row"))
    cell = ["width", "row", "column"]
    found = a.groupBy(*cell).cogroup(v.groupBy(*cell)).applyInArrow(
        _search_cell(k, same_label), "anchor_id long, window long, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Each anchor's best ``positives`` rows of its own label, and for each of them the best ``negatives`` rows of another label
    whose score lies between ``least`` and ``most`` percent of the positive's.

    Both inputs are what ``usable`` returns, ids unique. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; a positive without negatives in its window gives no row. A row is never
    its own positive, vectors of other lengths do not match, and ties go to the smaller id.
    Scores are exact up to 2**53.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard_negatives")
    everything = [F.array(F.lit(x).cast("double")).alias(c) for c, x in (("low", "-Infinity"), ("high", "Infinity"))]
    best_in_windows(anchors.select("*", *everything), vectors, positives, True).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives").select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"),
                                                             F.col("score").alias("positive_score"))
    # Places without a positive get a window that nothing fits in.
    places = F.sequence(F.lit(1), F.lit(positives))
    scores = found.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    windows = anchors.join(scores, "id").withColumns({
        "low": F.transform(places, lambda p: F.coalesce(F.ceil(F.col("scores")[p] * least / 100).cast("double"), F.lit(float("inf")))),
        "high": F.transform(places, lambda p: F.coalesce(F.floor(F.col("scores")[p] * most / 100).cast("double"), F.lit(float("-inf"))))})
    mined = best_in_windows(windows.drop("scores"), vectors, negatives, False)
    return mined.withColumn("place", F.col("window") + 1).join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
