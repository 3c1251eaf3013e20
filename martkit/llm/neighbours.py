"""Nearest vectors by cosine: a block join on 8-bit integers, then exact scores.

Vectors are scaled to length one and rounded to 8-bit integers, so a block of
queries and a block of candidates need one small matrix product for all their
approximate cosines. Rounding errors are bounded: by the Cauchy-Schwarz inequality
the true cosine differs by at most the length of either rounding residue, measured for each
vector. Pairs that cannot reach the best few under these bounds are dropped; the
others are scored again from the original vectors in double precision, and each query
keeps its best on a heap as blocks go by. The result is exact.

Queries times candidates is the size of the task by its nature. Both sides are dealt to
the cells of a grid, and a cell's blocks meet in one place, so that a task holds one cell at a time
and no pair of blocks is ever stored or sent.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of either side.
BLOCK = 4096
#: The join is a grid: blocks of queries are dealt to at least so many rows, blocks of candidates to at least so many columns.
GRID_ROWS, GRID_COLUMNS = 4, 64
#: Vectors of either side in a cell of the grid, about; beyond that the grid grows.
CELL = 65_536
#: Queries whose best are held on heaps at once; beyond that they are put by as columns, and merged by Spark.
MOST_HELD = 200_000
BLOCK_TYPES = "width int, size int, ids binary, vectors binary"


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` (doubles) without rows whose vector is missing, zero, or has a missing or non-finite component."""
    values = F.col(vector_column).cast("array<double>")
    finite = "not exists(vector, x -> x is null or isnan(x) or abs(x) = double('Infinity')) and exists(vector, x -> x != 0)"
    return vectors.select(F.col(id_column).cast("long").alias("id"), values.alias("vector")).where(
        f"id is not null and vector is not null and {finite}")


def _blocks(copies: int | None):
    """Gather a task's vectors into blocks; of equal vectors in a block only the ``copies`` smallest ids are kept."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(width)))
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], vectors[order]
            if copies:
                _, alike = np.unique(vectors, axis=0, return_inverse=True)
                place = pd.Series(alike.ravel()).groupby(alike.ravel()).cumcount().to_numpy()
                ids, vectors = ids[place < copies], vectors[place < copies]
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([len(ids)], pa.int32()),
                 pa.array([ids.tobytes()], pa.binary()), pa.array([vectors.tobytes()], pa.binary())],
                [c.split()[0] for c in BLOCK_TYPES.split(", ")])

        for batch in batches:
            ids, lists = batch["id"].to_numpy(), batch["vector"]
            widths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                for k in range(0, len(at), BLOCK):
                    part = at[k:k + BLOCK]
                    waiting.setdefault(int(width), []).append((ids[part], values[starts[part][:, None] + np.arange(width)]))
                    if sum(len(i) for i, _ in waiting[width]) >= BLOCK:
                        yield block(int(width))
        for width in list(waiting):
            yield block(width)
    return gather


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, the scale of each, and the length of what rounding took off."""
    largest = np.abs(vectors).max(1, keepdims=True)
    unit = vectors / largest  # first to a size whose squares stay finite
    unit /= np.sqrt((unit ** 2).sum(1, keepdims=True))
    scale = np.abs(unit).max(1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.sqrt(((unit - whole * scale) ** 2).sum(1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision; the same for equal rows, wherever they stand."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _vectors(block: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    return ids, np.frombuffer(block["vectors"], np.float64).reshape(len(ids), -1)


def _best_in_cell(k: int):
    def search(wanted: pa.Table, offered: pa.Table) -> pa.Table:
        heaps: dict[int, list[tuple[float, int]]] = {}
        found = []

        def put_by() -> None:
            rows = [(query, -other, score) for query, heap in heaps.items() for score, other in heap]
            found.append(pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                  ["query_id", "vec_id", "score"]))
            heaps.clear()

        asked = [(*_vectors(row), *_rounded(_vectors(row)[1])) for row in wanted.select(["ids", "vectors"]).to_pylist()]
        for at_once in offered.select(["ids", "vectors"]).to_batches(max_chunksize=1) if asked else ():
            c_ids, candidates = _vectors(at_once.to_pylist()[0])
            c, c_scale, c_off = _rounded(candidates)
            c = c.T.astype(np.float32)  # sums of products of 8-bit integers are exact in floats
            for q_ids, queries, q, q_scale, q_off in asked:
                for start in range(0, len(q_ids), 256):
                    part = slice(start, start + 256)
                    about = (q[part].astype(np.float32) @ c) * q_scale[part, None] * c_scale
                    # The rounded vectors are at most one residue longer than one; 1e-6 covers float rounding.
                    slack = q_off[part, None] + c_off * (1 + q_off[part, None]) + 1e-6
                    about[q_ids[part, None] == c_ids] = -np.inf
                    low = about - slack
                    floor = np.partition(low, -k, 1)[:, -k] if len(c_ids) > k else np.full(len(low), -np.inf)
                    floor = np.maximum(floor, [heaps[i][0][0] if len(heaps.get(i, ())) == k else -np.inf
                                               for i in q_ids[part].tolist()])
                    at, of = np.nonzero((about + slack >= floor[:, None]) & (about > -np.inf))
                    for i in range(0, len(at), 100_000):
                        a, b = at[i:i + 100_000] + start, of[i:i + 100_000]
                        for query, score, other in zip(q_ids[a].tolist(), cosines(queries[a], candidates[b]).tolist(),
                                                       c_ids[b].tolist()):
                            heap = heaps.setdefault(query, [])
                            if len(heap) < k:
                                heapq.heappush(heap, (score, -other))
                            elif (score, -other) > heap[0]:
                                heapq.heapreplace(heap, (score, -other))
                if len(heaps) > MOST_HELD:
                    put_by()
        put_by()
        return pa.concat_tables(found)
    return search


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` nearest candidates: ``query_id, rank, vec_id, score``.

    Both sides are ``id, vector`` as ``usable`` gives them, ids unique. A candidate with
    the query's id is passed over, ties go to the smaller id, and vectors of other lengths never match.
    Equal vectors compete by id alone, so of many copies in a block only the first few can be among the nearest.
    """
    rows, columns = (max(least, -(-side.count() // CELL)) for side, least in ((queries, GRID_ROWS), (candidates, GRID_COLUMNS)))

    def dealt(blocks: DataFrame, own: str, slots: int, other: str, copies: int):
        return blocks.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(slots))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))).groupBy("width", "row", "column")

    wanted = dealt(queries.repartition("id").mapInArrow(_blocks(None), BLOCK_TYPES), "row", rows, "column", columns)
    offered = dealt(candidates.mapInArrow(_blocks(k + 1), BLOCK_TYPES), "column", columns, "row", rows)
    found = wanted.cogroup(offered).applyInArrow(_best_in_cell(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
