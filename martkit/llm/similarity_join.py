"""Join texts whose sets of five-word shingles are alike (Jaccard similarity of 0.8 or more).

A text's MinHash signature is a row of values that equal another text's at the
rate of their similarity. It is cut into bands, and texts that have a whole band in common are
candidates. Long bands give few false candidates but miss pairs, so a band is as long as it can
be while a pair at the threshold still meets in some band with the target recall.

Equal sets are joined first and count as one text with copies. Sets that
meet in a band, directly or through others, form a cluster; each cluster's sets are
then compared exactly, in pairs of blocks of bounded size, by a product of shingle
incidence matrices. Blocks report each set's number of links and a spanning forest of
them, so no list of all pairs is ever made, however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.graph import connected_components
from martkit.session import new_work_dir

WORDS = 5
SIMILARITY = 0.8
BANDS, LONGEST, RECALL = 24, 8, 0.9999
#: Sets in a block of the exact comparison; a task holds two blocks at a time.
BLOCK = 512
MULTIPLIERS, OFFSETS = np.random.default_rng(5).integers(1, 1 << 63, (2, BANDS, LONGEST), dtype=np.uint64)


def band_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest band at which pairs of this similarity still meet in some band with this recall."""
    length = LONGEST
    while length > 1 and 1 - (1 - similarity ** length) ** BANDS < recall:
        length -= 1
    return length


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of all runs of ``WORDS`` words; a shorter text is one run, a text without words has none."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(hashes) - WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(hashes))):
        runs = (runs ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def set_number(runs: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(runs.tobytes()) - (1 << 63)


def band_numbers(runs: np.ndarray, length: int) -> np.ndarray:
    """For each band a number that stands for its ``length`` values."""
    a, b = (x[:, :length].reshape(-1, 1) for x in (MULTIPLIERS | np.uint64(1), OFFSETS))
    least = np.full(len(a), ~np.uint64(0))
    for i in range(0, len(runs), 512):
        mixed = runs[None, i:i + 512] * a + b
        least = np.minimum(least, (mixed ^ mixed >> np.uint64(32)).min(1))
    nodes = np.arange(1, BANDS + 1, dtype=np.uint64)
    for values in least.reshape(BANDS, length).T:
        nodes = (nodes ^ values) * np.uint64(0xBF58476D1CE4E5B9)
        nodes ^= nodes >> np.uint64(31)
    return nodes.view(np.int64)


def _signatures(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([set_number(s) for s in sets], pa.int64()),
                 pa.array([band_numbers(s, length) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "set_id", "nodes"])
    return sign


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its shingles; leave out texts that only share an id with the one wanted."""
    for batch in batches:
        sets = [shingles(t) for t in batch["text"].to_pylist()]
        same = pa.array([set_number(s) == i for s, i in zip(sets, batch["set_id"].to_pylist(), strict=True)], pa.bool_())
        data = pa.array([s.tobytes() for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("cluster", "blocks", "set_id", "copies")), data],
                                         ["cluster", "blocks", "set_id", "copies", "shingles"]).filter(same)


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``left`` shares with each of ``right``."""
    a, b = np.concatenate(left), np.concatenate(right)
    rows, columns = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (left, right))
    shared = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    if not len(shared):
        return out
    (rows, a), (columns, b) = ((at[keep], place[keep]) for at, values in ((rows, a), (columns, b))
                               for place in [np.minimum(np.searchsorted(shared, values), len(shared) - 1)]
                               for keep in [shared[place] == values])
    for start in range(0, len(shared), 4096):
        has = [np.zeros((n, min(4096, len(shared) - start)), np.float32) for n in out.shape]
        for matrix, at, place in ((has[0], rows, a), (has[1], columns, b)):
            inside = (place >= start) & (place < start + 4096)
            matrix[at[inside], place[inside] - start] = 1
        out += has[0] @ has[1].T
    return out


def _compare(group: pa.Table) -> pa.Table:
    """Links between two blocks of a cluster (or inside one): per set their number, and a set that it is connected to."""
    rows = group.to_pydict()
    _, first = np.unique(rows["set_id"], return_index=True)  # repeated rows of one document
    ids, copies, block = (np.array(rows[c])[first] for c in ("set_id", "copies", "block"))
    sets = [np.frombuffer(rows["shingles"][i], np.uint64) for i in first]
    sizes = np.array([len(s) for s in sets], np.float32)
    common = intersections(sets, sets)
    linked = common >= np.float32(SIMILARITY) * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    if rows["one"][0] != rows["two"][0]:
        linked &= block[:, None] != block  # pairs inside a block are counted where the block meets itself
    place, before = np.arange(len(ids)), None  # ids are sorted, so the first place is the smallest id
    while before is None or (place != before).any():
        before = place
        place = np.minimum(place, np.where(linked, place, len(ids)).min(1, initial=len(ids)))
    return pa.table({"set_id": ids, "links": linked @ copies, "meets": ids[place]})


def _linked(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The set of each row of ``docs``; and each set's smallest ``doc_id``, number of links, and ``component`` of connected sets."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "similarity")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_signatures(band_length()), "doc_id long, set_id long, nodes array<long>"), "signed")
    sets = stored(signed.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")), "sets")

    under = signed.select("set_id", "nodes").dropDuplicates(["set_id"]).select("set_id", F.explode("nodes").alias("node"))
    under = stored(under, "bands")
    shared = under.groupBy("node").agg(F.min("set_id").alias("src"), F.max("set_id").alias("last")).where("src < last")
    edges = stored(under.join(shared, "node").where("set_id > src").select("src", F.col("set_id").alias("dst")).distinct(),
                   "candidates")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    clusters = connected_components(ends, edges).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = clusters.join(blocks, "cluster").join(sets, "set_id").withColumn("key", F.xxhash64("doc_id"))

    found = (docs.select(F.xxhash64("doc_id").alias("key"), "text").join(wanted.drop("doc_id"), "key")
             .select("cluster", "blocks", "set_id", "copies", "text")
             .mapInArrow(_with_shingles, "cluster long, blocks int, set_id long, copies long, shingles binary"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = found.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = stored(
        pairs.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
        .groupBy("cluster", "one", "two").applyInArrow(_compare, "set_id long, links long, meets long"), "compared")

    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = connected_components(links.select(F.col("set_id").alias("node")),
                                   compared.where("set_id != meets").select(F.col("meets").alias("src"), F.col("set_id").alias("dst")))
    sets = (sets.join(links, "set_id", "left")
            .join(classes.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
            .select("set_id", "doc_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "set_id").alias("component")))
    return signed, sets


def join_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links`` for each row of ``docs`` (``doc_id``, ``text``).

    ``n_links`` is the number of other rows whose shingle sets are alike; ``class_id`` the smallest
    ``doc_id`` among all rows connected by links. Texts without words are copies
    of each other. Rows without an id take part, and are passed over for ``class_id``
    unless the class has no other.
    """
    signed, sets = _linked(docs)
    named = sets.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return signed.select("doc_id", "set_id").join(sets.drop("doc_id").join(named, "component"), "set_id").select(
        "doc_id", "class_id", "n_links")


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near copies: one with the smallest ``doc_id``, or any if none has an id."""
    @F.arrow_udf("long")
    def set_of(texts: pa.Array) -> pa.Array:
        return pa.array([set_number(shingles(t)) for t in texts.to_pylist()], pa.int64())

    _, sets = _linked(docs)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "set_id")).alias("least")
    chosen = sets.groupBy("component").agg(least).select(F.col("least.set_id").alias("__set"), F.col("least.doc_id").alias("__id"))
    rows = docs.withColumns({"__set": set_of("text"), "__own": F.col("doc_id").cast("long")})
    kept = rows.join(chosen.withColumnRenamed("__set", "__chosen"), F.expr("__set = __chosen and __own <=> __id"), "left_semi")
    return kept.dropDuplicates(["__set"]).select(*docs.columns)
