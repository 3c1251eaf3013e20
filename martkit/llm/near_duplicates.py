"""Find near-duplicate texts by one-permutation hashing, and confirm every link on whole shingle sets.

A text's shingles, runs of five words, are hashed once. Their hash range is cut into bins, and the least
hash in each bin is one value of the signature. An empty bin takes the value of a full one, tried in
an order that is fixed for the bin, so that texts still agree at the rate of their similarity.
Texts with equal values in a whole band of bins share a bucket.

A bucket proposes a star: its smallest set against each other one, so candidates never outnumber the
bucket entries. Most buckets hold one group of copies, whose sets are then all connected. Where a
bucket's other sets are not, links between them may still be missing; only these sets are compared with each other,
in blocks of bounded size. Equal sets count once throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import parts
from martkit.llm.similarity_join import intersections
from martkit.operators.graph import connected_components
from martkit.session import new_work_dir, reliable_checkpoint

WORDS = 5
PERCENT = 85
#: At a similarity of 0.85, texts miss each other in all bands at a rate of 4 in a million; at 0.3 they meet at one of 0.007.
BANDS, BAND = 32, 7
BINS = BANDS * BAND
#: For each bin, all bins in the order in which it looks for a value when it is empty.
PROBES = np.random.default_rng(11).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
#: Sets compared with one bucket's centre in a task; and sets of either side of a block.
STAR, BLOCK = 2000, 512


class _WordHashes(dict):
    """Hashes of words met before; natural text repeats its words."""

    def __missing__(self, word: bytes) -> int:
        out = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = out
        return out


HASHES = _WordHashes()
#: Words remembered by a Python worker, about 150 bytes each.
MOST_WORDS = 300_000


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``WORDS`` words, A-Z in lower case, and where each text's begin and end.

    A shorter text is one run, a text without words has none.
    """
    if len(HASHES) > MOST_WORDS:
        HASHES.clear()
    words = [(t or "").encode().lower().split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.concatenate([np.fromiter(map(HASHES.__getitem__, w), np.uint64, len(w)) for w in words] or [np.zeros(0, np.uint64)])
    runs, text = np.zeros(len(hashes), np.uint64), np.repeat(np.arange(len(texts)), counts)
    left = (np.cumsum(counts))[text] - np.arange(len(text))  # words from here to the end of the text
    for k in range(WORDS):
        at = np.flatnonzero(left > k)
        runs[at] = (runs[at] ^ hashes[at + k]) * np.uint64(0xFF51AFD7ED558CCD)
        runs[at] ^= runs[at] >> np.uint64(32)
    whole = (left >= WORDS) | (left == counts[text]) & (left < WORDS)
    runs, text = runs[whole] * np.uint64(0xC4CEB9FE1A85EC53), text[whole]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.flatnonzero((np.diff(runs, prepend=np.uint64(0)) != 0) | (np.diff(text, prepend=-1) != 0))
    return runs[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def signatures(runs: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The least hash of each text in each bin. ``runs`` are sorted and bins are ranges, so it is the first one there."""
    bins = text * BINS + ((runs >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full, values = np.zeros(texts * BINS, bool), np.zeros(texts * BINS, np.uint64)
    full[bins[first]], values[bins[first]] = True, runs[first]
    has = np.bincount(text, minlength=texts) > 0
    empty = np.flatnonzero(~full & np.repeat(has, BINS))
    for probe in PROBES.T:
        if not len(empty):
            break
        other = empty - empty % BINS + probe[empty % BINS]
        found = full[other]
        values[empty[found]] = values[other[found]]
        empty = empty[~found]
    return values.reshape(texts, BINS)


def buckets(values: np.ndarray) -> np.ndarray:
    """For each text and band a number that stands for the band's values."""
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(values), 1))
    for k in range(BAND):
        out = (out ^ values[:, k::BAND]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def set_numbers(runs: np.ndarray, ends: np.ndarray) -> list[int]:
    """A number for each set; equal sets have the same."""
    data = runs.tobytes()
    return [xxhash.xxh3_64_intdigest(data[8 * a:8 * b]) - (1 << 63) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        runs, ends = shingles(batch["text"].to_pylist())
        sizes, n = np.diff(ends), batch.num_rows
        nodes = buckets(signatures(runs, np.repeat(np.arange(n), sizes), n))[sizes > 0]
        offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row"], pa.array(sizes, pa.int64()), pa.array(set_numbers(runs, ends), pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(nodes.ravel()))], ["doc_id", "row", "n_shingles", "set_id", "nodes"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        runs, ends = shingles(batch["text"].to_pylist())
        data, at = runs.tobytes(), (8 * ends).tolist()
        yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array([data[a:b] for a, b in zip(at, at[1:])], pa.binary())],
                                         ["set_id", "shingles"])


def linked(common: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes with so many shingles in common are alike."""
    return 100 * common >= PERCENT * (left + right - common)


def _confirm_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted, each centre before the sets that are compared with it."""
    centre = np.zeros(0, np.uint64)
    for batch in parts(batches):
        found = []
        for k, (src, dst, data) in enumerate(zip(*(batch[c] for c in ("src", "dst", "shingles")), strict=True)):
            runs = np.frombuffer(data.as_buffer(), np.uint64)
            if src == dst:
                centre = runs
            elif linked(np.int64(len(np.intersect1d(centre, runs, assume_unique=True))), len(centre), len(runs)):
                found.append(k)
        yield batch.select(["src", "dst"]).take(pa.array(found, pa.int64()))


def _compare(group: pa.Table) -> pa.Table:
    """Links between the two sides of a block: for each set of side 1, one to each component that it is linked to."""
    side = group["side"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"].combine_chunks()]
    ids, component = (group[c].to_numpy() for c in ("set_id", "component"))
    left, right = np.flatnonzero(side == 1), np.flatnonzero(side == 0)
    if not len(left) or not len(right):
        return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
    sizes = np.array([len(s) for s in sets], np.int64)
    common = intersections([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
    a, b = np.nonzero(linked(common, sizes[left][:, None], sizes[right][None]))
    a, b = left[a], right[b]
    _, first = np.unique(np.stack([a, component[b]]), axis=1, return_index=True)
    return pa.table({"src": ids[a[first]], "dst": ids[b[first]]})


def _compare_rest(left: DataFrame, components: DataFrame, known: DataFrame) -> DataFrame:
    """Links between sets of ``left`` (``first, set_id``: each set with one that it may be linked to) in different components."""
    groups = connected_components(left.select(F.col("set_id").alias("node")), left.select(F.col("first").alias("src"), F.col("set_id").alias("dst")))
    grouped = reliable_checkpoint(groups.select(F.col("node").alias("set_id"), F.col("component").alias("group")).join(components, "set_id"))
    # All sets of a group are compared with those outside its largest component.
    sizes = grouped.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max_by("component", "n").alias("main"), F.ceil(F.sum("n") / BLOCK).alias("rows"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("columns"))
    sides = grouped.join(sizes, "group")

    def side(number: int, own: str, other: str) -> DataFrame:
        rows = sides.where("component != main") if number else sides
        return rows.select("group", "set_id", "component", F.lit(number).alias("side"), F.pmod(F.xxhash64("set_id"), F.col(own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    pairs = side(0, "rows", "columns").unionByName(side(1, "columns", "rows"))
    return pairs.join(known, "set_id").groupBy("group", "rows", "columns").applyInArrow(_compare, "src long, dst long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that can be reached by links, and ``kept`` says whether it is the row's
    own. Texts without words have no shingles and are linked with nothing. Rows without
    an id take part; ``kept`` is null for them, and so is ``component_id`` where no linked row has an id. Repeated ids are kept alike.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    signed = stored(docs.mapInArrow(_sign, "doc_id long, row long, n_shingles long, set_id long, nodes array<long>"), "signed")
    sets = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least_id"), F.min("row").alias("row")), "sets")

    single = signed.where("n_shingles > 0").select("set_id", "nodes").dropDuplicates(["set_id"])
    entries = stored(single.select("set_id", F.explode("nodes").alias("node")), "entries")
    shared = entries.groupBy("node").agg(F.min("set_id").alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(shared, "node").where("set_id != centre"), "members")

    # Stars: each bucket's centre against its other sets.
    edges = stored(members.groupBy(F.col("centre").alias("src"), F.col("set_id").alias("dst")).agg(
        F.ceil(F.max("size") / STAR).alias("tasks")), "candidates")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()
    found = docs.join(sets.join(ends, "set_id").select("set_id", "row"), "row").select("set_id", "text").mapInArrow(
        _shingle_rows, "set_id long, shingles binary")
    known = stored(found.groupBy("set_id").agg(F.max("shingles").alias("shingles")), "shingles")
    edges = edges.select("src", "dst", F.pmod(F.xxhash64("dst"), "tasks").alias("task"))
    compared = edges.unionByName(edges.select("src", F.col("src").alias("dst"), "task").distinct())
    stars = stored(compared.join(known.withColumnRenamed("set_id", "dst"), "dst").repartition("src", "task")
                   .sortWithinPartitions("src", "task", F.col("dst") != F.col("src"))
                   .select("src", "dst", "shingles").mapInArrow(_confirm_stars, "src long, dst long"), "stars")
    nodes = known.select(F.col("set_id").alias("node"))
    components = stored(connected_components(nodes, stars).withColumnRenamed("node", "set_id"), "components")

    # Buckets whose other sets are not all connected: these sets are compared with each other.
    several = members.where("size > 2").join(components, "set_id").select("node", "set_id", "component")
    open_ = several.groupBy("node").agg(F.min("set_id").alias("first"), F.min("component").alias("low"),
                                        F.max("component").alias("high")).where("low < high")
    left = stored(several.join(open_, "node").select("first", "set_id", "component").distinct(), "unconnected")
    final = components
    if not left.isEmpty():
        rest = stored(_compare_rest(left, components, known), "rest")
        final = connected_components(nodes, rest.unionByName(components.select(F.col("set_id").alias("src"), F.col("component").alias("dst")))
                                     ).withColumnRenamed("node", "set_id")
    joined = sets.join(final, "set_id", "left").select(
        "set_id", "least_id", F.coalesce("component", "set_id").alias("component"))
    named = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_set = joined.join(named, "component").select("set_id", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id") == own).alias("kept"))
