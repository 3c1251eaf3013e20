"""Draw documents that resemble a target collection, by importance weights of hashed word runs.

Runs of consecutive words are features, counted in a fixed number of buckets by their CRC-32. A bucket's
gain says how much more common it is in the target than in the documents; a document's weight is the
sum of its gains. Gumbel noise on top makes the highest scores a draw without replacement
in proportion to the exponentials of the weights.

The words of a text are joined by single spaces and scanned once, keeping the running CRC at each word's
start and end. The CRC of any run follows from two of them: the one before the run is
moved over the run's length, a linear map over GF(2), and cancelled from the one at its end.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import parts
from martkit.operators.ordered import number_rows
from martkit.session import new_work_dir

#: Letters A-Z in lower case; all ASCII characters but letters and digits become spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: The reflected polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
#: Runs may be as long as 2 to this power bytes.
LENGTH_BITS = 31
Bucket = np.dtype("<u4")


def _moved(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each byte of a CRC."""
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def _shift_tables() -> np.ndarray:
    """Maps that move a CRC over 1, 2, 4, 8... zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = step >> 1 ^ np.where(step & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    bytes_at = np.arange(256, dtype=np.uint32)[None] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [bytes_at >> 8 ^ step[bytes_at & 255]]
    while len(tables) < LENGTH_BITS:
        tables.append(_moved(tables[-1], tables[-1]))
    return np.array(tables)


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved over so many bytes."""
    out = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        out[at] = _moved(SHIFTS[k], out[at])
    return out


def run_hashes(texts: list[str | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words; the text that each is from, in order; and each text's number of words."""
    ends, sizes, counts = [], [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if words := (text or "").encode().translate(WORD_BYTES).split():
            pieces = b" ".join(words).replace(b" ", b"\n ").split(b"\n")
            ends.extend(accumulate(pieces[1:], lambda crc, piece: zlib.crc32(piece, crc), initial=zlib.crc32(pieces[0])))
            sizes.extend(map(len, words))
            counts[i] = len(words)
    text, size = np.repeat(np.arange(len(texts)), counts), np.array(sizes, np.int64)
    crc_at_end, place = np.array(ends, np.uint32), np.cumsum(size + 1)
    # One step on from the word before: over the space between them. A text's first word starts at nothing.
    before = ~np.roll(crc_at_end, 1)
    crc_at_start = ~(before >> 8 ^ SHIFTS[0][0][(before ^ 32) & 255])
    crc_at_start[np.flatnonzero(np.diff(text, prepend=-1))] = 0
    hashes, owners = [], []
    for more in range(min(longest, len(text))):
        last = np.arange(more, len(text))
        last = last[text[last] == text[last - more]]
        first = last - more
        hashes.append(crc_at_end[last] ^ shifted(crc_at_start[first], place[last] - place[first] + size[first]))
        owners.append(text[last])
    if not hashes:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), counts
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(hashes)[order], owner[order], counts


def with_features(docs: DataFrame, key: str, longest: int, buckets: int) -> DataFrame:
    """``key, n_words, features`` of each row: the buckets of its word runs, repeats included, as 32-bit integers."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            hashes, owner, counts = run_hashes(batch["text"].to_pylist(), longest)
            data = (hashes % np.uint32(buckets)).astype(Bucket).tobytes()
            ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows)) * Bucket.itemsize
            rows = [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(counts), pa.array(rows, pa.binary())],
                                             ["key", "n_words", "features"])

    return docs.select(F.col(key).cast("long").alias("key"), "text").mapInArrow(
        hashed, "key long, n_words long, features binary").withColumnRenamed("key", key)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds. A task hands on one sum a bucket, so what is collected has a fixed size."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in parts(batches):
            for row in batch["features"]:
                sums += np.bincount(np.frombuffer(row.as_buffer(), Bucket), minlength=buckets)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents, rounded down."""
    all_own, all_target = (float(x.sum() + len(x)) for x in (own, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_own / ((s + 1.0) * all_target)))
                     for s, t in zip(own.tolist(), target.tolist(), strict=True)], np.int64)


def noise(key: str, seed: str) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the row's key alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Weigh all of ``docs`` (``doc_id``, ``text``) against ``target`` (``text``) and draw ``percent`` of them.

    Returns ``doc_id, n_features, weight, score, rank`` for every row. Ranks count the rows drawn from 1, highest score
    first, ties by smaller ``doc_id``; rows not drawn have none. Only texts of ``least_words`` words or more
    can be drawn, and the percentage is of those. Missing and empty texts have no features and
    weigh nothing. Rows without an id share one noise value and come last among ties; repeated rows each count.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "resampling")
    with_features(docs, "doc_id", longest, buckets).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    wanted = with_features(target.select(F.lit(0).alias("doc_id"), "text"), "doc_id", longest, buckets)
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    @F.arrow_udf("long")
    def weight(rows: pa.Array) -> pa.Array:
        return pa.array([int(gain[np.frombuffer(row.as_buffer(), Bucket)].sum()) for row in rows], pa.int64())

    size = F.octet_length("features").cast("long") / Bucket.itemsize
    weighed = features.select("doc_id", "n_words", size.cast("long").alias("n_features"), weight("features").alias("weight"))
    scored = weighed.withColumns({"score": F.col("weight") + noise("doc_id", seed), "short": F.col("n_words") < least_words})
    drawn = features.where(F.col("n_words") >= least_words).count() * percent // 100
    ranked = number_rows(scored, [F.asc("short"), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
