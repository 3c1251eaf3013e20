"""Pack tokenised documents into as few training sequences as possible.

Only the number of pieces of each length decides how they are packed, so the
plan is made from that table alone: at most one row per length, whatever the
size of the corpus. Pieces above a third of the capacity go at most two to a
sequence. They are matched greedily, the longest first, each with the longest
partner that fits. Shorter pieces then fill the remaining gaps, longest first,
each in the smallest gap that holds it. Sequences filled alike are planned as one
row with a count, and pieces take their places by their number among those of
their length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.batches import parts
from martkit.llm.encoding import ID, json_encoder

PIECE_TYPES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
#: Pieces of one length are numbered in so many groups, so that a common length keeps many tasks busy.
GROUPS = 256


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = True) -> DataFrame:
    """Encode each document, append ``end_id``, and cut those above ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a missing text counts as empty. All
    pieces of a cut document but the first are ``capacity`` long. Without
    ``keep_ids`` the column ``ids`` (little-endian 32-bit ids) stays empty.
    """
    end = np.array([end_id], ID).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = json_encoder(tokenizer), capacity * ID.itemsize
        for batch in parts(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                ids += end
                cuts = [0, *range(len(ids) % width or width, len(ids) + 1, width)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, k, a // ID.itemsize, (b - a) // ID.itemsize, zlib.crc32(own := ids[a:b]),
                                 own if keep_ids else None))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)],
                                                 names=[c.split()[0] for c in PIECE_TYPES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_TYPES)


class Place(NamedTuple):
    """Where the pieces of one length from number ``first`` on go: ``each`` to a sequence, side by side."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Place]:
    """Places for all pieces, given how many there are of each length.

    The plan has a few rows per length at most, as each length splits at most
    one kind of gap. A length above ``capacity`` raises ValueError.
    """
    if counts and max(counts) > capacity:
        raise ValueError(f"a piece of {max(counts)} tokens does not fit into {capacity}")
    left, taken, places, sequences = Counter(counts), Counter(), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)

    def put(length: int, sequence: int, number: int, each: int, offset: int) -> None:
        places.append(Place(length, taken[length], sequence, each, offset))
        taken[length] += number
        left[length] -= number

    large = sorted(x for x in counts if 3 * x > capacity and counts[x] > 0)
    while large:
        longest = large[-1]
        fits = bisect.bisect_right(large, capacity - longest)
        partner = large[fits - 1] if fits else None
        if partner is None:
            number = left[longest]
        else:
            number = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            if not number:  # the last one of its length has no equal left
                partner = large[fits - 2] if fits > 1 else None
                number = min(1, left[partner]) if partner is not None else 1
        if partner == longest:
            put(longest, sequences, 2 * number, 2, 0)
        else:
            put(longest, sequences, number, 1, 0)
            if partner is not None:
                put(partner, sequences, number, 1, longest)
        gaps[capacity - longest - (partner or 0)].append((sequences, number))
        sequences += number
        large = [x for x in large if left[x]]

    for length in sorted((x for x in counts if 3 * x <= capacity and counts[x] > 0), reverse=True):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                number = -(-left[length] // (capacity // length))
                gaps[gap := capacity].append((sequences, number))
                sequences += number
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            each = gap // length
            full = min(number, left[length] // each)
            if full:
                put(length, first, full * each, each, capacity - gap)
                gaps[gap - each * length].append((first, full))
            if full < number and (rest := left[length]):
                put(length, first + full, rest, rest, capacity - gap)
                gaps[gap - rest * length].append((first + full, 1))
                full += 1
            if full < number:
                gaps[gap].append((first + full, number - full))
    return places


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``cut`` by its ``length``.

    ``cut`` is read several times and has to give the same rows each time: pass a
    written table. It needs the columns of ``pieces``; rows alike in all of them may
    swap places. Offsets have no gaps from 0 on.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(GROUPS)).cast("int")
    grouped = cut.withColumn("__group", group)
    sizes = grouped.groupBy("length", "__group").agg(F.count("*").alias("__n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "__group", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    order = Window.partitionBy("length", "__group").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (grouped.withColumn("__k", F.row_number().over(order) - 1)
                .join(before, ["length", "__group"]).withColumn("__k", F.col("__k") + F.col("__before")))

    places = np.array(sorted(plan(counts, capacity)) or [(0,) * 5], np.int64)
    # One number orders the places by length, then by the first piece's number.
    starts = (places[:, 0] << 48) + places[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        at = places[np.searchsorted(starts, (length << 48) + number, "right") - 1]
        nth = number - at[:, 1]
        return pa.StructArray.from_arrays([pa.array(at[:, 2] + nth // at[:, 3]),
                                           pa.array(at[:, 4] + nth % at[:, 3] * length)], ["sequence_id", "offset"])

    return numbered.withColumn("__at", place("length", "__k")).select(
        *cut.columns, "__at.sequence_id", "__at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its token ids as bytes, and its documents in order. Needs ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, x) -> concat(a, x.ids))").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"))
