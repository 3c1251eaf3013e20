"""Token-id files: one framed binary record per document, with an offset index.

A record is::

    length   8 bytes, little endian: bytes of the payload
    check    4 bytes: masked CRC-32 of the length
    payload  8 bytes document id, 1 byte width, then the token ids
    check    4 bytes: masked CRC-32 of the payload
    0x0A     end of record

``width`` is 2 or 4, the bytes per token id; 128 is added where the document
id is missing. A checksum is masked (rotated by 15 bits, plus a constant) so
that a record stored inside another does not check out by chance.

The files are written by Spark's text writer, record by record and by its
commit protocol, so any file system that Spark knows will do and a task that is
run again leaves nothing behind. The index is a Parquet table beside them with
one row per record. With it a training job reads records in any order by seeking.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.batches import parts
from martkit.llm.encoding import ID, json_encoder

HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
DOCUMENT = struct.Struct("<qB")
NO_ID = 128
END = b"\n"
INDEX_TYPES = ("file string, record long, offset long, length long, doc_id long, n_tokens long, "
               "ids_crc32 long, start_in_file long")


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """The record of one document, without the end byte that the writer adds."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    data = DOCUMENT.pack(doc_id or 0, width + NO_ID * (doc_id is None)) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return length + TAIL.pack(masked(length)) + data + TAIL.pack(masked(data))


def read_record(file: BinaryIO, offset: int) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of the record at ``offset``; fails if a checksum does not match."""
    file.seek(offset)
    length, check = HEAD.unpack(head := file.read(HEAD.size))
    if masked(head[:8]) != check:
        raise ValueError(f"damaged record length at offset {offset}")
    return _payload(file.read(length), TAIL.unpack(file.read(TAIL.size))[0], offset)


def _payload(data: bytes | memoryview, check: int, offset: int) -> tuple[int | None, np.ndarray]:
    if masked(data) != check:
        raise ValueError(f"damaged record at offset {offset}")
    doc_id, width = DOCUMENT.unpack_from(data)
    ids = np.frombuffer(data, f"<u{width % NO_ID}", offset=DOCUMENT.size).astype(ID)
    return None if width >= NO_ID else doc_id, ids


def records(content: bytes) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """Offset, length, document id and token ids of each record of a file, in order."""
    view, at = memoryview(content), 0
    while at < len(view):
        length, check = HEAD.unpack_from(view, at)
        if masked(view[at:at + 8]) != check:
            raise ValueError(f"damaged record length at offset {at}")
        end = at + HEAD.size + length
        yield at, HEAD.size + length + TAIL.size + len(END), *_payload(
            view[at + HEAD.size:end], TAIL.unpack_from(view, end)[0], at)
        at = end + TAIL.size + len(END)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode each document, append ``end_id``, and write records in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left alone. A
    missing text counts as empty and a missing id sorts first; repeated ids and
    rows each get their record, in an order fixed by their text. Texts, not ids,
    are dealt out by range, so that each is encoded once. There is a file for
    each shuffle partition: set their number so that a file fits in a task's
    memory.
    """
    @F.arrow_udf("binary")
    def framed(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        end, encoder, frames = np.array([end_id], ID).tobytes(), json_encoder(tokenizer), []
        for part in parts([pa.RecordBatch.from_arrays([doc_ids, texts], ["doc_id", "text"])]):
            encoded = encoder.encode(part["text"].to_pylist())
            frames.append(pa.array([frame(i, np.frombuffer(ids + end, ID))
                                    for i, ids in zip(part["doc_id"].to_pylist(), encoded, strict=True)], pa.binary()))
        return pa.concat_arrays(frames)

    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select(framed("doc_id", "text").cast("string"))
     .write.text(folder, lineSep=END.decode()))


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows, start = [], 0
            for k, (at, length, doc_id, ids) in enumerate(records(content.as_buffer())):
                rows.append((path, k, at, length, doc_id, len(ids), zlib.crc32(ids), start))
                start += len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if n == 0 else pa.int64()) for n, c in enumerate(zip(*rows))],
                    names=[c.split()[0] for c in INDEX_TYPES.split(", ")])


def write_index(spark: SparkSession, folder: str, index: str) -> None:
    """Read every record file in ``folder``, check it, and write the table of offsets."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    files.select("path", "content").mapInArrow(_index_batches, INDEX_TYPES).write.parquet(index)


def sequence_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: the tokens of all records before this one, over all files in order.

    Files are in order of their part numbers. Only the files' totals, one row each, are put in order in one place.
    """
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select(
        "file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return index.join(files, "file").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")
