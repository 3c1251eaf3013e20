"""Web archives: write pages as WARC files, and audit replicas with hash trees.

A tree's leaves are the hashes of an archive's records in order of file and
offset. Above them stand ranges of offsets, each hashed from the hashes of what begins in it,
then files and ranges of files, up to one root. Replicas with equal roots are the same. Where
roots differ, only the children of nodes that differ are compared, level by level,
until the damaged records are found.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import new_work_dir

END = "\r\n\r\n"
GZIP = b"\x1f\x8b"
NEXT_RECORD = b"\r\n\r\nWARC/1."
#: A node covers 2 to this power as much as each of its children; records are gathered by ranges of 64 KiB first.
FANOUT_BITS, RANGE_BITS = 8, 16
#: Levels of offset ranges above the records, enough for files of a terabyte, and levels of file ranges.
RANGE_LEVELS, FILE_LEVELS = 4, 3


def assign_files(pages: DataFrame, folder: str, files: int) -> DataFrame:
    """Decide once which of ``files`` files each page belongs in, and where; store the pages so in ``folder``.

    Returns the stored pages with their ``file`` and ``place``, in order of ``page_id``; equal ids are ordered
    by address and content. Spark draws the borders between files from a sample that differs from
    call to call, so replicas can only be compared if all are written from one such assignment.
    """
    order = ["page_id", "url", F.xxhash64("html")]
    (pages.select("page_id", "url", "html").repartitionByRange(files, *order).sortWithinPartitions(*order)
     .withColumns({"file": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).write.parquet(folder))
    return pages.sparkSession.read.parquet(folder)


def _record(html: Column, date: str) -> Column:
    """A page as a WARC record, without the line breaks that end it."""
    name = F.regexp_replace(F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), "url")),
                            "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    address = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"),
                       F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), name, F.lit(">")), F.lit(f"WARC-Date: {date}"),
                       address, F.lit("Content-Type: text/html; charset=utf-8"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(html)))
    return F.concat(head, F.lit(END), html)


def write_replicas(pages: DataFrame, folder: str, date: str, files: int, bodies: dict[str, Column],
                   compression: str = "gzip") -> dict[str, str]:
    """Write several replicas of an archive at once; return the folder of each.

    ``bodies`` names the replicas and the page body that each holds. Pages are dealt out and sorted once, and each task writes
    its file of every replica, so the replicas agree in which file and in what order their records are.
    Files are compressed by gzip, or not at all with "none"; audits take either. Otherwise as ``write_archive``.
    """
    order = ["page_id", "url", F.xxhash64("html")]
    dealt = pages.select("page_id", "url", "html").repartitionByRange(files, *order)
    copies = F.array(*[F.struct(F.lit(k).alias("replica"), _record(F.coalesce(body, F.lit("")), date).alias("value"))
                       for k, body in bodies.items()])
    keyed = dealt.select(F.col("page_id").alias("a"), F.col("url").alias("b"), F.xxhash64("html").alias("c"), F.explode(copies).alias("x"))
    (keyed.select("a", "b", "c", "x.*").sortWithinPartitions("replica", "a", "b", "c").select("replica", "value")
     .write.partitionBy("replica").text(folder, compression=compression, lineSep=END))
    return {name: f"{folder}/replica={name}" for name in bodies}


def write_archive(pages: DataFrame, folder: str, date: str, files: int) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``files`` WARC files, in order of ``page_id``.

    Pages from ``assign_files`` (with the same ``files``) go where that put them, whatever became of their content
    since; write replicas from these. Other pages are dealt out anew at each call.

    Each page is a record of type "resource". A missing page body is an empty
    one, a missing address leaves its header line out, and line breaks in an
    address are dropped. ``date`` is written as given (``2024-01-01T00:00:00Z``).
    Equal ids are ordered by address and content.
    """
    order = ["page_id", "url", F.xxhash64("html")]
    if {"file", "place"} <= set(pages.columns):
        dealt = pages.select("page_id", "url", "html", "file", "place").repartitionById(files, "file").sortWithinPartitions("place")
    else:
        dealt = pages.select("page_id", "url", "html").repartitionByRange(files, *order).sortWithinPartitions(*order)
    dealt.select(_record(F.coalesce("html", F.lit("")), date)).write.text(folder, lineSep=END)


def records(content: bytes) -> Iterator[tuple[int, int, str | None]]:
    """Offset, length and record id of each record of a file's uncompressed content.

    Where a damaged header gives no right length, the record goes up to the next one's first line.
    """
    at, end = 0, END.encode()
    while at < len(content):
        body = content.find(end, at)
        head = content[at:body] if body >= 0 else b""
        length = re.search(rb"(?i)\r\nContent-Length: *(\d+)", head)
        stop = body + 2 * len(end) + int(length[1]) if length else -1
        if not length or content[stop - len(end):stop] != end or content[stop:stop + 7] not in (b"", b"WARC/1."):
            following = content.find(NEXT_RECORD, at)
            stop = following + len(end) if following >= 0 else len(content)
        name = re.search(rb"WARC-Record-ID: *<([^>\r\n]*)>", head)
        yield at, stop - at, name[1].decode("utf-8", "replace") if name else None
        at = stop


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            data = content.as_py()
            if data.startswith(GZIP):
                data = gzip.decompress(data)
            file = int(re.search(r"part-(\d+)", path)[1])
            if rows := [(file, at, length, name, hashlib.sha256(data[at:at + length]).hexdigest())
                        for at, length, name in records(data)]:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)],
                                                 ["file", "at", "length", "record", "digest"])


def _grown(level: int) -> tuple[str, str]:
    """A node's parent: its file and offset numbers one level up."""
    if level <= RANGE_LEVELS:
        return "file", f"shiftright(at, {RANGE_BITS if level == 1 else FANOUT_BITS})"
    return f"shiftright(file, {FANOUT_BITS})", "at"


def audit(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Records that differ between two replicas: ``file, offset, record, length_first, length_second, status``.

    ``status`` is "changed", "only in first" or "only in second"; equal replicas give no rows. Files
    are matched by their part number. A record that grew or shrank moves those
    after it in its file, which then count as differing in place.
    """
    folder = new_work_dir(spark, "fixity")

    def leaves(replica: str, name: str) -> DataFrame:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(replica)
        return files.select("path", "content").mapInArrow(
            _leaves, "file long, at long, length long, record string, digest string").withColumn("replica", F.lit(name))

    leaves(first, "first").unionByName(leaves(second, "second")).write.parquet(f"{folder}/0")
    levels = RANGE_LEVELS + FILE_LEVELS
    for level in range(1, levels + 1):
        file, at = _grown(level)
        # A node's children are at most 256 nodes, or the records that begin within 64 KiB.
        children = F.array_sort(F.collect_list(F.struct("file", "at", "digest")))
        (spark.read.parquet(f"{folder}/{level - 1}").groupBy("replica", F.expr(file).alias("up_file"), F.expr(at).alias("up_at"))
         .agg(F.sha2(F.to_json(children), 256).alias("digest"))
         .select("replica", F.col("up_file").alias("file"), F.col("up_at").alias("at"), "digest")
         .write.parquet(f"{folder}/{level}"))

    differing = None
    for level in range(levels, -1, -1):
        nodes = spark.read.parquet(f"{folder}/{level}")
        if differing is not None:
            file, at = _grown(level + 1)
            parents = differing.select(F.col("file").alias("up_file"), F.col("at").alias("up_at"))
            nodes = nodes.withColumns({"up_file": F.expr(file), "up_at": F.expr(at)}).join(parents, ["up_file", "up_at"], "left_semi")
        both = [F.max(F.when(F.col("replica") == name, F.col(c))).alias(f"{c}_{name}")
                for c in ("digest", *["length", "record"] * (level == 0)) for name in ("first", "second")]
        differing = nodes.groupBy("file", "at").agg(*both).where("not digest_first <=> digest_second")
    return differing.select("file", F.col("at").alias("offset"), F.coalesce("record_first", "record_second").alias("record"),
                            "length_first", "length_second",
                            F.expr("case when digest_second is null then 'only in first' when digest_first is null "
                                   "then 'only in second' else 'changed' end").alias("status"))
