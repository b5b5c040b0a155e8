"""WARC archives of web pages: written by Spark, and read back from any byte range of a file.

A reader that starts in the middle of an archive finds places that look like the
start of a record, but a payload can hold the same bytes.  Each such candidate
names its successor through its length.  Only the candidates that the chain from
the start of the file reaches are records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from complaintlake.llm.stages import stored, text_or_empty
from complaintlake.session import new_run_dir, table_path

MAGIC = "WARC/1.0\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_digest(hexadecimal: Column) -> Column:
    """A SHA-1 digest in base 32 from its hexadecimal form, 5 digits (4 symbols) at a time."""
    symbols = []
    for at in range(1, 41, 5):
        bits = F.conv(F.substring(hexadecimal, at, 5), 16, 10).cast("int")
        symbols += [F.substring(F.lit(BASE32), F.shiftright(bits, shift) % 32 + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*symbols)


def archive_records(pages: DataFrame, revisit_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One WARC record per page as text, without the last line end: ``record``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    smallest id is a response; the others are revisits, which name it and leave
    the payload out.  The HTTP header in a record gives the full payload's
    length.  A null page is an empty payload; a null url leaves its header out.
    Of rows that repeat the smallest id, each is a response.
    """
    html = text_or_empty(html_column)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"))
    rows = rows.withColumns({"sha1": F.sha1("html"), "size": F.octet_length("html")})
    first = rows.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    # Stored, so that its size is known: if it is small, no payload is shuffled.
    first = stored(pages.sparkSession, first.where("copies > 1").select("sha1", "first"), "warc-copies")
    rows = rows.join(first, "sha1", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">\r\n"))
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A"), F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), base32_digest(F.col("sha1")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name(F.col("first")))).otherwise("\r\n"),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    return rows.select(F.concat(header, block, F.lit("\r\n")).alias("record"))


def write_archives(pages: DataFrame, path: str, **options) -> None:
    """Write the pages' records to WARC files under ``path``, one file per task."""
    archive_records(pages, **options).write.option("lineSep", "\r\n").text(path)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two places that look like the start of a record.

    ``file, block, at, size`` place the text, ``at`` counting from the first
    candidate that the task read in its byte range; ``length`` is what the record
    would measure from its magic to its end.
    """
    parts = spark.read.option("lineSep", MAGIC).text(path)
    parts = parts.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, at = None, 0
        for batch in batches:
            starts, sizes, lengths = [], [], []
            for row in range(batch.num_rows):
                here = (batch.column(0)[row], batch.column(1)[row])
                if here != place:
                    place, at = here, 0
                content = batch.column(2)[row].as_py()
                head, found, _ = content.partition(b"\r\n\r\n")
                size = next((line[15:].strip() for line in head.split(b"\r\n") if line[:15].lower() == b"content-length:"), b"")
                starts.append(at), sizes.append(len(content))
                lengths.append(len(MAGIC) + len(head) + 4 + int(size) + 4 if found and size.isdigit() else None)
                at += len(content) + len(MAGIC)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(lengths, pa.int64()), batch.column(2)], names=["file", "block", "at", "size", "length", "content"])

    return parts.mapInArrow(run, "file string, block bigint, at bigint, size bigint, length bigint, content binary")


def reachable(spark: SparkSession, pointers: DataFrame) -> DataFrame:
    """The ``file, start`` that the chain from the start of each file reaches, by pointer jumping.

    ``pointers`` has ``file, start, next``.  Every round doubles how far a pointer
    jumps and how much of the chain is known, so a file of n records takes about
    log2(n) rounds.
    """
    jumps = stored(spark, pointers, "warc-chain")
    known = jumps.where("start = 0").select("file", "start")
    while not jumps.isEmpty():
        landed = known.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        known = stored(spark, known.unionByName(landed).distinct(), "warc-chain")
        jumps = stored(spark, jumps.join(further, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "warc-chain")
    return known


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``: ``file, start, header, block``.

    Files are read in byte ranges.  A payload that holds the magic of a record is
    put together again from its parts; only those payloads are shuffled.
    """
    parts = _candidates(spark, path)
    where = stored(spark, parts.drop("content"), "warc-candidates")
    ranges = where.groupBy("file", "block").agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes"))
    # The text before the first magic of a file is empty, so its first record starts at 0.
    before = F.sum("bytes").over(Window.partitionBy("file").orderBy("block")) - F.col("bytes") - len(MAGIC)
    ranges = stored(spark, ranges.select("file", "block", before.alias("before")), "warc-ranges")
    placed = where.join(ranges, ["file", "block"]).withColumn("start", F.col("before") + F.col("at"))
    pointers = placed.where("length IS NOT NULL AND start >= 0").select("file", "start", (F.col("start") + F.col("length")).alias("next"))
    records = reachable(spark, pointers)
    marked = placed.join(records.withColumn("real", F.lit(True)), ["file", "start"], "left")
    along = Window.partitionBy("file").orderBy("start")
    record = F.max(F.when(F.col("real"), F.col("start"))).over(along)
    real = F.coalesce("real", F.lit(False))
    whole = real & F.lead(real, 1, True).over(along)
    rest = marked.withColumns({"record": record, "whole": whole}).where("NOT whole").select("file", "block", "at", "start", "record")
    rest = stored(spark, rest, "warc-parts")
    place = ["file", "block", "at"]
    single = parts.join(rest, place, "left_anti").join(ranges, ["file", "block"])
    single = single.select("file", (F.col("before") + F.col("at")).alias("start"), "content")
    split = parts.join(rest.where("record IS NOT NULL"), place).groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "content"))).alias("parts"))
    content = F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["content"], lambda text, part: F.concat(text, F.lit(MAGIC).cast("binary"), part["content"]))
    return _split(single.unionByName(split.select("file", F.col("record").alias("start"), content.alias("content"))))


def _split(records: DataFrame) -> DataFrame:
    """Header text and block of each record."""

    @F.arrow_udf("header string, block binary")
    def split(contents: pa.Array) -> pa.Array:
        pairs = []
        for content in contents:
            head, _, rest = content.as_py().partition(b"\r\n\r\n")
            size = next(int(line[15:]) for line in head.split(b"\r\n") if line[:15].lower() == b"content-length:")
            pairs.append({"header": head.decode("utf-8", "replace"), "block": rest[:size]})
        return pa.array(pairs, pa.struct([("header", pa.string()), ("block", pa.binary())]))

    return records.withColumn("__split", split("content")).select("file", "start", "__split.header", "__split.block")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    path = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return page_records(read_archives(spark, path))


def page_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of records of archived pages.

    A response's digest is computed from its payload; a revisit has no payload,
    so its digest and length come from its headers.
    """
    field = lambda name, value: F.regexp_extract("header", rf"(?m)^{name}: {value}\r?$", 1)

    @F.arrow_udf("payload_bytes bigint, payload_digest string")
    def payload(blocks: pa.Array) -> pa.Array:
        found = []
        for block in blocks:
            head, _, body = block.as_py().partition(b"\r\n\r\n")
            size = next(int(line[15:]) for line in head.split(b"\r\n") if line[:15].lower() == b"content-length:")
            digest = base64.b32encode(hashlib.sha1(body).digest()).decode() if len(body) == size else None
            found.append({"payload_bytes": size, "payload_digest": digest})
        return pa.array(found, pa.struct([("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))

    read = records.withColumn("payload", payload("block"))
    return read.select(
        field("WARC-Record-ID", "<urn:page:(-?\\d*)>").try_cast("bigint").alias("page_id"),
        F.col("payload.payload_bytes"),
        F.coalesce("payload.payload_digest", field("WARC-Payload-Digest", "sha1:(\\w+)")).alias("payload_digest"),
        field("WARC-Type", "(\\w+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?\\d*)>").try_cast("bigint").alias("refers_to"),
    )
