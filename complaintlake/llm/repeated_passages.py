"""Removal of passages that stand elsewhere in the corpus, found by a distributed suffix sort.

A start is repeated when the ``length`` bytes from it also start elsewhere.  As in
prefix doubling, a start is ranked by the pair of a shorter stretch from it and
the stretch that reaches the full length.  Spark sorts the pairs of all texts, and
each is compared with its neighbours: a start whose shorter stretch is unique
drops out, equal pairs are repeated.

Sorting every byte of a corpus would move it many times over, so two rounds run.
The first one sorts runs of starts that share a sampled position; the sample
depends on the bytes around it only, so copies are sampled alike.  A run whose
whole reach stands elsewhere is repeated.  The second round sorts single starts,
but only those of runs that are repeated in part: the ends of passages.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from complaintlake.llm.stages import stored
from complaintlake.llm.tables import documents as documents_table

LENGTH = 400
# Starts that one sampled position can stand for in the first round, and the bytes that decide the sample.
RUN = 128
GRAM = 8
STARTS_PER_BLOCK = 1 << 18
LOWER = np.uint64(0xFFFFFFFF)
KEYS = "head bigint, tail bigint, doc_id {}, version bigint, lo bigint, size bigint"


@functools.lru_cache(maxsize=1)
def _fingerprint_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of an odd number and of its inverse modulo 2^64."""
    values = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    factor = 0x9E3779B97F4A7C15
    powers = [np.multiply.accumulate(np.array([1] + [base] * size, dtype=np.uint64)) for base in (factor, pow(factor, -1, 1 << 64))]
    return values, *powers


def ranked_runs(text: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int, run: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``lo, size, head, tail`` of runs of starts within the ascending ranges ``begins`` to ``ends`` of ``text``.

    A run holds at most ``run`` starts, a power of two.  ``head`` is a
    fingerprint of bytes that all its starts reach, ``tail`` one of all bytes
    that any of them reaches.
    """
    values, powers, inverse = _fingerprint_tables(STARTS_PER_BLOCK + length)
    common = length - run + 1 if run > 1 else length // 2
    for at in range(0, len(text), STARTS_PER_BLOCK):
        own = slice(np.searchsorted(ends, at, "right"), np.searchsorted(begins, at + STARTS_PER_BLOCK))
        if own.start >= own.stop:
            continue
        data = text[at : at + STARTS_PER_BLOCK + length - 1]
        step = np.zeros(STARTS_PER_BLOCK + 1, dtype=np.int32)
        np.add.at(step, np.maximum(begins[own] - at, 0), 1)
        np.add.at(step, np.minimum(ends[own] - at, STARTS_PER_BLOCK), -1)
        starts = np.flatnonzero(np.cumsum(step[:-1]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[: len(data)], dtype=np.uint64)])
        sampled = starts
        if run > 1:
            grams = (sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1]
            least = grams & ~LOWER | np.arange(len(grams), dtype=np.uint64)
            reach = 1
            while reach < run:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            sampled = (least[starts] & LOWER).astype(np.int64)
        first = np.flatnonzero((np.diff(sampled, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        lo, place, size = starts[first], sampled[first], np.diff(first, append=len(starts))
        head = (sums[place + common] - sums[place]) * inverse[place]
        tail = (sums[lo + size - 1 + length] - sums[lo]) * inverse[lo] + (place - lo).astype(np.uint64)
        yield lo + at, size, head.view(np.int64), tail.view(np.int64)


def _ranked(texts: DataFrame, length: int, run: int) -> DataFrame:
    """The runs of all texts' ``open`` ranges, with their ranks."""

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, ranges = batch.column(2).cast(pa.large_binary()), batch.column(3)
            if not len(content) or not len(ranges.flatten()):
                continue
            text = np.frombuffer(content.buffers()[2] or b"", dtype=np.uint8)
            begins = np.frombuffer(content.buffers()[1], dtype=np.int64)[content.offset :][: len(content)]
            counts = np.array([len(x) for x in ranges], dtype=np.int64)
            lo, size = (ranges.flatten().field(i).to_numpy() for i in range(2))
            lo = lo + np.repeat(begins, counts)
            for start, starts, head, tail in ranked_runs(text, lo, lo + size, length, run):
                row = np.searchsorted(begins, start, "right") - 1
                owner = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(head), pa.array(tail), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(start - begins[row]), pa.array(starts)], names=["head", "tail", "doc_id", "version", "lo", "size"])

    return texts.select("doc_id", "version", "text", "open").mapInArrow(of_batch, KEYS.format(texts.schema["doc_id"].dataType.simpleString()))


def _repeated(spark: SparkSession, ranked: DataFrame) -> DataFrame:
    """``ranked`` with ``whole``, whether all bytes of a run stand elsewhere, and ``partial``.

    ``partial`` runs have a neighbour with equal ``head`` and another ``tail``.
    These are all runs of which a part may stand elsewhere, and one or two of each
    group of equal runs that such a part may be a copy of.  Most other runs are left out.

    The sort goes by document and place last, so a passage with very many
    copies is spread over partitions.  The first and last row of a partition
    may continue a neighbour's group; these few rows are compared once more.
    """
    order = ["head", "tail", "doc_id", "version", "lo"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        current, before = next(batches, None), None
        while current is not None:
            following = next(batches, None)
            keys = np.stack([current.column(i).to_numpy() for i in range(2)])
            after = None if following is None else np.array([[following.column(i)[0].as_py()] for i in range(2)])
            around = np.concatenate([~keys[:, :1] if before is None else before, keys, ~keys[:, -1:] if after is None else after], axis=1)
            same = around[:, 1:] == around[:, :-1]
            equal = same[0] & same[1]
            pairs = np.stack([equal, same[0] & ~equal])
            whole, partial = pairs[:, 1:] | pairs[:, :-1]
            inner = np.ones(len(whole), dtype=bool)
            inner[0], inner[-1] = before is not None and inner[0], after is not None and inner[-1]
            if len(whole) == 1:
                inner[0] = before is not None and after is not None
            kept = pa.array(np.flatnonzero(whole | partial | ~inner))
            rest = [current.column(i).take(kept) for i in range(2, 6)]
            border = [pa.array(keys[i], mask=inner).take(kept) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*border, *rest, pa.array(whole).take(kept), pa.array(partial).take(kept)], names=[*order, "size", "whole", "partial"])
            current, before = following, keys[:, -1:]

    kind = ranked.schema["doc_id"].dataType.simpleString()
    rows = ranked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, KEYS.format(kind) + ", whole boolean, partial boolean")
    rows = stored(spark, rows, "repeated-runs")
    count = lambda *keys: F.count("*").over(Window.partitionBy(*keys))
    again = {"whole": F.col("whole") | (count("head", "tail") > 1), "partial": F.col("partial") | (count("head") > count("head", "tail"))}
    border = rows.where("head IS NOT NULL").withColumns(again)
    return rows.where("head IS NULL").unionByName(border).drop("head", "tail")


def _with_ranges(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """``texts`` with ``open``, the sorted ranges of ``runs`` in each text."""
    ranges = runs.groupBy(F.col("doc_id").alias("__doc"), F.col("version").alias("__version")).agg(F.array_sort(F.collect_list(F.struct("lo", "size"))).alias("open"))
    joined = texts.join(ranges, texts["doc_id"].eqNullSafe(ranges["__doc"]) & (texts["version"] == ranges["__version"]), how)
    return joined.drop("__doc", "__version")


def _cut(texts: pa.Array, ranges: pa.Array, lengths: pa.Array) -> pa.Array:
    """What is left of each text, and the removed spans in bytes."""
    out = []
    for text, open_ranges, length in zip(texts, ranges, lengths):
        content, spans = text.as_py(), []
        if open_ranges.is_valid:
            lo, size = (open_ranges.values.field(i).to_numpy() for i in range(2))
            step = np.zeros(len(content) + 1, dtype=np.int32)
            np.add.at(step, lo, 1)
            np.add.at(step, lo + size - 1 + length.as_py(), -1)
            covered = np.cumsum(step[:-1]) > 0
            bounds = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2).tolist()
            spans = [{"start": start, "size": end - start} for start, end in bounds]
            content = np.frombuffer(content, dtype=np.uint8)[~covered].tobytes()
        out.append({"kept": content, "removed": spans})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())])))]))


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for each document.

    Every byte covered by a string of ``length`` bytes (at least 136) that also
    starts anywhere else is removed, in all its copies; places may overlap and lie
    in one text.  ``kept`` has the other bytes, which may split a character;
    ``removed`` lists ``start`` and ``size`` of each removed stretch in bytes.  A
    null text is an empty one.  Repeated rows are copies of each other, so they
    lose all passages that are long enough.  Other columns are not read.
    """
    if length < RUN + GRAM:
        raise ValueError(f"length must be at least {RUN + GRAM}")
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.crc32(text).alias("version"), text.alias("text"))
    starts = F.octet_length("text").cast("long") - (length - 1)
    whole = texts.where(starts > 0).withColumn("open", F.array(F.struct(F.lit(0).cast("long").alias("lo"), starts.alias("size"))))
    runs = _repeated(spark, stored(spark, _ranked(whole, length, RUN), "ranked-runs"))
    ends = _with_ranges(texts, runs.where("partial"), "inner")
    singles = _repeated(spark, stored(spark, _ranked(ends, length, 1), "ranked-starts"))
    found = _with_ranges(texts, runs.unionByName(singles).where("whole"), "left")
    cut = F.arrow_udf(_cut, "kept binary, removed array<struct<start: bigint, size: bigint>>")
    found = found.withColumn("cut", cut("text", "open", F.lit(length)))
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.kept", "cut.removed")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the removed bytes and stretches, and the digest of what is left."""
    rows = remove_repeated_passages(spark, documents_table(spark, data_dir))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return rows.select("doc_id", "n_bytes", removed, F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
