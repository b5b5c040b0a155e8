"""Token ids in binary files: Simple-8b words, written and read as Spark tables of blocks.

A file is a sequence of blocks.  A block holds whole documents: a header of four
little-endian unsigned 32-bit numbers (documents, ids, words, escapes), then per
document its id (int64), whether the id is known (uint8) and its number of tokens
(uint32), then the words (uint64), and for each escape its place in the block
(uint32) and value (uint64).  A line feed ends each block.

A word has a selector in its upper 4 bits, which says how many ids of how many
bits fill the other 60.  Ids of over 60 bits are escapes.  Since the selectors of
a block give the place of every id, a block is decoded without a loop over ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from complaintlake.llm.byte_bpe import encoder, tokenizer_json
from complaintlake.llm.stages import stored, text_or_empty
from complaintlake.llm.tables import documents as documents_table, tokenizer_file
from complaintlake.session import new_run_dir

END_OF_DOCUMENT = 2
# Ids per word and bits per id of selectors 0 to 15.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
IDS_PER_BLOCK = 1 << 16
BLOCKS_PER_FILE = 256


def pack_words(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned 64-bit ids below 2^60; each word takes as many of the next ids as fit."""
    size = len(ids)
    choice = np.full(size, 15, dtype=np.int64)
    # The widest of the next 1, 2, 3, 4, ... ids; each window is covered by two of the shorter ones before it.
    widest = np.concatenate([np.frexp(ids.astype(np.float64))[1].astype(np.uint8), np.zeros(240, dtype=np.uint8)])
    covered = 1
    for selector in range(14, -1, -1):
        more = int(COUNTS[selector]) - covered
        widest = np.maximum(widest[: len(widest) - more], widest[more:])
        covered += more
        fits = widest[:size] <= WIDTHS[selector]
        if not fits.any():
            break
        choice[fits] = selector
    steps, starts, at = COUNTS[choice].tolist(), [], 0
    while at < size:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = choice[starts]
    padded = np.concatenate([ids, np.zeros(240, dtype=np.uint64)])
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen > 1]):
        own, turn = chosen == selector, np.arange(COUNTS[selector])
        shifted = padded[starts[own][:, None] + turn] << (turn * WIDTHS[selector]).astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(shifted, axis=1)
    return words


def unpack_words(words: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` ids of Simple-8b words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for selector in np.unique(selectors[selectors > 1]):
        own, turn = selectors == selector, np.arange(COUNTS[selector])
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        ids[(ends[own] - COUNTS[selector])[:, None] + turn] = (words[own][:, None] >> (turn * WIDTHS[selector]).astype(np.uint64)) & mask
    return ids[:size]


def write_block(names: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One block of documents with their ids."""
    ids = np.concatenate(documents).astype(np.uint64)
    escapes = np.flatnonzero(ids >> np.uint64(60))
    words = pack_words(np.where(ids >> np.uint64(60) != 0, np.uint64(0), ids))
    header = np.array([len(documents), len(ids), len(words), len(escapes)], dtype="<u4")
    known = [name is not None for name in names]
    parts = [header, np.array([name or 0 for name in names], "<i8"), np.array(known, "u1"), np.array(list(map(len, documents)), "<u4"), words.astype("<u8"), escapes.astype("<u4"), ids[escapes].astype("<u8")]
    return b"".join(part.tobytes() for part in parts)


def read_blocks(content: bytes) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """The documents' names and ids of each block of a file."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(content, dtype=kind, count=count, offset=at)
        at += values.nbytes
        return values

    while at < len(content):
        documents, size, words, escapes = take("<u4", 4).tolist()
        names, known, lengths = take("<i8", documents), take("u1", documents), take("<u4", documents)
        ids = unpack_words(take("<u8", words), size)
        places = take("<u4", escapes)
        ids[places] = take("<u8", escapes)
        at += 1
        yield [n if k else None for n, k in zip(names.tolist(), known)], np.split(ids, np.cumsum(lengths)[:-1])


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_OF_DOCUMENT, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of all whole texts to binary files under ``path``, in ascending ``id_column`` order.

    Null and empty texts have ``end_id`` alone; null ids come first; repeated
    rows are all written.  Spark's own writer commits the files, so a task that
    is run again leaves no half file, in any store that Spark can write to.
    """
    definition = tokenizer_json(tokenizer_path)
    end = end_id.to_bytes(4, "little")
    ordered = documents.select(F.col(id_column).cast("long"), text_or_empty(text_column)).repartitionByRange(id_column).sortWithinPartitions(id_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, names, held, size = encoder(definition), [], [], 0
        full = lambda: pa.RecordBatch.from_arrays([pa.array([write_block(names, held)], pa.binary())], names=["block"])
        for batch in batches:
            for row in range(batch.num_rows):
                names.append(batch.column(0)[row].as_py())
                held.append(np.frombuffer(pieces.encode(batch.column(1)[row].as_py()) + end, dtype="<u4"))
                size += len(held[-1])
                if size >= IDS_PER_BLOCK:
                    yield full()
                    names, held, size = [], [], 0
        if held:
            yield full()

    # The text writer writes the bytes of a value as they are and a line feed after it.
    blocks = ordered.mapInArrow(run, "block binary").select(F.col("block").cast("string"))
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, place, doc_id, ids`` of every document in the files; ``place`` counts a file's ids before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                place = 0
                for names, ids in read_blocks(content.as_py()):
                    lengths = list(map(len, ids))
                    places = place + np.cumsum([0, *lengths[:-1]])
                    place += sum(lengths)
                    packed = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([file.as_py()] * len(ids)), pa.array(places, pa.int64()), pa.array(names, pa.int64()), packed], names=["file", "place", "doc_id", "ids"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, place bigint, doc_id bigint, ids binary")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and say where each document's ids lie."""
    path = new_run_dir(spark, "token-files")
    write_token_files(documents_table(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path)
    found = read_token_files(spark, path).select("file", "place", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    rows = stored(spark, found, "token-file-index")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy(F.col("first").asc_nulls_first(), "file")) - F.col("size")
    return rows.join(files.select("file", before.alias("before")), "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
