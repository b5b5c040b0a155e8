"""Text quality by a convolutional network over bytes, written in numpy.

A filter scores every window of a few successive bytes.  The windows of a text
are dealt into chunks, and windows reach into the next chunk, so chunks overlap
and cover the whole text.  Each filter's best score in a chunk is kept, the
chunks are averaged, and a logistic unit turns the averages into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from complaintlake.llm.stages import text_or_empty
from complaintlake.llm.tables import documents as documents_table
from complaintlake.session import table_path

WINDOW = 6
FILTERS = 16
CHUNK = 512
# The fit reads at most so many labelled texts, and so many chunks of each, spread over the text.
LABELLED_TEXTS = 4000
CHUNKS_PER_TEXT = 3
EPOCHS = 12


class Network(NamedTuple):
    """``table[k, byte, f]``: what a byte at place k of a window adds to filter f."""

    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _responses(network: Network, windows: np.ndarray, axis_length: int) -> np.ndarray:
    """Filter scores of the first ``axis_length`` windows along the last axis of a byte array."""
    total = network.table[0][windows[..., :axis_length]]
    for k in range(1, WINDOW):
        total += network.table[k][windows[..., k : k + axis_length]]
    return total


def fit_network(chunks: np.ndarray, owners: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network:
    """Fit to byte chunks of ``CHUNK + WINDOW - 1`` bytes; ``owners`` gives each chunk's text, ``labels`` each text's class.

    The gradient of a maximum reaches only the window that won, so each step
    updates the table at the bytes of those windows.
    """
    random = np.random.default_rng(seed)
    rate = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    network = [random.normal(0, 0.1, (WINDOW, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), random.normal(0, 0.3, FILTERS).astype(np.float32), np.array(np.log(rate / (1 - rate)), np.float32)]
    squares = [np.full_like(part, 1e-6) for part in network]
    by_text = np.split(np.arange(len(chunks)), np.flatnonzero(np.diff(owners)) + 1) if len(chunks) else []
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(by_text)), max(1, len(by_text) // 32)):
            if not len(batch):
                continue
            rows = np.concatenate([by_text[i] for i in batch])
            sizes = np.array([len(by_text[i]) for i in batch])
            scores = _responses(Network(*network), chunks[rows], CHUNK)
            best = scores.argmax(axis=1)
            peaks = np.maximum(np.take_along_axis(scores, best[:, None], 1)[:, 0] + network[1], 0)
            text = np.repeat(np.arange(len(batch)), sizes)
            pooled = np.add.reduceat(peaks, np.cumsum(sizes) - sizes) / sizes[:, None]
            error = (1 / (1 + np.exp(-(pooled @ network[2] + network[3]))) - labels[owners[[by_text[i][0] for i in batch]]]) / len(batch)
            back = (error / sizes)[text][:, None] * network[2] * (peaks > 0)
            slopes = [np.zeros_like(network[0]), back.sum(0), error @ pooled, error.sum()]
            for k in range(WINDOW):
                np.add.at(slopes[0][k], (np.take_along_axis(chunks[rows], best + k, 1), np.arange(FILTERS)), back)
            for part, square, slope in zip(network, squares, slopes):
                square *= 0.99
                square += 0.01 * slope * slope
                part -= 0.01 * slope / np.sqrt(square + 1e-8)
    return Network(*network[:3], float(network[3]))


def score_texts(network: Network, texts: list[bytes]) -> np.ndarray:
    """The probability of class 1 of each whole text; an empty text has the probability without any evidence."""
    scores = np.full(len(texts), network.offset)
    for i, text in enumerate(texts):
        if not text:
            continue
        peaks, count = np.zeros(FILTERS), 0
        for at in range(0, len(text), 64 * CHUNK):
            part = np.frombuffer(text[at : at + 64 * CHUNK + WINDOW - 1].ljust(min(64 * CHUNK, len(text) - at) + WINDOW - 1, b"\0"), np.uint8)
            found = _responses(network, part, len(part) - WINDOW + 1)
            best = np.maximum.reduceat(found, np.arange(0, len(found), CHUNK)) + network.bias
            peaks += np.maximum(best, 0).sum(0)
            count += len(best)
        scores[i] += peaks / count @ network.weights
    return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def train_quality(documents: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text") -> Network:
    """Fit the network to labelled documents: those of the ``LABELLED_TEXTS`` labels that come first by a hash of the id.

    Rows with a null id or label, or an empty text, teach nothing.  Without any
    labelled text, every score is one half.
    """
    chosen = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("__id"), F.col(label_column).alias("__label"))
    chosen = chosen.orderBy(F.xxhash64("__id"), "__label").limit(LABELLED_TEXTS)
    text = F.encode(text_or_empty(text_column), "UTF-8")
    pieces = F.ceil(F.octet_length(text) / CHUNK)
    taken = F.least(pieces, F.lit(CHUNKS_PER_TEXT))
    cut = F.transform(F.sequence(F.lit(0), (taken - 1).cast("int")), lambda j: F.substring(text, (F.floor(j * pieces / taken) * CHUNK + 1).cast("int"), F.lit(CHUNK + WINDOW - 1)))
    rows = documents.join(F.broadcast(chosen), F.col(id_column) == F.col("__id")).where(F.octet_length(text) > 0).select("__id", "__label", cut.alias("chunks")).limit(2 * LABELLED_TEXTS)
    found = sorted(rows.collect())
    chunks = [bytes(c).ljust(CHUNK + WINDOW - 1, b"\0") for row in found for c in row.chunks]
    data = np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, CHUNK + WINDOW - 1)
    owners = np.repeat(np.arange(len(found)), [len(row.chunks) for row in found]).astype(np.int64)
    return fit_network(data, owners, np.array([row["__label"] for row in found], dtype=np.float32))


def quality_score(network: Network, text: str | Column = "text") -> Column:
    """Column with the probability that a text is good; null and empty texts have one too."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([score_texts(network, texts.slice(at, 256).cast(pa.binary()).to_pylist()) for at in range(0, len(texts), 256)] or [np.zeros(0)]))

    return score(text_or_empty(text))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of ids whose labels are not learned, so that they can measure the scores."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``held_out, score, predicted``; learned from labels that are not held out."""
    network = train_quality(documents, labels.where(~held_out()))
    own = documents.drop("held_out", "score", "predicted")
    scored = own.withColumns({"held_out": held_out(), "score": quality_score(network)})
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return scored_documents(spark, documents_table(spark, data_dir), labels).select("doc_id", "held_out", "score", "predicted")
