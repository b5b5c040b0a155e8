"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance one.  The centred
vectors X are made orthonormal by repeated passes over the table: each pass sums
the Gram matrix of the current rows, and its Cholesky factor is divided out of
the rows by a triangular solve from then on.  A small shift keeps the factor
defined where vectors lie in a smaller space.  The factors multiply to R with
X = Q R, so the singular vectors of R, a matrix as wide as one vector, are the
components of the whole table.  Squaring X just once would lose half the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

PASSES = 5
ORTHONORMAL = 1e-12
ROWS_PER_BLOCK = 2048


@dataclass(frozen=True)
class Whitening:
    """What was learned: the number of vectors, their sums per dimension, and unit components by falling variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance; zeros where all vectors are equal."""
        total = self.variances.sum()
        return self.variances / total if total else self.variances


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is not null and holds neither nulls nor NaN or infinite entries."""
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    return vectors.where(F.col(column).isNotNull() & F.forall(column, finite))


def _blocks(lists: pa.Array) -> Iterator[np.ndarray]:
    for at in range(0, len(lists), ROWS_PER_BLOCK):
        part = lists.slice(at, ROWS_PER_BLOCK)
        yield part.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(part), -1)


def _total(vectors: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(block)``, a small matrix, over all blocks of rows.

    Tasks add up their own blocks.  The matrices of the tasks are then added
    row by row, so no machine holds more than one row of each.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(block) for batch in batches for block in _blocks(batch.column(0)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "entries"])

    def of_row(parts: pa.Table) -> pa.Table:
        entries = parts.column("entries").combine_chunks()
        total = entries.flatten().to_numpy().reshape(len(entries), -1).sum(axis=0)
        return pa.table({"row": parts.column("row")[:1], "entries": pa.array([total], pa.list_(pa.float64()))})

    schema = "row int, entries array<double>"
    rows = vectors.select(column).mapInArrow(of_task, schema).groupBy("row").applyInArrow(of_row, schema)
    return np.array([r["entries"] for r in sorted(rows.collect(), key=lambda r: r["row"])])


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Learn the components of all usable vectors (see ``usable_vectors``).

    Repeated rows count each time.  Vectors of another length than the most
    common one (of equally common ones, the longest) are left out.  Without
    vectors, or with empty ones, there are no components.  Store ``vectors``
    first where they are costly to compute, as each pass reads them.
    """
    usable = usable_vectors(vectors, column)
    sizes = usable.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not sizes or not sizes["width"]:
        return Whitening(sizes["count"] if sizes else 0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    width, count = sizes
    usable = usable.where(F.size(column) == width)
    sums = _total(usable, column, lambda block: block.sum(axis=0, keepdims=True))[0]
    mean, factors = sums / count, []

    def gram(block: np.ndarray) -> np.ndarray:
        rows = (block - mean).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    product = np.eye(width)
    while True:
        squares = _total(usable, column, gram)
        if len(factors) == PASSES or not squares.any() or np.abs(squares - np.eye(width)).max() < ORTHONORMAL:
            break
        shift = 11 * width * (width + 1) * np.finfo(float).eps * np.trace(squares)
        factors.append(np.linalg.cholesky(squares + shift * np.eye(width)).T)
        product = factors[-1] @ product
    # What the rows still lack to be orthonormal, such as directions without variance, goes into the last factor.
    values, turns = np.linalg.eigh(squares)
    _, scales, components = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * turns.T @ product)
    largest = np.take_along_axis(components, np.abs(components).argmax(axis=1)[:, None], axis=1)
    return Whitening(count, sums, components * np.sign(largest), scales**2 / count)


def whitened(fitted: Whitening, column: str | Column, components: int | None = None) -> Column:
    """The vector's first ``components`` whitened entries (default: all) as ``array<double>``.

    Entries of components without variance are 0.  A vector that is null, holds
    nulls or has another length than the fitted ones gives null.
    """
    axes, variances = fitted.components[:components], fitted.variances[:components]
    known = variances > (fitted.variances.max(initial=0) * np.finfo(float).eps * 100 * len(fitted.sums))
    scaled = axes.T * np.where(known, 1 / np.sqrt(np.where(known, variances, 1)), 0)
    mean, width = fitted.sums / max(1, fitted.count), len(fitted.sums)

    @F.arrow_udf("array<double>")
    def project(lists: pa.Array) -> pa.Array:
        out = [None] * len(lists)
        fitting = [i for i, entries in enumerate(lists) if entries.is_valid and len(entries.values) == width and not entries.values.null_count]
        at = 0
        for block in _blocks(lists.take(pa.array(fitting, pa.int64()))):
            for row in (block - mean) @ scaled:
                out[fitting[at]] = row
                at += 1
        return pa.array(out, pa.list_(pa.float64()))

    return project(column)


def identity_error(vectors: DataFrame, column: str = "whitened") -> float:
    """The largest absolute entry of the vectors' covariance minus the identity; 0 without vectors."""
    count = vectors.count()
    sums = _total(vectors, column, lambda block: block.sum(axis=0, keepdims=True))
    if not count or not sums.size:
        return 0.0
    mean = sums[0] / count
    covariance = _total(vectors, column, lambda block: (block - mean).T @ (block - mean)) / count
    return float(np.abs(covariance - np.eye(len(mean))).max())
