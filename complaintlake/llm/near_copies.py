"""Near-duplicate texts: MinHash bands find candidates, whole shingle sets confirm them, links join into groups.

Texts with the same set of shingles are one node.  A band bucket may hold very
many near copies, so its members are not paired with each other.  They are
compared with a few leaders first, which joins most of them; only members still
apart are then compared with all others of their bucket, inside tasks of bounded
size that return links, not pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from complaintlake.llm.components import connected_components
from complaintlake.llm.stages import stored, text_or_empty
from complaintlake.llm.tables import documents as documents_table

# A pair of similarity 0.8 shares none of 32 bands of 6 minima once in 17,000 times.
BANDS, ROWS = 32, 6
# Estimates from all 192 minima stray by 0.03; a pair 5 times as far below the limit is dropped before the exact check.
ESTIMATE_MARGIN = 0.15
LEADERS = 4
TEXTS_PER_TILE = 1024

_random = np.random.default_rng(20)
_odd = lambda count: _random.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS, SHIFTS = _odd(BANDS * ROWS), _odd(BANDS * ROWS)
BYTES, PLACES = _odd(256), _odd(64)
BASE = int(_odd(1)[0])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``words`` successive words.

    A-Z count as a-z; ASCII white space parts words.  A text with fewer words has
    its whole sequence as one shingle; one without words has none.
    """
    raw = LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    space = SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    steps = lambda base: np.cumprod(np.full(len(raw), base, dtype=np.uint64)) if len(raw) else raw
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[raw] * steps(BASE))])
    hashes = _mixed((sums[ends] - sums[starts]) * steps(pow(BASE, -1, 1 << 64))[starts])
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    rolled = sum((padded[k : k + len(hashes)] * PLACES[k] for k in range(1, words)), hashes * PLACES[0])
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    sets = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(_mixed(rolled[first : last - words + 1])))
        else:
            short = (hashes[first:last] * PLACES[: last - first]).sum(keepdims=True, dtype=np.uint64)
            sets.append(_mixed(short + np.uint64(last - first))[: last - first])
    return sets


def signature(shingles: np.ndarray) -> bytes:
    """The least value of each universal hash function over a set, as unsigned 32-bit integers."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at : at + 512, None] * FACTORS + SHIFTS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4").tobytes()


def _per_text(documents: DataFrame, id_column: str, text_column: str, words: int, schema: str, describe: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """Run ``describe`` over the shingle sets of all texts, about a megabyte of text at a time."""
    rows = documents.select(F.col(id_column).alias("doc"), text_or_empty(text_column).alias("text"))
    schema = f"doc {documents.schema[id_column].dataType.simpleString()}, {schema}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            ends = np.cumsum([len(text.as_buffer() or b"") for text in texts])
            cuts = np.flatnonzero(np.diff(ends // (1 << 20), append=-1)) + 1
            for first, last in zip([0, *cuts], cuts):
                found = describe(shingle_sets(texts[first:last].to_pylist(), words))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *found], names=["doc", *(part.split()[0] for part in schema.split(", ")[1:])])

    return rows.mapInArrow(run, schema)


def sketches(documents: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc, n_shingles, set_id, minima`` of each text; texts with equal sets have equal ``set_id``."""

    def describe(sets: list[np.ndarray]) -> list[pa.Array]:
        names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return [pa.array(list(map(len, sets)), pa.int64()), pa.array(names, pa.binary()), pa.array([signature(s) if len(s) else None for s in sets], pa.binary())]

    return _per_text(documents, id_column, text_column, words, "n_shingles bigint, set_id binary, minima binary", describe)


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose minima agree well enough and whose whole sets reach the similarity."""

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        values = [np.frombuffer(b"".join(side.to_pylist()), "<u4").reshape(-1, BANDS * ROWS) for side in (left, right)]
        return pa.array((values[0] == values[1]).mean(axis=1) >= percent / 100 - ESTIMATE_MARGIN)

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent) for pair in zip(left, right)], pa.bool_())

    for table, column, test in ((nodes, "minima", close), (sets, "shingles", similar)):
        for end in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc").alias(end), F.col(column).alias(f"{end}_{column}")), end)
        pairs = pairs.where(test(f"a_{column}", f"b_{column}")).select("a", "b")
    return pairs


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)


def _tile_links(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between a tile's guests and its targets: enough of them to join all that are linked."""

    def links(tile: pd.DataFrame) -> pd.DataFrame:
        targets, guests = tile[~tile.guest], tile[tile.guest]
        group = dict(zip(tile.doc, tile.component))
        top = {c: c for c in group.values()}

        def root(component):
            while top[component] != component:
                top[component] = component = top[top[component]]
            return component

        sets = [np.frombuffer(s, np.uint64) for s in targets.shingles]
        docs, sizes = targets.doc.to_numpy(), np.array(list(map(len, sets)), dtype=np.int64)
        values = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
        found = []
        for doc, raw in zip(guests.doc, guests.shingles):
            own = np.frombuffer(raw, np.uint64)
            first, last = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
            many = last - first
            at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            both = np.bincount(owners[at], minlength=len(sets))
            for other in docs[100 * both >= percent * (sizes + len(own) - both)]:
                a, b = root(group[doc]), root(group[other])
                if a != b:
                    top[a] = b
                    found.append((doc, other))
        return pd.DataFrame(found, columns=["a", "b"])

    return links


def _links_of_the_rest(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links in buckets whose members are still apart.

    The largest component of a bucket is its host; members of others are guests.
    Every guest is compared exactly with all the host's members and guests, in
    tiles of at most about ``TEXTS_PER_TILE`` guests and as many targets.
    """
    placed = members.join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    shares = placed.groupBy("bucket", "component").count()
    hosts = shares.groupBy("bucket").agg(F.max(F.struct("count", "component"))["component"].alias("host"), F.count("*").alias("parts"))
    rows = placed.join(hosts.where("parts > 1"), "bucket").groupBy("host", "doc", "component").agg(F.lit(1).alias("one"))
    rows = rows.withColumn("guest", F.col("component") != F.col("host"))
    sizes = rows.groupBy("host").agg(F.ceil(F.count("*") / TEXTS_PER_TILE).cast("int").alias("across"), F.ceil(F.count_if("guest") / TEXTS_PER_TILE).cast("int").alias("down"))
    rows = rows.join(sizes, "host").join(sets, "doc")
    part = lambda count: F.pmod(F.xxhash64("doc"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    kept = ["host", "doc", "component", "shingles"]
    targets = rows.select(*kept, F.lit(False).alias("guest"), part("across").alias("column"), every("down").alias("row"))
    guests = rows.where("guest").select(*kept, "guest", every("across").alias("column"), part("down").alias("row"))
    kind = members.schema["doc"].dataType.simpleString()
    return targets.unionByName(guests).groupBy("host", "column", "row").applyInPandas(_tile_links(percent), f"a {kind}, b {kind}")


def near_copies(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, n_shingles, component_id, kept`` of each document.

    Documents are linked when their shingle sets have at least ``percent`` of
    their union in common.  ``component_id`` is the smallest id that links reach,
    and the document of that id is kept.  Texts without words (also null texts)
    link with nothing.  Rows that repeat an id count as one document.
    """
    found = stored(spark, sketches(documents, words, id_column, text_column), "text-sketches")
    groups = found.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc").alias("node"))
    nodes = found.join(groups.select(F.col("node").alias("doc"), "set_id"), ["doc", "set_id"]).select("doc", "minima").dropDuplicates(["doc"])
    band = lambda i: F.xxhash64(i, F.substring("minima", i * (4 * ROWS) + 1, F.lit(4 * ROWS)))
    banded = nodes.select("doc", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(spark, banded.join(shared, "bucket"), "minhash-buckets")

    weighed = members.join(members.groupBy("doc").agg(F.sum("size").alias("weight")), "doc")
    picks = [F.max(F.struct("weight", "doc"))["doc"], *(F.min(F.struct(F.xxhash64("doc", F.lit(i)), "doc"))["doc"] for i in range(1, LEADERS))]
    leaders = weighed.groupBy("bucket").agg(F.array_distinct(F.array(*picks)).alias("leaders"))
    pairs = members.join(leaders, "bucket").select("doc", F.explode("leaders").alias("leader")).where("doc != leader")
    pairs = pairs.select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct()

    candidates = members.select("doc").distinct()
    chosen = documents.join(candidates, documents[id_column] == candidates["doc"], "left_semi")
    raw = lambda sets: [pa.array([s.tobytes() for s in sets], pa.binary())]
    sets = stored(spark, _per_text(chosen, id_column, text_column, words, "shingles binary", raw).dropDuplicates(["doc"]), "shingle-sets")
    links = stored(spark, _confirmed(pairs, nodes, sets, percent), "near-copy-links")
    components = connected_components(spark, links, "a", "b")
    links = links.unionByName(stored(spark, _links_of_the_rest(members, components, sets, percent), "near-copy-links"))
    components = connected_components(spark, links, "a", "b")

    reached = groups.join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    result = found.join(reached, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc"))
    return result.select(F.col("doc").alias(id_column), "n_shingles", "component_id", (F.col("doc") == F.col("component_id")).alias("kept"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every document by shingles of four words."""
    return near_copies(spark, documents_table(spark, data_dir), words=4)
