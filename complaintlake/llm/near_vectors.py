"""Near-duplicate embeddings: every vector queries the neighbour graph of every shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from complaintlake.llm.components import connected_components
from complaintlake.llm.neighbour_graph import Graph, audited, build
from complaintlake.llm.stages import stored
from complaintlake.session import table_path

SHARDS = 8
VECTORS_PER_SHARD = 50_000
QUERIES_PER_TASK = 20_000


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that squares neither vanish nor overflow."""
    values = np.stack(vectors.to_numpy()).astype(np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _shard_graph(shard: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard as a row of arrays."""
    units = _units(shard.vector)
    order, graph = build(units.astype(np.float32))
    arrays = {"nodes": shard.node.to_numpy(np.int64)[order], "copies": shard.copies.to_numpy(np.int64)[order], "units": units[order], "links": np.concatenate(graph.layers).astype(np.int64)}
    return pd.DataFrame([{"dims": shard.dims.iloc[0], "shard": shard["shard"].iloc[0], **{k: v.tobytes() for k, v in arrays.items()}, "sizes": [len(layer) for layer in graph.layers]}])


def _shard_links(least: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For each query, how many vectors of the shard it links to, and those links that join something new."""

    def links(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or queries.empty:
            none = np.zeros(0, np.int64)
            return pd.DataFrame({"node": none, "links": none, "others": none.astype(object)})
        row = shard.iloc[0]
        nodes, copies = np.frombuffer(row.nodes, np.int64), np.frombuffer(row.copies, np.int64)
        units = np.frombuffer(row.units).reshape(len(nodes), -1)
        layers = np.split(np.frombuffer(row.links, np.int64).reshape(-1, len(row.links) // 8 // sum(row.sizes)), np.cumsum(row.sizes)[:-1])
        own, names = _units(queries.vector), queries.node.to_numpy(np.int64)
        by_name = np.argsort(nodes)
        place = by_name[np.minimum(np.searchsorted(nodes, names, sorter=by_name), len(nodes) - 1)]
        itself = np.where(nodes[place] == names, place, -1)
        query, node = audited(Graph(units.astype(np.float32), layers), own.astype(np.float32), itself, least - 1e-5)
        exact = (np.einsum("nd,nd->n", own[query], units[node]) >= least) & (names[query] != nodes[node])
        query, node = query[exact], node[exact]
        top: dict[int, int] = {}

        def root(x: int) -> int:
            while top.setdefault(x, x) != x:
                top[x] = x = top[top[x]]
            return x

        others: list[list[int]] = [[] for _ in names]
        for q, other in zip(query.tolist(), nodes[node].tolist()):
            a, b = root(int(names[q])), root(other)
            if a != b:
                top[a] = b
                others[q].append(other)
        return pd.DataFrame({"node": names, "links": np.bincount(query, copies[node], len(names)).astype(np.int64), "others": others})

    return links


def near_vectors(spark: SparkSession, embeddings: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id_column, n_links, component_id, kept`` of each vector.

    Vectors are linked when their cosine is ``least`` or more, computed in double
    precision.  ``component_id`` is the smallest id that links reach.  A vector
    that is null, empty or zero, or holds a null or non-finite number, links with
    nothing; neither do vectors of different lengths.  Equal vectors enter the
    graphs once and count as often as they occur.  Ids are whole numbers.
    """
    value = F.col(vector_column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col(id_column).alias("id"), F.when(usable, value).alias("vector"))
    distinct = rows.where("vector IS NOT NULL AND id IS NOT NULL").groupBy("vector").agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies"))
    distinct = stored(spark, distinct.withColumn("dims", F.size("vector")), "vectors")
    total = distinct.count()
    shards, blocks = max(SHARDS, -(-total // VECTORS_PER_SHARD)), max(1, -(-total // QUERIES_PER_TASK))
    key = lambda count, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    graphs = distinct.withColumn("shard", key(shards, 1)).groupBy("dims", "shard").applyInPandas(_shard_graph, "dims int, shard int, nodes binary, copies binary, units binary, links binary, sizes array<int>")
    graphs = stored(spark, graphs, "vector-graphs").withColumn("block", every(blocks))
    queries = distinct.select("node", "vector", "dims", key(blocks, 2).alias("block"), every(shards).alias("shard"))
    by = ["dims", "shard", "block"]
    found = graphs.groupBy(*by).cogroup(queries.groupBy(*by)).applyInPandas(_shard_links(least), "node bigint, links bigint, others array<bigint>")
    found = stored(spark, found, "vector-links")
    components = connected_components(spark, found.select("node", F.explode("others").alias("other")), "node", "other")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, "node").join(components, "node", "left").select("vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = rows.join(groups, "vector", "left").select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.col(id_column) == F.col("component_id"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return near_vectors(spark, spark.read.parquet(table_path(data_dir, "embeddings")))
