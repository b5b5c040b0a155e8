"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

Conversations that start with the same turns share the nodes of those turns, so a
model has to read each shared turn just once.  Turns become ids in positional
columns, and one SQL ROLLUP over the columns aggregates the prefixes of all
lengths together.  A conversation longer than a block of columns goes on in
further blocks, which are keyed by the node where the block before them ended.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from complaintlake.llm.stages import stored, text_or_empty

TURNS_PER_BLOCK = 8
PLACES = [f"t{i}" for i in range(TURNS_PER_BLOCK)]


class Trie(NamedTuple):
    """``nodes``, and the node where each conversation ends (``conv_id, node``)."""

    nodes: DataFrame
    ends: DataFrame


def numbered(spark: SparkSession, rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``ordinal``, their place from 1 within ``key`` by ``order`` (nulls first).

    Rows are sorted over all partitions, so a key with very many rows is spread.
    Each partition counts its own rows; only keys that go on from an earlier
    partition, one for each partition at most, need the count of rows before.
    """
    ranged = stored(spark, rows.repartitionByRange(key, *order).withColumn("__part", F.spark_partition_id()), "ordered-rows")
    sizes = ranged.groupBy(key, "__part").count()
    before = F.sum("count").over(Window.partitionBy(key).orderBy("__part")) - F.col("count")
    continued = sizes.select(key, "__part", before.alias("__before")).where("__before > 0")
    own = F.row_number().over(Window.partitionBy(key, "__part").orderBy(*order))
    placed = ranged.withColumn("ordinal", own).join(F.broadcast(continued), [key, "__part"], "left")
    return placed.withColumn("ordinal", F.col("ordinal") + F.coalesce("__before", F.lit(0))).drop("__part", "__before")


def _blocks(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and block: its turns, ``path`` (the name of all turns so far) and ``prior`` (the path before it)."""
    role, text = text_or_empty("role"), text_or_empty("text")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    content = F.struct(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 32).alias("id"), words.alias("words"))
    known = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", content.alias("content"))
    rows = numbered(spark, known, "conv_id", ["turn", "content"]).select("conv_id", (F.col("ordinal") - 1).alias("at"), "content")
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).alias("at")), allowMissingColumns=True)
    block = F.floor(F.col("at") / TURNS_PER_BLOCK).alias("block")
    places = [F.max(F.when(F.col("at") % TURNS_PER_BLOCK == i, F.col("content"))).alias(place) for i, place in enumerate(PLACES)]
    blocks = rows.groupBy("conv_id", block).agg(*places)
    blocks = stored(spark, blocks.withColumn("path", F.sha2(F.concat_ws("", *(f"{place}.id" for place in PLACES)), 256)), "turn-blocks")

    def earlier(by: int, name: str) -> DataFrame:
        return blocks.select("conv_id", (F.col("block") + by).alias("block"), F.col("path").alias(name))

    last, reach = blocks.agg(F.max("block")).first()[0] or 0, 1
    while reach <= last:  # a path names twice as many blocks after each step
        longer = blocks.where(F.col("block") >= reach).join(earlier(reach, "__start"), ["conv_id", "block"])
        longer = longer.withColumn("path", F.sha2(F.concat("__start", "path"), 256)).drop("__start")
        blocks = stored(spark, blocks.where(F.col("block") < reach).unionByName(longer), "turn-blocks")
        reach *= 2
    later = blocks.where("block > 0").join(earlier(1, "prior"), ["conv_id", "block"])
    return blocks.where("block = 0").withColumn("prior", F.lit("")).unionByName(later)


def _name(level: Column) -> Column:
    """The node that holds the first ``level`` turns of a block; a full block's node is the next one's start."""
    start = F.concat("block", F.lit(":"), "prior")
    ids = F.concat_ws("", F.slice(F.array(*(f"{place}.id" for place in PLACES)), F.lit(1), level))
    following = F.concat(F.col("block") + 1, F.lit(":"), "path")
    return F.when(level == 0, start).when(level == TURNS_PER_BLOCK, following).otherwise(F.sha2(F.concat(start, ids), 256))


def _subtrees(spark: SparkSession, nodes: DataFrame, children: DataFrame) -> DataFrame:
    """``node, n_leaves, saved_tokens`` of the nodes that conversations share, summed over their subtrees.

    After each step a node has the sums of twice as many levels below it, and
    ``up`` names an ancestor twice as far above.
    """
    own = nodes.where("n_convs > 1").join(children, "node", "left")
    leaves = F.coalesce("n_single", F.lit(0)) + F.col("n_children").isNull().cast("long")
    sums = stored(spark, own.select("node", F.col("parent").alias("up"), leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "subtrees")
    while not sums.where("up IS NOT NULL").isEmpty():
        below = sums.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.sum("n_leaves").alias("__leaves"), F.sum("saved_tokens").alias("__saved"))
        above = sums.select(F.col("node").alias("up"), F.col("up").alias("__up"))
        total = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
        joined = sums.join(above, "up", "left").join(below, "node", "left")
        sums = stored(spark, joined.select("node", F.col("__up").alias("up"), total("n_leaves", "__leaves"), total("saved_tokens", "__saved")), "subtrees")
    return sums.drop("up")


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text``); other columns are not read.

    Turns are ordered by number, nulls first, and those of equal number by
    content.  A null role or text is an empty one, repeated rows are turns of
    their own, and rows without ``conv_id`` are left out.  ``conversations`` may
    list further ``conv_id`` values without turns, which end at the root.

    ``nodes`` has for each distinct opening ``node`` and ``parent`` (names),
    ``depth`` in turns, ``conv_id`` and ``parent_conv_id`` (the smallest
    conversation with that opening and with the parent's), ``n_convs``,
    ``n_children``, ``n_leaves`` of its subtree, and ``saved_tokens``: the words
    that its subtree's conversations need not repeat.  Without conversations
    there are no nodes.
    """
    blocks = stored(spark, _blocks(spark, turns, conversations), "turn-blocks")
    listed = ", ".join(PLACES)
    rolled = spark.sql(
        f"""SELECT block, prior, {listed}, {TURNS_PER_BLOCK} - bit_count(grouping_id()) AS level,
                   min(conv_id) AS conv_id, count(*) AS n_convs, min(path) AS path
            FROM {{blocks}} GROUP BY block, prior, ROLLUP ({listed})""",
        blocks=blocks,
    )
    level, last = F.col("level"), F.get(F.array(*PLACES), F.col("level") - 1)
    real = rolled.where(F.when(level == 0, F.col("block") == 0).otherwise(last.isNotNull()))
    depth = (F.col("block") * TURNS_PER_BLOCK + level).cast("long")
    nodes = real.select(_name(level).alias("node"), F.when(depth > 0, _name(level - 1)).alias("parent"), depth.alias("depth"), "conv_id", "n_convs", F.coalesce(last["words"], F.lit(0)).alias("words"))
    nodes = stored(spark, nodes, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    children = stored(spark, children, "trie-children")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(parents, "parent", "left").join(children, "node", "left").join(_subtrees(spark, nodes, children), "node", "left")
    # A node of one conversation has one leaf below it and saves nothing.
    counts = [F.coalesce(name, F.lit(value)).cast("long").alias(name) for name, value in (("n_children", 0), ("n_leaves", 1), ("saved_tokens", 0))]
    filled = sum((F.col(place).isNotNull().cast("int") for place in PLACES), F.lit(0))
    ends = blocks.groupBy("conv_id").agg(F.max_by(_name(filled), "block").alias("node"))
    return Trie(full.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", *counts), ends)
