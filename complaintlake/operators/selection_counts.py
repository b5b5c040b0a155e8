"""Figures of saved selections that can't be added up from daily sums: distinct customers and exact medians.

Saved selections overlap, so a list of their complaints grows with selections
times complaints.  No such list is made here.  The complaints are dealt into
blocks that each selection is compared with in memory, and only one small row
per selection leaves a block.  A block holds all complaints of its customers, or
all complaints of its range of durations, so the blocks' figures can be combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.session import shared_dir

BLOCK_ROWS = 500_000
BLOCK_SELECTIONS = 16_384


def _matches(complaints: pd.DataFrame, selections: pd.DataFrame, kinds: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each selection its place in ``selections`` and the places of its complaints, which are sorted by ``day``."""
    days, kind = complaints["day"].to_numpy(), complaints["kind"].to_numpy()
    starts = np.searchsorted(days, selections["first"].to_numpy(), "left")
    ends = np.searchsorted(days, selections["last"].to_numpy(), "right")
    for i, (start, end, chosen) in enumerate(zip(starts, ends, selections["kinds"])):
        if start < end:
            wanted = np.zeros(kinds + 1, dtype=bool)
            wanted[chosen] = True
            yield i, start + np.flatnonzero(wanted[kind[start:end]])


def _per_block(complaints: DataFrame, selections: DataFrame, blocks: int, parts: int,
               summary: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``summary`` of each block of complaints with each part of the selections.

    ``complaints`` have a ``block``; so have ``selections`` that only that block concerns.
    """
    keys = ["block", "part"]
    left = complaints.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = selections.withColumn("part", F.pmod(F.xxhash64("selection_id"), F.lit(parts)).cast("int"))
    if "block" not in selections.columns:
        right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # The work is in the comparing, not in the bytes moved, so small partitions must not be merged.
    left, right = (side.repartition(4 * blocks * parts, *keys) for side in (left, right))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(summary, schema)


def _size(complaints: DataFrame, selections: DataFrame) -> tuple[int, int]:
    """Numbers of blocks and of parts."""
    return 1 + complaints.count() // BLOCK_ROWS, 1 + selections.count() // BLOCK_SELECTIONS


def distinct_customers(complaints: DataFrame, selections: DataFrame, kinds: int) -> DataFrame:
    """``selection_id, customers`` for the selections (``selection_id, first, last, kinds``) that match anything.

    ``complaints`` have ``customer_id, day, kind``; days and kinds are numbers, kinds from 1 to ``kinds``.
    """
    blocks, parts = _size(complaints, selections)

    def count(rows: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        customer, names = pd.factorize(rows["customer_id"])
        seen = np.zeros(len(names), dtype=bool)
        found = []
        for i, places in _matches(rows, chosen, kinds):
            seen[customer[places]] = True
            found.append((chosen["selection_id"].iat[i], int(np.count_nonzero(seen))))
            seen[customer[places]] = False
        return pd.DataFrame(found, columns=["selection_id", "customers"])

    rows = complaints.where("customer_id IS NOT NULL").distinct().withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int"))
    counts = _per_block(rows, selections, blocks, parts, count, "selection_id long, customers long")
    return counts.groupBy("selection_id").agg(F.sum("customers").alias("customers"))


def exact_medians(complaints: DataFrame, selections: DataFrame, kinds: int) -> DataFrame:
    """``selection_id, median`` of ``value`` (nulls left out) over each selection's complaints (``value, day, kind``).

    A first pass counts each selection's values per range, a second one looks up
    the middle values in the range that holds them.
    """
    values = complaints.where("value IS NOT NULL")
    blocks, parts = _size(values, selections)
    bounds = values.agg(F.percentile_approx("value", [i / blocks for i in range(1, blocks)])).first()[0] if blocks > 1 else []
    block: Column = sum((F.when(F.col("value") > bound, 1).otherwise(0) for bound in sorted(set(bounds or []))), F.lit(0))
    shared_dir(values.sparkSession)
    cells = values.groupBy("value", "day", "kind").agg(F.count(F.lit(1)).alias("times")).withColumn("block", block).checkpoint()

    def count(rows: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        times = rows["times"].to_numpy()
        found = [(chosen["selection_id"].iat[i], rows["block"].iat[0], int(times[places].sum())) for i, places in _matches(rows, chosen, kinds) if len(places)]
        return pd.DataFrame(found, columns=["selection_id", "block", "n"])

    def look_up(rows: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["day", "value"])
        value, times = rows["value"].to_numpy(), rows["times"].to_numpy()
        found = []
        for i, places in _matches(rows, chosen, kinds):
            places = places[np.argsort(value[places], kind="stable")]
            upto = np.cumsum(times[places])
            found += [(chosen["selection_id"].iat[i], value[places[np.searchsorted(upto, rank, "right")]]) for rank in chosen["ranks"].iat[i]]
        return pd.DataFrame(found, columns=["selection_id", "value"])

    counts = _per_block(cells, selections, blocks, parts, count, "selection_id long, block int, n long").checkpoint()
    each = Window.partitionBy("selection_id")
    before = F.sum("n").over(each.orderBy("block")) - F.col("n")
    placed = counts.select("selection_id", "block", "n", before.alias("before"), F.sum("n").over(each).alias("total"))
    middle = F.array(F.expr("(total - 1) DIV 2"), F.expr("total DIV 2"))
    ranks = F.filter(F.transform(middle, lambda rank: rank - F.col("before")), lambda rank: (rank >= 0) & (rank < F.col("n")))
    holding = placed.select("selection_id", "block", ranks.alias("ranks")).where(F.size("ranks") > 0)
    wanted = selections.join(holding, "selection_id")
    middles = _per_block(cells, wanted, blocks, parts, look_up, "selection_id long, value double")
    return middles.groupBy("selection_id").agg(F.sum(F.col("value") * 0.5).alias("median"))
