"""Distinct customers and medians of selections when complaints and selections are compared in many blocks."""

import random
import statistics

from complaintlake.operators import selection_counts


def test_blocks_together_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(selection_counts, "BLOCK_ROWS", 60)
    monkeypatch.setattr(selection_counts, "BLOCK_SELECTIONS", 7)
    dice = random.Random(1)
    # Complaints made up for the test; customer C0 has a large share of them.
    complaints = [(f"C{max(0, dice.randint(-20, 40))}", dice.choice([None, *range(9)]), dice.randint(1, 30), dice.randint(1, 4)) for _ in range(300)]
    saved = [(i, first, first + dice.randint(-1, 12), dice.sample(range(1, 5), dice.randint(1, 4))) for i in range(20) for first in [dice.randint(1, 30)]]
    rows = spark.createDataFrame([(c, None if v is None else v / 2, d, k) for c, v, d, k in complaints], "customer_id string, value double, day int, kind int")
    selections = spark.createDataFrame(saved, "selection_id long, first int, last int, kinds array<int>")

    customers, medians = {}, {}
    for i, first, last, kinds in saved:
        found = [(c, v) for c, v, d, k in complaints if first <= d <= last and k in kinds]
        if found:
            customers[i] = len({c for c, _ in found})
        if any(v is not None for _, v in found):
            medians[i] = statistics.median(v / 2 for _, v in found if v is not None)
    counted = selection_counts.distinct_customers(rows.select("customer_id", "day", "kind"), selections, 4)
    assert {r[0]: r[1] for r in counted.collect()} == customers
    assert {r[0]: r[1] for r in selection_counts.exact_medians(rows.select("value", "day", "kind"), selections, 4).collect()} == medians
