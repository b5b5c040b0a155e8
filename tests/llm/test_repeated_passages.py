"""Removal of repeated passages against a count of all strings of the length."""

from collections import Counter

import numpy as np

from complaintlake.llm.repeated_passages import remove_repeated_passages

LENGTH = 150


def _expected(texts):
    """``[(bytes left, removed spans)]``"""
    texts = [(text or "").encode() for text in texts]
    times = Counter(text[i : i + LENGTH] for text in texts for i in range(len(text) - LENGTH + 1))
    for text in texts:
        covered = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - LENGTH + 1):
            if times[text[i : i + LENGTH]] > 1:
                covered[i : i + LENGTH] = True
        bounds = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
        yield bytes(np.frombuffer(text, np.uint8)[~covered]), [(a, b - a) for a, b in bounds.tolist()]


def _texts():
    """Made-up texts: copies, shared passages of many lengths and places, short periods, and odd rows."""
    random = np.random.default_rng(8)
    prose = lambda size: "".join(random.choice(list("abcdefgh é\n"), size))
    passage = prose(700)
    texts = [None, "", "short", "a" * 149, "a" * 150, "a" * 900, "ab" * 300, "ba" * 80, prose(2000)]
    for size in range(140, 700, 35):
        at = int(random.integers(0, 700 - size + 1))
        texts.append(prose(int(random.integers(0, 300))) + passage[at : at + size] + prose(int(random.integers(0, 300))))
    own = prose(160)
    return texts + [texts[8]] * 3 + [passage] * 40 + [own + prose(50) + own]


def test_equals_a_count_of_all_strings(spark):
    texts = _texts()
    rows = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, kept string, version int")
    found = {r["doc_id"]: r for r in remove_repeated_passages(spark, rows, LENGTH).collect()}
    for i, (kept, spans) in enumerate(_expected(texts)):
        assert (bytes(found[i]["kept"]), [tuple(span) for span in found[i]["removed"]]) == (kept, spans)
        assert found[i]["n_bytes"] == len((texts[i] or "").encode())


def test_repeated_and_unnamed_rows(spark):
    long, other = ("".join(np.random.default_rng(seed).choice(list("abcdef "), 300_000)) for seed in (1, 2))
    rows = spark.createDataFrame([(None, long), (None, other[:5000]), (7, other[5000:]), (7, other[5000:]), (7, "x" + long[:1000])], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in remove_repeated_passages(spark, rows).collect())
    assert found == [(0, 5000, 5000), (0, 300_000, 299_000), (7, 1001, 1), (7, 295_000, 0), (7, 295_000, 0)]
    assert remove_repeated_passages(spark, rows.limit(0)).count() == 0
