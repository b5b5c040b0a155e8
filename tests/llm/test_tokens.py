"""Token ids, token files and packing against the plain libraries."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from complaintlake.llm import byte_bpe, packing, token_files
from complaintlake.session import new_run_dir

TEXTS = ["Hello  wörld 🙂🙂", None, "", " \n\t x", "it's 12 <|endoftext|>", "word " * 3000, "é　  b", "Hello  wörld 🙂🙂"]


def _documents(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")


def _expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_encode_and_decode(spark):
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        tokens = byte_bpe.encode_documents(_documents(spark), path)
        rows = byte_bpe.decoded_text(byte_bpe.decode_ids(tokens, path)).orderBy("doc_id").collect()
        assert [r["ids"] for r in rows] == _expected()
        assert [r["decoded_text"] for r in rows] == [t or "" for t in TEXTS]
        assert all(TEXTS[0][a:b] for a, b in zip(rows[0]["starts"], rows[0]["ends"])) and rows[0]["ends"][-1] == len(TEXTS[0])
    assert byte_bpe.encode_documents(_documents(spark).limit(0), path).count() == 0


def test_simple8b_round_trip():
    random = np.random.default_rng(1)
    for high in (1, 2, 40, 50_000, 1 << 62):
        for size in (0, 1, 7, 500):
            ids = random.integers(0, high, size, dtype=np.uint64)
            (names, found), = token_files.read_blocks(token_files.write_block([3, None], [ids, ids[:2]]) + b"\n")
            assert names == [3, None] and np.array_equal(found[0], ids) and np.array_equal(found[1], ids[:2])


def test_token_files(spark):
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in token_files.read_token_files(spark, path).collect()}
    assert found == {i: [*ids, 2] for i, ids in enumerate(_expected())}


def test_packing_places_every_token_once(spark):
    rows = packing.pack_corpus(spark, _documents(spark)).collect()
    for i, ids in enumerate(_expected()):
        own, at = [*ids, 2], 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(np.array(own[at : at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(own)
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= packing.CAPACITY
    assert packing.pack_corpus(spark, _documents(spark).limit(0)).count() == 0


def test_packing_plan_is_near_the_volume():
    lengths = {n: 40 + n % 7 for n in range(1, 1025)}
    plan = packing.plan_sequences(lengths)
    placed = {}
    for pattern, times in plan:
        assert sum(k * n for k, n in pattern) <= 1024
        for k, n in pattern:
            placed[k] = placed.get(k, 0) + n * times
    assert placed == lengths
    assert sum(n for _, n in plan) <= 1.01 * sum(k * n for k, n in lengths.items()) / 1024 + 1


def test_packing_replaces_columns_of_its_names(spark):
    rows = spark.createDataFrame([(1, 1000, 7, 7), (2, 24, 7, 7), (3, None, 7, 7), (4, 5000, 7, 7)], "id long, length int, sequence_id int, offset int")
    found = packing.pack(spark, rows, "length", ["id"])
    assert found.columns == ["id", "length", "sequence_id", "offset"]
    assert {tuple(r) for r in found.collect()} == {(1, 1000, 0, 24), (2, 24, 0, 0), (3, None, None, None), (4, 5000, None, None)}


def test_packing_combines_short_pieces_exactly():
    assert packing.plan_sequences({412: 600, 306: 1200}) == [(((306, 2), (412, 1)), 600)]
    # No exact fit exists here: 1,020 of 1,024 tokens is the most that a sequence can hold.
    assert packing.plan_sequences({410: 600, 305: 1200}) == [(((305, 2), (410, 1)), 600)]
