"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes and text.

A text is split into pieces by the vocabulary's pattern.  The UTF-8 bytes of a
piece are written as one printable character each (the byte-to-character table
that byte-level vocabularies use), and the ``tokenizers`` library merges them.
Pieces repeat, so each Python worker remembers the ids of those it has met.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from complaintlake.llm.stages import text_or_empty
from complaintlake.llm.tables import documents as documents_table, tokenizer_file

# The split pattern of byte-level vocabularies: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts that a worker remembers in each of its two tables, at most some 100 MB of
# Python objects each.  Long ones seldom come again.
REMEMBERED_TEXTS = 500_000
LONGEST_REMEMBERED = 11
# Rows handed back to Spark at a time.
ROWS_PER_BATCH = 256


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {byte: chr(byte) for byte in printable}
    for byte in range(256):
        table.setdefault(byte, chr(0x100 + len(table) - len(printable)))
    return [table[byte] for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts whose merge yields ``token`` when only lower ranks have merged."""
    parts = [token[i : i + 1] for i in range(len(token))]
    limit = ranks[token]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, limit) for a, b in zip(parts, parts[1:])]
        best = min(pairs)
        if best >= limit:
            return None
        at = pairs.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A ``tokenizers`` tokenizer that gives the ids of a rank file.

    The merges follow from the ranks.  A piece that is itself a token keeps its
    rank without merging, as rank-based encoders do.
    """
    chars = byte_characters()
    shown = lambda token: "".join(chars[byte] for byte in token)
    ordered = sorted(ranks, key=ranks.get)
    merges = [(shown(a), shown(b)) for a, b in filter(None, (_last_merge(t, ranks) for t in ordered if len(t) > 1))]
    tokenizer = Tokenizer(models.BPE({shown(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def tokenizer_json(path: str) -> str:
    """The tokenizer of a ``.json`` file or a ``.tiktoken`` rank file, as JSON text that tasks can carry."""
    return (Tokenizer.from_file(path) if path.endswith(".json") else tokenizer_from_ranks(read_ranks(path))).to_str()


# Signs that end words; each is a piece of its own there.
SIGNS = tuple(".,;:!?")

# A space inside a longer run of white space, where a text can't simply be cut.
CROWDED = re.compile(r" (?=\s)(?<=\s )").search


class Remembered(dict):
    """The ids of texts met before; the others are computed by ``find``.

    A full table becomes the older one, which is asked before ``find``, so texts
    that come again and again are not forgotten.
    """

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find
        self.older = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text) or self.find(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_TEXTS // 2:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    No piece reaches over a space that has other signs beside it, so a text is
    first cut at its spaces, and whole words with their signs are remembered too.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self.shown = dict(enumerate(byte_characters()))
        self.split = regex.compile(PATTERN).findall
        self.pieces = Remembered(self._merge)
        self.words = Remembered(self._word)

    def _merge(self, piece: str) -> bytes:
        mapped = piece.encode().decode("latin-1").translate(self.shown)
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(mapped)])

    def _word(self, word: str) -> bytes:
        """The ids of a word and the space before it; letters alone, or with one sign after them, need no search for pieces."""
        if word.isalpha():
            return self._merge(" " + word)
        if word[-1:] in SIGNS and word[:-1].isalpha():
            return self.words[word[:-1]] + self.pieces[word[-1]]
        first, *others = self.split(" " + word)
        if not others:
            return self._merge(first)
        start = self.words[first[1:]] if len(first) > 1 else self.pieces[first]
        return start + b"".join(map(self.pieces.__getitem__, others))

    def _by_piece(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        if CROWDED(text):
            return self._by_piece(text)
        first, *words = text.split(" ")
        return self._by_piece(first) + b"".join(map(self.words.__getitem__, words))


class TokenBytes:
    """The bytes of all tokens of a vocabulary in one array."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        of = {char: byte for byte, char in enumerate(byte_characters())}
        tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True)))
        values = [bytes(of[c] for c in t) if all(c in of for c in t) else t.encode() for t in tokens]
        self.values = np.frombuffer(b"".join(values), dtype=np.uint8)
        self.lengths = np.array(list(map(len, values)), dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.values[np.repeat(self.starts[ids] - before, lengths) + np.arange(lengths.sum())].tobytes()

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and the one after the last of each token.

        A token that holds a part of a character covers that whole character.
        """
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        return character[ends - self.lengths[ids]], character[ends - 1] + 1


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks."""
    return PieceEncoder(definition)


def encode_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", offsets: bool = True) -> DataFrame:
    """Token ids of every whole text: ``id_column, ids`` and, with ``offsets``, ``starts, ends`` in characters.

    A null text counts as empty and has no tokens.  Names of special tokens in
    a text are ordinary text.  Repeated rows stay; other columns are not read.
    """
    definition = tokenizer_json(tokenizer_path)
    table = TokenBytes(definition) if offsets else None
    rows = documents.select(F.col(id_column), text_or_empty(text_column).alias("__text"))
    schema = f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, ids array<int>"
    schema += ", starts array<int>, ends array<int>" if offsets else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                texts = part.column(1).to_pylist()
                ids = [np.frombuffer(pieces.encode(text), dtype="<i4") for text in texts]
                columns = [ids]
                if offsets:
                    columns += map(list, zip(*(table.offsets(text, own) for text, own in zip(texts, ids))))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(_lists, columns)], names=[id_column, "ids", "starts", "ends"][: 1 + len(columns)])

    return rows.mapInArrow(run, schema)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32)))


def decode_ids(tokens: DataFrame, tokenizer_path: str, ids_column: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that the ids stand for; null ids give null.

    A character may be split between tokens, so bytes are joined before they
    are read as text; see ``decoded_text``.  An id outside the vocabulary fails
    the job, because its bytes are unknown.
    """
    table = TokenBytes(tokenizer_json(tokenizer_path))

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array([table.decode(own.values.to_numpy()) if own.is_valid else None for own in ids], pa.binary())

    return tokens.withColumn("decoded", decoded(F.col(ids_column)))


def decoded_text(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``decoded_text``: whole characters, and U+FFFD where the ids end inside one."""
    return tokens.withColumn("decoded_text", F.make_valid_utf8(F.col("decoded").cast("string")))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    rows = decode_ids(encode_documents(documents_table(spark, data_dir), path, offsets=False), path)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
