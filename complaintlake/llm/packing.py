"""Packing of token pieces into training sequences of bounded length.

Only the number of pieces of each length matters for how many sequences are
needed.  That histogram has at most one entry per token of capacity, so the
program that plans the packing is small whatever the corpus holds.  Spark cuts
the documents, counts the lengths and gives each piece its place in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from complaintlake.llm.byte_bpe import encoder, tokenizer_json
from complaintlake.llm.stages import stored, text_or_empty
from complaintlake.llm.tables import documents as documents_table, tokenizer_file

END_OF_DOCUMENT = 2
CAPACITY = 1024
# Pieces whose places are numbered together in one window.
PIECES_PER_WINDOW = 100_000

Pattern = tuple[tuple[int, int], ...]  # (length, how often it stands in the sequence)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut where they exceed ``capacity``.

    One row per piece: ``id_column, piece, start, ids``, the ids as
    little-endian unsigned 32-bit integers.  All pieces of a long document are
    full but the first, which takes the rest.  A null or empty text is one
    piece with the end id alone.
    """
    definition = tokenizer_json(tokenizer_path)
    rows = documents.select(F.col(id_column), text_or_empty(text_column).alias("__text"))
    schema = f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, piece int, start bigint, ids binary"
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                row, number, start, ids = [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    own = pieces.encode(text) + end
                    cuts = [0, *range(len(own) % step or step, len(own), step), len(own)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row.append(i), number.append(k), start.append(a // 4), ids.append(own[a:b])
                columns = [part.column(0).take(pa.array(row, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_column, "piece", "start", "ids"])

    return rows.mapInArrow(run, schema)


def _price(weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: the best value of each room, and the length placed last in it."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    lengths = np.flatnonzero(weights)
    own = weights[lengths]
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], -1
        if n := fitting[room]:
            values = own[:n] + best[room - lengths[:n]]
            if values[k := int(values.argmax())] > best[room]:
                best[room], last[room] = values[k], lengths[k]
    return best, last


def _filled(length: int, last: np.ndarray, capacity: int) -> Pattern:
    """The most valuable sequence that holds ``length``."""
    held, room = Counter([length]), capacity - length
    while room > 0:
        if last[room] < 0:
            room -= 1
        elif last[room] == 0:
            break
        else:
            held[int(last[room])] += 1
            room -= int(last[room])
    return tuple(sorted(held.items()))


def fractional_patterns(counts: np.ndarray, capacity: int, steps: int = 60, rate: float = 0.5) -> dict[Pattern, float]:
    """The configuration linear program, solved by multiplicative weights.

    Each length has a price.  In every step the knapsack finds, for each length,
    the most valuable sequence that holds it; those close to the best of all are
    used, and the prices of the lengths they hold fall.  The average use covers
    every length in proportion to ``counts``.
    """
    lengths = np.flatnonzero(counts)
    weights = np.zeros(capacity + 1)
    weights[lengths] = lengths / capacity
    used: Counter[Pattern] = Counter()
    for _ in range(steps):
        best, last = _price(weights, capacity)
        values = weights[lengths] + best[capacity - lengths]
        near = lengths[values >= (1 - 0.1 * rate) * values.max()]
        covered = np.zeros(capacity + 1)
        for length in near:
            pattern = _filled(int(length), last, capacity)
            amount = counts[length] / dict(pattern)[int(length)]
            amount = min(amount, *(counts[k] / n for k, n in pattern))
            used[pattern] += amount
            for k, n in pattern:
                covered[k] += n * amount
        share = covered[lengths] / counts[lengths]
        weights[lengths] *= np.exp(-rate * share / max(1.0, share.max()))
    total = np.zeros(capacity + 1)
    for pattern, amount in used.items():
        for k, n in pattern:
            total[k] += n * amount
    scale = np.median(counts[lengths] / np.maximum(total[lengths], 1e-9))
    return {pattern: amount * scale for pattern, amount in used.items()}


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each, so that every piece has exactly one place.

    The uses of all patterns of the fractional solution are rounded down to whole
    sequences, and the pieces left over go where they fit best, first into the
    room of those sequences.  Rounding can lose a little for each pattern; only
    where best fit alone needs fewer sequences is its plan taken.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in lengths.items():
        counts[length] += n
    left = counts.copy()
    whole: Counter[Pattern] = Counter()
    uses = fractional_patterns(counts, capacity) if lengths else {}
    for pattern, amount in sorted(uses.items(), key=lambda use: (-use[1], use[0])):
        # An exact use of 600 may be stored as 599.9999999.
        times = min(int(amount + 1e-6), *(int(left[k]) // n for k, n in pattern))
        if times:
            whole[pattern] = times
            for k, n in pattern:
                left[k] -= times * n
    rounded, plain = _best_fit(left, capacity, whole), _best_fit(counts, capacity)
    return sorted(min(rounded, plain, key=Counter.total).items())


def _best_fit(counts: np.ndarray, capacity: int, begun: Counter[Pattern] = Counter()) -> Counter[Pattern]:
    """Longest pieces first, each into the fullest sequences that still hold it; alike sequences move together.

    ``begun`` has sequences that hold pieces already.
    """
    open_: dict[int, Counter[Pattern]] = {}
    for pattern, times in begun.items():
        open_.setdefault(capacity - sum(k * n for k, n in pattern), Counter())[pattern] += times
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r in open_ if r >= length), default=capacity)
            fits = room // length
            if open_.get(room):
                pattern, bins = open_[room].popitem()
                if not open_[room]:
                    del open_[room]
            else:
                pattern, bins = (), -(-left // fits)
            n = min(fits, left)
            whole = min(bins, left // n)
            if whole < bins and pattern:
                open_.setdefault(room, Counter())[pattern] += bins - whole
            grown = tuple(sorted((Counter(dict(pattern)) + Counter({length: n})).items()))
            open_.setdefault(room - n * length, Counter())[grown] += whole
            left -= whole * n
    return sum(open_.values(), Counter())


def pack(spark: SparkSession, pieces: DataFrame, length_column: str, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in about as few sequences as their lengths allow.

    ``pieces`` should be a stored table, since it is read twice; ``order`` names
    the columns that tell pieces apart.  Pieces of one length are numbered in
    many windows, so a length that most pieces share is no bottleneck.  A null
    length, or one outside 1 to ``capacity``, gets no place (nulls).  Columns of
    these two names in the input are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    fits = F.col(length_column).between(1, capacity)
    histogram = {int(r[0]): r[1] for r in pieces.where(fits).groupBy(length_column).count().collect()}
    first, times, bins, places, sequence, taken = [], [], [], [], 0, Counter()
    for pattern, n in plan_sequences(histogram, capacity):
        place = 0
        for length, k in pattern:
            first.append((length << 40) + taken[length]), times.append(k), bins.append(sequence), places.append(place)
            taken[length] += k * n
            place += k * length
        sequence += n
    by = np.argsort(np.array(first, dtype=np.int64))
    table = [np.array(x, dtype=np.int64)[by] for x in (first, times, bins, places)]

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        starts, often, base, at = table
        known = length.is_valid()
        long_, number = length.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), rank.fill_null(0).to_numpy(zero_copy_only=False)
        row = np.maximum(np.searchsorted(starts, (long_ << 40) + number, side="right") - 1, 0)
        if not len(starts):
            return pa.nulls(len(length), pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())]))
        turn = number - (starts[row] & ((1 << 40) - 1))
        hidden = ~known.to_numpy(zero_copy_only=False)
        values = base[row] + turn // often[row], at[row] + turn % often[row] * long_
        return pa.StructArray.from_arrays([pa.array(v, pa.int64(), mask=hidden) for v in values], ["sequence_id", "offset"])

    groups = max(1, sum(histogram.values()) // PIECES_PER_WINDOW)
    length = F.when(fits, F.col(length_column).cast("long"))
    keyed = pieces.withColumns({"__length": length, "__part": F.pmod(F.xxhash64(*order), F.lit(groups))})
    parts = keyed.groupBy("__length", "__part").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__length").orderBy("__part")) - F.col("__n")
    parts = parts.select(F.col("__length").alias("__l"), F.col("__part").alias("__p"), before.alias("__before"))
    ranked = keyed.withColumn("__rank", F.row_number().over(Window.partitionBy("__length", "__part").orderBy(*order)) - 1)
    ranked = ranked.join(parts, ranked["__length"].eqNullSafe(parts["__l"]) & (ranked["__part"] == parts["__p"]))
    result = ranked.withColumn("__place", placed("__length", F.col("__rank") + F.col("__before")))
    return result.select(*pieces.columns, "__place.sequence_id", "__place.offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their sequence and place in it, for sequences of 1,024 tokens."""
    return pack_corpus(spark, documents_table(spark, data_dir), tokenizer_dir)


def pack_corpus(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut and pack ``documents``; the ids themselves are represented by their checksum."""
    cut = token_pieces(documents, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    pieces = cut.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return pack(spark, stored(spark, pieces, "token-pieces"), "length", ["doc_id", "piece"])
