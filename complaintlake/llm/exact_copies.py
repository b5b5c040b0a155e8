"""Exact duplicates: two passes with a Bloom filter, so that only possibly repeated texts shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from complaintlake.llm.stages import stored, text_or_empty
from complaintlake.llm.tables import documents as documents_table

# Filter words of 64 bits per text, and the most words a filter may have.  The
# filter is broadcast, so its size has a bound whatever the corpus holds; beyond
# the bound more texts count as possibly repeated and shuffle, and results stay exact.
WORDS_PER_TEXT = 0.25
MOST_WORDS = 1 << 21
BITS_PER_TEXT = 3


def normalized(column: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(column), r"[\x20\x09-\x0D]+", " ")


def _bits(digest: Column) -> list[Column]:
    """The bits a text sets in its filter word, from separate parts of its digest."""
    return [F.conv(F.substring(digest, 17 + 2 * i, 2), 16, 10).cast("int") % 64 for i in range(BITS_PER_TEXT)]


def repeated_filter(digests: DataFrame, digest: str, words: int) -> DataFrame:
    """First pass: ``word, bits`` of the filter bits that two or more texts set.

    Every text that occurs twice finds all of its bits here.  Counts are
    combined before the shuffle, which carries a few numbers per text.
    """
    rows = digests.select(_word(F.col(digest), words).alias("word"), F.explode(F.array_distinct(F.array(*_bits(F.col(digest))))).alias("bit"))
    twice = rows.groupBy("word", "bit").count().where("count > 1")
    return twice.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))


def _word(digest: Column, words: int) -> Column:
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % words


def with_digest(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with ``text_sha256``, the digest of the normalized text in hexadecimal."""
    return documents.withColumn("text_sha256", F.sha2(normalized(text_column), 256))


def mark_copies(spark: SparkSession, digested: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``digested`` (see ``with_digest``) with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they differ in white space at most.  Of equal texts,
    one row with the smallest id stays (``kept``), and ``keep_id`` names it; rows
    repeated with that same id are copies too.  Null texts are empty texts.  A
    null id never wins over another id.  Columns of these three names in the
    input are replaced.  The second pass reads the input again: rows whose text
    cannot be repeated go straight to the result, all others shuffle.
    """
    rows = digested.drop("keep_id", "group_size", "kept")
    words = int(min(MOST_WORDS, max(64, rows.count() * WORDS_PER_TEXT)))
    repeated = stored(spark, repeated_filter(rows, "text_sha256", words), "repeated-texts")
    repeated = repeated.select(F.col("word").alias("__word"), F.col("bits").alias("__repeated"))
    own = F.lit(0).cast("long")
    for bit in _bits(F.col("text_sha256")):
        own = own.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    tested = rows.withColumn("__word", _word(F.col("text_sha256"), words)).join(F.broadcast(repeated), "__word", "left")
    tested = tested.withColumn("__maybe", F.coalesce(F.col("__repeated").bitwiseAND(own) == own, F.lit(False)))

    alone = tested.where("NOT __maybe").select(*rows.columns, F.col(id_column).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    shared = tested.where("__maybe").select(*rows.columns)
    groups = shared.groupBy("text_sha256").agg(F.min(id_column).alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(spark, groups, "repeated-groups")
    # Both sides of this join are plain reads, so adaptive execution can split a text that very many rows share.
    grouped = shared.join(groups, "text_sha256")
    # Only rows with the id that stays can be repeated with it; they are numbered, all others are dropped copies.
    first = F.col(id_column).eqNullSafe(F.col("keep_id"))
    turn = F.row_number().over(Window.partitionBy("text_sha256").orderBy(id_column))
    candidates = grouped.where(first).withColumn("__turn", turn).withColumn("kept", F.col("__turn") == 1).drop("__turn")
    return alone.unionByName(candidates).unionByName(grouped.where(~first).withColumn("kept", F.lit(False)))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and the digest of its text."""
    digests = with_digest(documents_table(spark, data_dir)).select("doc_id", "text_sha256")
    marked = mark_copies(spark, stored(spark, digests, "text-digests"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
