"""Secrets in texts: patterns find candidates, a random forest removes false findings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from complaintlake.llm.stages import stored, text_or_empty
from complaintlake.llm.tables import documents as documents_table

# A run of token characters, and what is assigned to a credential's name.
TOKEN = r"[A-Za-z0-9+/_-]{12,}+={0,2}"
CREDENTIAL = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
ASSIGNED = CREDENTIAL + r"([^\s\"'<>,;]{6,})"
# Formats that issuers give to their keys.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})$"
# Numbers with separators, and values that stand in for a secret.
HARMLESS = r"(?i)^([0-9+/_-]+|.*(example|changeme|placeholder|xxxx|1234567).*)$"
# Words joined by separators: harmless in running text, but also what many passwords look like.
WORDS = r"(?i)^[a-z_/-]+$"
# So many matches of a text are placed together.
BLOCK = 128
# Characters read on each side of a finding, and in each piece of text that they are read from.
CONTEXT, PIECE = 40, 1000
# How many findings of each label the fit reads at most.
LEARNED_FINDINGS = 20_000
WORD_TEXTS = 5
FEATURES = ["length", "transitions", "digits", "capitals", "coverage", "path_rate", "word_rate"]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _places(pattern: str, group: int) -> Column:
    """``array<struct<position, value>>`` of all matches in ``text``; the value is the ``group`` that ends each match.

    A position is the sum of all lengths before it.  ``aggregate`` copies what it
    gathers at every step, so lengths are summed by blocks of matches first.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    # The text after the last match is a step without a value.
    steps = F.zip_with(F.split("text", pattern, -1), matches, lambda gap, match: F.struct((F.length(gap) + F.coalesce(F.length(match), F.lit(0))).alias("size"), F.regexp_extract(match, pattern, group).alias("value")))
    empty = F.expr("cast(array() AS array<struct<position: int, value: string>>)")

    def placed(done: Column, step: Column) -> Column:
        after = done["next"] + step["size"]
        place = F.struct((after - F.length(step["value"])).alias("position"), step["value"].alias("value"))
        return F.struct(after.alias("next"), F.array_append(done["found"], place).alias("found"))

    def placed_block(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("next"), empty.alias("found")), placed, lambda done: done["found"])

    def placed_blocks(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, step: total + step["size"]))
        starts = F.aggregate(sizes, F.array(F.lit(1)), lambda starts, size: F.array_append(starts, F.element_at(starts, -1) + size))
        return F.flatten(F.array_compact(F.zip_with(blocks, starts, placed_block)))

    blocks = _once(steps, lambda steps: F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")), lambda i: F.slice(steps, i * BLOCK + 1, BLOCK)))
    return F.filter(_once(blocks, placed_blocks), lambda place: place["value"].isNotNull())


def _excerpt(pieces: Column, start: Column, length: Column | int) -> Column:
    """``length`` characters from ``start`` (0 for the first), read from the two pieces that can hold them."""
    piece = F.floor(start / PIECE).cast("int")
    both = F.concat(F.coalesce(F.get(pieces, piece), F.lit("")), F.coalesce(F.get(pieces, piece + 1), F.lit("")))
    return F.substring(both, start - piece * PIECE + 1, F.lit(length) if isinstance(length, int) else length)


def candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """``doc, path, value, position, before, after``: each text's candidates, once for every place where they stand.

    A candidate is a long run of token characters with a digit, or any value
    assigned to a credential's name.  Null and empty texts have none; without
    the path column, paths are empty.
    """
    path = F.coalesce(F.col(path_column).cast("string"), F.lit("")) if path_column in documents.columns else F.lit("")
    rows = documents.select(F.col(id_column).alias("doc"), path.alias("path"), text_or_empty(text_column).alias("text"))
    runs = F.filter(_places(TOKEN, 0), lambda place: place["value"].rlike("[0-9]"))
    places = F.sort_array(F.concat(runs, _places(ASSIGNED, 1)))
    places = _once(places, lambda found: F.filter(found, lambda place, i: ~F.get(found, i - 1).eqNullSafe(place)))

    def with_context(pieces: Column, place: Column) -> Column:
        first = place["position"] - 1
        before = _excerpt(pieces, F.greatest(F.lit(0), first - CONTEXT), F.least(F.lit(CONTEXT), first))
        after = _excerpt(pieces, first + F.length(place["value"]), CONTEXT)
        return F.struct(place["value"].alias("value"), place["position"].alias("position"), before.alias("before"), after.alias("after"))

    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}+"), F.lit(0))
    found = _once(pieces, lambda pieces: F.transform(places, lambda place: with_context(pieces, place)))
    return rows.select("doc", "path", F.inline(found))


def seed_label(value: str | Column = "value", before: str | Column = "before") -> Column:
    """1 for a finding whose format or assignment proves a secret, 0 for plain numbers, words and placeholders, else null.

    Words assigned to a credential's name may be a password or not, so they have no label.
    """
    value, before = (F.col(c) if isinstance(c, str) else c for c in (value, before))
    assigned, words = before.rlike(CREDENTIAL + "$"), value.rlike(WORDS)
    return F.when(value.rlike(HARMLESS) | (words & ~assigned), 0).when(value.rlike(ISSUED) | (assigned & ~words), 1)


def _features(documents: DataFrame, findings: DataFrame, labelled: DataFrame, text_column: str) -> DataFrame:
    """``findings`` with the forest's features; rates come from ``labelled``."""
    letters = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))
    words = findings.select("value").distinct().select("value", F.explode(letters).alias("word"))
    text_words = documents.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text_or_empty(text_column)), F.lit("(?<![a-z0-9])[a-z]{3,}+(?![a-z0-9])"), F.lit(0)))).alias("word"))
    known = text_words.groupBy("word").agg(F.count("*").alias("texts")).where(F.col("texts") >= WORD_TEXTS)
    covered = words.join(known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    size = F.length("value")
    changes = F.regexp_count("value", F.lit("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"))
    rows = findings.join(covered, "value", "left").withColumns({
        "length": size.cast("double"), "transitions": changes / size, "coverage": F.coalesce("covered", F.lit(0)) / size,
        "digits": F.regexp_count("value", F.lit("[0-9]")) / size, "capitals": F.regexp_count("value", F.lit("[A-Z]")) / size})
    for column in ("path", "word"):
        rates = labelled.groupBy(column).agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias(f"{column}_rate"))
        rows = rows.join(rates, column, "left").fillna({f"{column}_rate": 0.5})
    return rows


def find_secrets(spark: SparkSession, documents: DataFrame, reviewed: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """``id_column, value, position, probability, secret`` of every candidate at every place.

    ``reviewed`` has labelled findings ``path, value, before, label`` (1 for a
    secret).  Without it the findings whose label is certain by ``seed_label``
    teach the forest, which then judges the others too.  Repeats of a finding
    teach once, and the fit reads at most ``LEARNED_FINDINGS`` of each label, so
    copies cannot crowd out the rest.  If all are of one kind there is nothing to learn,
    and every candidate is reported but those that are certainly harmless.  A
    value in an issuer's format is always a secret, whatever the forest says,
    unless it is a placeholder.
    """
    word = F.lower(F.regexp_extract("before", r"([\p{L}_-]+)[^\p{L}]*$", 1)).alias("word")
    findings = stored(spark, candidates(documents, id_column, text_column, path_column).select("*", word, seed_label().alias("label")), "secret-candidates")
    labelled = findings if reviewed is None else reviewed.select("path", "value", "before", word, "label")
    labelled = labelled.groupBy("value", "before", "word", "label").agg(F.min("path").alias("path"))
    harmless, secret = (labelled.where(F.col("label") == kind).orderBy(F.xxhash64("value", "before"), "value").limit(LEARNED_FINDINGS) for kind in (0, 1))
    labelled = stored(spark, harmless.unionByName(secret), "secret-labels")
    certain = F.col("value").rlike(ISSUED) & ~F.col("value").rlike(HARMLESS)
    result = [F.col("doc").alias(id_column), "value", "position", "probability", ((F.col("probability") >= 0.5) | certain).alias("secret")]
    if labelled.select("label").distinct().count() < 2:
        return findings.withColumn("probability", F.coalesce(F.col("label"), F.lit(1)).cast("double")).select(*result)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = labelled.select("path", "value", "word", F.col("label").cast("double").alias("label"))
    featured = stored(spark, _features(documents, findings.drop("label").withColumn("known", F.lit(None).cast("double")).unionByName(known.withColumnRenamed("label", "known"), allowMissingColumns=True), known, text_column), "secret-features")
    forest = RandomForestClassifier(labelCol="known", numTrees=40, maxDepth=6, seed=3).fit(assembler.transform(featured.where("known IS NOT NULL")))
    judged = forest.transform(assembler.transform(featured.where("known IS NULL")))
    return judged.withColumn("probability", vector_to_array("probability")[1]).select(*result)


def redact_secrets(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in its text replaced by ``mark``; all rows and columns stay.

    A value that is a secret at one place is replaced at all places of the text.
    Longer secrets are replaced first, so that none is left in part.  Null texts
    stay null, and ``n_chars``, if present, follows the new text.
    """
    found = find_secrets(spark, documents, id_column=id_column, text_column=text_column).where("secret")
    values = found.groupBy(F.col(id_column).alias("__doc")).agg(F.sort_array(F.collect_set(F.struct(F.length("value").alias("size"), "value")), asc=False).alias("__values"))
    rows = documents.join(values, F.col(id_column).eqNullSafe(F.col("__doc")), "left")
    clean = F.aggregate("__values", F.col(text_column), lambda text, value: F.replace(text, value["value"], F.lit(mark)))
    rows = rows.withColumn(text_column, F.when(F.col("__values").isNull(), F.col(text_column)).otherwise(clean))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("__values").isNull(), F.col("n_chars")).otherwise(F.length(text_column)).cast(documents.schema["n_chars"].dataType))
    return rows.select(*documents.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates in all documents with the forest's verdict."""
    return find_secrets(spark, documents_table(spark, data_dir))
