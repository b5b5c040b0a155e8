"""URL filter: host and path rules first, then two character language models.

The models are smoothed Markov chains of variable order, one for accepted and
one for rejected URLs.  They learn from URLs that a rule decides, and judge the
rest by which of them finds a URL likelier per character.  Rules see only host
and path; the models read the whole URL with its query and fragment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from complaintlake.llm.stages import stored
from complaintlake.session import table_path

# (host and path, verdict)
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
# The longest context in characters.
ORDER = 4


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null url or one without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule for the host or a domain above it and the start of the path."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """For each character, and for the end, the character after its ``ORDER`` predecessors."""
    padded = F.concat(F.lit("\x02" * ORDER), text, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def gram_ratios(grams: DataFrame, learned: DataFrame) -> DataFrame:
    """``gram, ratio``: how much likelier accepted URLs make a gram's last character than rejected ones (natural log).

    ``learned`` has ``text, accepted``.  The probability after a context is
    interpolated with that after the next shorter one, by how many different
    characters followed the context (Witten-Bell smoothing).
    """
    counts = learned.select("accepted", F.explode(_grams(F.col("text"))).alias("gram"))
    counts = counts.groupBy("gram").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    counts = stored(learned.sparkSession, counts, "url-gram-counts")
    table = grams.withColumns({"yes": F.lit(1 / 256), "no": F.lit(1 / 256)})
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        seen = counts.groupBy(tail.alias("tail")).agg(F.sum("yes").alias("yes_n"), F.sum("no").alias("no_n"))
        context = seen.groupBy(F.substring("tail", 1, order).alias("context")).agg(
            *(F.sum(f"{side}_n").alias(f"{side}_all") for side in ("yes", "no")), *(F.count_if(F.col(f"{side}_n") > 0).alias(f"{side}_kinds") for side in ("yes", "no")))
        table = table.withColumns({"tail": tail, "context": F.substring("gram", ORDER + 1 - order, order)}).join(seen, "tail", "left").join(context, "context", "left")
        smoothed = {}
        for side in ("yes", "no"):
            n, total, kinds = (F.coalesce(f"{side}_{part}", F.lit(0)) for part in ("n", "all", "kinds"))
            smoothed[side] = F.when(total > 0, (n + kinds * F.col(side)) / (total + kinds)).otherwise(F.col(side))
        table = table.select("gram", *(value.alias(side) for side, value in smoothed.items()))
    return table.select("gram", (F.ln("yes") - F.ln("no")).alias("ratio"))


def _scores(spark: SparkSession, texts: DataFrame, learned: DataFrame) -> DataFrame:
    """``text, score``: the mean ratio over the characters of each distinct text."""
    rows = texts.select("text").distinct().select("text", F.explode(_grams(F.col("text"))).alias("gram"))
    ratios = stored(spark, gram_ratios(rows.select("gram").distinct(), learned), "url-grams")
    return rows.join(ratios, "gram").groupBy("text").agg(F.avg("ratio").alias("score"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id_column, host, path, rule, verdict, score`` of every row.

    Three quarters of the URLs that rules decide teach the models; the last
    quarter sets the limit between the mean scores of accepted and rejected
    URLs, nearer to the one that varies less.  A row with a rule has no score.
    Without both kinds of learned URLs, what no rule decides is allowed.
    """
    host, path = url_parts(url_column)
    rows = pages.select(F.col(id_column), host.alias("host"), path.alias("path"), F.coalesce(F.col(url_column), F.lit("")).alias("text"))
    rows = stored(spark, rows.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules)), "urls")
    decided = rows.where("__rule IS NOT NULL").select("text", (F.col("__rule.verdict") == "allow").alias("accepted")).distinct()
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    learned, measured = decided.where(part != 0), decided.where(part == 0)
    open_ = rows.where("__rule IS NULL")
    scores = stored(spark, _scores(spark, open_.select("text").unionByName(measured.select("text")), learned), "url-scores")
    limits = {r.accepted: r for r in measured.join(scores, "text").groupBy("accepted").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    limit = float("-inf")
    if len(limits) == 2:
        yes, no = limits[True], limits[False]
        limit = (yes.mean * (no.spread + 1e-9) + no.mean * (yes.spread + 1e-9)) / (yes.spread + no.spread + 2e-9)
    judged = open_.join(scores, "text").withColumn("verdict", F.when(F.col("score") >= limit, "allow").otherwise("block"))
    ruled = rows.where("__rule IS NOT NULL").withColumns({"verdict": F.col("__rule.verdict"), "score": F.lit(None).cast("double")})
    return ruled.unionByName(judged, allowMissingColumns=True).select(id_column, "host", "path", F.col("__rule.rule").alias("rule"), "verdict", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark, spark.read.parquet(table_path(data_dir, "pages")))
