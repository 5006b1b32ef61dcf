"""Filtering URLs by rules, and by character models of accepted and rejected URLs."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.sources.tables import shared_folder

#: Characters that the model looks back.
ORDER = 4
#: One in so many URLs with a rule sets the threshold instead of training the models.
CALIBRATION = 5

#: Verdict, host and path; a host stands for its subdomains too.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with host (ASCII lower case) and path; both empty if url is null or has no ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return pages.withColumns({
        "host": F.translate(host, ascii_uppercase, ascii_lowercase),
        "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
    })


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits host and path, null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        text = F.when(fits, F.lit(host + path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule_verdict)).otherwise(verdict)
    return text, verdict


def _grams() -> Column:
    """Each character of host and path with the ORDER characters before it."""
    padded = F.concat(F.lit("\n" * ORDER), F.col("host"), F.col("path"), F.lit("\n"))
    places = F.sequence(F.lit(1), F.length("host") + F.length("path") + 1)
    return F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER + 1)))).alias("gram")


def gram_scores(seen: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``wanted`` gram, log P(last character | those before) if accepted, less that if rejected.

    ``seen`` counts grams (gram, allow, block). Each class has a model of
    every order up to ORDER; a longer context's frequencies are blended with
    the next shorter one's in proportion to how many different characters
    followed it (Witten and Bell), so rare contexts lean on shorter ones.

    Orders are worked out from the shortest up, each for the distinct endings
    of ``wanted`` only. So a key of the joins has at most as many rows as there
    are different characters, however many URLs there are.
    """
    def chance(name: str) -> Column:
        blend = (F.col(name) + F.col(f"{name}_kinds") * F.col(f"{name}_chance")) / (F.col(f"{name}_all") + F.col(f"{name}_kinds"))
        return F.when(F.col(f"{name}_all") == 0, F.col(f"{name}_chance")).otherwise(blend).alias(f"{name}_chance")

    shorter = None
    for size in range(ORDER + 1):
        tail = F.expr(f"right(gram, {size + 1})").alias("tail")
        context = F.expr(f"left(tail, {size})").alias("context")
        counts = seen.groupBy(tail).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        contexts = counts.groupBy(context).agg(
            F.sum("allow").alias("allow_all"), F.sum("block").alias("block_all"),
            F.count_if(F.col("allow") > 0).alias("allow_kinds"), F.count_if(F.col("block") > 0).alias("block_kinds"),
        )
        asked = wanted.select(tail).distinct().select("tail", context, F.expr(f"right(tail, {size})").alias("ending"))
        found = asked.join(counts, "tail", "left").join(contexts, "context", "left").fillna(0)
        if shorter is None:
            found = found.withColumns({"allow_chance": F.lit(1 / 256), "block_chance": F.lit(1 / 256)})
        else:
            found = found.join(shorter, "ending")
        shorter = found.select(F.col("tail").alias("ending"), chance("allow"), chance("block"))
    return shorter.select(F.col("ending").alias("gram"), (F.log("allow_chance") - F.log("block_chance")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and score of each row of ``pages`` (page_id, url).

    The longest fitting rule decides. URLs without one are judged by two
    character models trained on the URLs that rules accept and reject: the
    score is the mean log-likelihood difference per character, and the verdict
    is allow from a threshold up. The threshold lies between the mean scores
    of accepted and rejected URLs that were kept out of training, nearer to
    the class that scatters less. If rules reject or accept nothing, there is
    nothing to tell apart and the score threshold is 0. Rows may repeat; URLs
    that are null count as empty; other columns are ignored.
    """
    shared_folder(pages.sparkSession)  # for the checkpoints
    rule, verdict = matching_rule(rules)
    urls = with_host_and_path(pages.select("page_id", "url")).withColumns({"rule": rule, "ruled": verdict})
    addresses = urls.groupBy("host", "path", "ruled").agg(F.count("*").alias("n"))
    addresses = addresses.withColumn(
        "kept_out", F.col("ruled").isNotNull() & (F.crc32(F.concat("host", "path")) % CALIBRATION == 0))
    judged = addresses.where(F.col("kept_out") | F.col("ruled").isNull()).select("host", "path", "ruled", "n")
    seen = addresses.where(~F.col("kept_out") & F.col("ruled").isNotNull()).select("ruled", "n", _grams()).groupBy("gram").agg(
        F.sum(F.when(F.col("ruled") == "allow", F.col("n")).otherwise(0)).alias("allow"),
        F.sum(F.when(F.col("ruled") == "block", F.col("n")).otherwise(0)).alias("block"),
    ).checkpoint()
    places = judged.select("host", "path", "ruled", "n", _grams())
    scores = (
        places.groupBy("host", "path", "ruled", "n", "gram").agg(F.count("*").alias("times"))
        .join(gram_scores(seen, places.select("gram").distinct().checkpoint()), "gram")
        .groupBy("host", "path", "ruled", "n")
        .agg((F.sum(F.col("ratio") * F.col("times")) / F.sum("times")).alias("score"))
    ).checkpoint()
    found = {r["ruled"]: r for r in scores.where("ruled is not null").groupBy("ruled").agg(
        F.avg("score").alias("mean"), F.coalesce(F.stddev("score"), F.lit(0.0)).alias("spread")).collect()}
    threshold = 0.0
    if len(found) == 2:
        good, bad = found["allow"], found["block"]
        threshold = (good["mean"] * (bad["spread"] + 1e-9) + bad["mean"] * (good["spread"] + 1e-9)) / (
            good["spread"] + bad["spread"] + 2e-9)
    unruled = scores.where("ruled is null").select("host", "path", "score")
    verdict = F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    ruled = urls.where("ruled is not null").select("page_id", "host", "path", "rule", F.col("ruled").alias("verdict"),
                                                  F.lit(None).cast("double").alias("score"))
    return urls.where("ruled is null").join(unruled, ["host", "path"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score").unionByName(ruled)


def pages_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` of ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
