"""Mixing sources to target weights by temperature."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from weblens.sources.tables import fresh_folder

#: Tokens of a block of a source's documents, and blocks of a source at most.
BLOCK_TOKENS, MAX_BLOCKS = 200_000, 4096


def word_count(text: Column) -> Column:
    """Words of ``text``, at least 1, so that empty and null texts have a place too."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("bigint")


def find_exponent(sources: DataFrame, evenness: float, max_repeats: float) -> float:
    """The exponent from 0 to 1 by which shares of tokens become weights.

    The largest at which the weights' entropy is at least ``evenness`` times
    that of equal weights, raised where the rarest source would otherwise be
    read more than ``max_repeats`` times for one reading of the most frequent.
    Each step narrows the range to a sixteenth with one aggregate over
    ``sources`` (source, tokens), whatever their number.
    """
    total, n, least, most = sources.agg(F.sum("tokens"), F.count("*"), F.min("tokens"), F.max("tokens")).first()
    if not n or n == 1 or least == most:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))
    low, high, parts = 0.0, 1.0, 16
    for _ in range(5):
        tried = [low + (high - low) * i / parts for i in range(parts + 1)]
        sums = sources.agg(*(f for a in tried for f in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share))))).first()
        even = [math.log(z) - a * s / z >= evenness * math.log(n) - 1e-12 for a, z, s in zip(tried, sums[::2], sums[1::2])]
        last = max((i for i, ok in enumerate(even) if ok), default=0)
        low, high = tried[last], tried[min(last + 1, parts)]
        if low == high:
            break
    return min(1.0, max(low, 1 - math.log(max_repeats) / math.log(most / least)))


def mix_sources(docs: DataFrame, evenness: float = 0.95, max_repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """A reading plan for ``docs`` (doc_id, text, source): which document comes when, and how often.

    A source's weight is its share of all tokens raised to the exponent that
    ``find_exponent`` finds, normalised. Its budget is the weight's part of a
    total chosen so that the most frequent source is read exactly once: no
    document is left out, rare sources repeat. A source is read in passes, each
    a new permutation of its blocks and of the documents in each block; the
    last pass ends where the budget does.

    Columns: doc_id, source, n_tokens, weight, pass (from 1), place. ``place``
    is how far the source's budget is used when the document starts, so reading
    all rows by ascending place keeps the weights throughout. A null source is
    one source of its own. An empty table gives an empty plan; repeated rows are
    separate documents; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "mixing")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("n_tokens")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    exponent = find_exponent(sources, evenness, max_repeats)
    most, powers = sources.agg(F.max("tokens"), F.sum(F.pow("tokens", F.lit(exponent)))).first()
    plans = sources.select(
        F.col("source").alias("of"), "tokens",
        (F.pow("tokens", F.lit(exponent)) / F.lit(powers or 1.0)).alias("weight"),
        (F.pow("tokens", F.lit(exponent)) * F.lit(float(most or 1) ** (1 - exponent))).alias("budget"),
        F.least(F.lit(MAX_BLOCKS), F.ceil(F.col("tokens") / BLOCK_TOKENS)).alias("blocks"),
    )
    passes = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(F.col("budget") / F.col("tokens") - 1e-9)).cast("int")))
    dealt = (
        sizes.join(plans, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks"))
        .select("*", passes.alias("pass"))
    )
    block = ["source", "pass", "block"]
    totals = dealt.groupBy(*block).agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(_order(["source", "pass"], F.xxhash64("pass", "block", F.lit(seed)), "block")) - F.col("size")
    starts = totals.select(*(F.col(c).alias(f"_{c}") for c in block), before.alias("block_start"))
    inside = F.sum("n_tokens").over(_order(block, F.xxhash64("doc_id", "pass", F.lit(seed)), "doc_id")) - F.col("n_tokens")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("pass") == F.col("_pass")) & (F.col("block") == F.col("_block"))
    used = (F.col("pass") - 1) * F.col("tokens") + F.col("block_start") + F.col("inside")
    return (
        dealt.withColumn("inside", inside).join(starts, same)
        .withColumn("place", used / F.col("budget")).where((F.col("place") < 1 - 1e-9) | (F.col("pass") == 1))
        .select("doc_id", "source", "n_tokens", "weight", "pass", "place")
    )


def _order(keys: list[str], *columns) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*columns).rowsBetween(Window.unboundedPreceding, 0)


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A reading plan for the ``documents`` of ``folder``."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
