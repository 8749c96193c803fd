"""Judge page addresses by fixed host rules and, where none fits, by two character language models.

The rules label part of the addresses. One smoothed variable-order Markov model learns the
characters of allowed addresses, another those of blocked ones. An address without a rule is
allowed if its log-likelihood ratio per character exceeds a threshold, calibrated on labelled
addresses that the models did not see.

The models know every character, in any alphabet, with up to five characters before it, so what
they learn grows with the addresses. Each distinct address is scored once, by a shuffled join of its
character runs with the models.

A null url or one without ``://`` has an empty host and path; the models then judge the empty
address. Repeated rows get equal verdicts. If the rules label no address of one class, the ratio
is zero everywhere and every unruled address is allowed. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# stands before the first and after the last character of an address
EDGE = "\0"
PARTS = r"(?s)://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule whose host and path prefix fit; null if none does."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(address: Column, order: int) -> Column:
    """Each character of the address, and the end mark, with the ``order`` characters before it."""
    # a lambda's argument is computed once, what stands inside a lambda for every character
    characters = F.array(F.split(F.concat(F.lit(EDGE * order), address, F.lit(EDGE)), ""))
    place = F.sequence(F.lit(1), F.length(address) + 1)
    return F.transform(characters, lambda all_: F.transform(place, lambda i: F.array_join(F.slice(all_, i, order + 1), "")))[0]


def markov_ratios(addresses: DataFrame, order: int = 5) -> DataFrame:
    """Table (gram, ratio): log P(character | context) when allowed minus when blocked.

    ``addresses`` has columns address, allow and block (how often to learn it as either; both are 0
    for addresses that are only to be scored). A context of each length from 0 to ``order`` adds its
    counts to the estimate from the next shorter one in Witten-Bell's proportion: the more different
    characters follow a context, the more weight the shorter context keeps.
    """
    counts = (addresses.select("allow", "block", F.explode(_grams(F.col("address"), order)).alias("gram"))
              .groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))).checkpoint()
    size = counts.agg(F.count_distinct(F.expr("right(gram, 1)")).alias("characters"),
                      F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
    if not size["allow"] or not size["block"]:
        return counts.select("gram", F.lit(0.0).alias("ratio"))
    shorter = None
    for length in range(order + 1):
        seen = (counts.groupBy(F.expr(f"right(gram, {length + 1})").alias("gram"))
                .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
                .withColumn("end", F.expr(f"right(gram, {length})")))
        if shorter is None:
            seen = seen.withColumns({f"p_{v}": F.lit(1 / size["characters"]) for v in ("allow", "block")})
        else:
            seen = seen.join(shorter, "end")
        context = Window.partitionBy(F.expr(f"left(gram, {length})"))
        estimates = []
        for v in ("allow", "block"):
            kinds = F.count_if(F.col(v) > 0).over(context)
            weight = F.sum(v).over(context) + kinds
            estimates.append(F.when(weight > 0, (F.col(v) + kinds * F.col(f"p_{v}")) / weight)
                             .otherwise(F.col(f"p_{v}")).alias(f"p_{v}"))
        shorter = seen.select(F.col("gram").alias("end"), *estimates)
    return shorter.select(F.col("end").alias("gram"), (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def address_scores(addresses: DataFrame, model: DataFrame, order: int = 5) -> DataFrame:
    """Mean log ratio per character of each address, by its ``address_id``."""
    return (addresses.select("address_id", F.explode(_grams(F.col("address"), order)).alias("gram"))
            .join(model, "gram").groupBy("address_id").agg(F.avg("ratio").alias("score")))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates the labelled addresses, both classes weighing the same.

    Where no labelled address scores between the two sides, it is the middle of that gap. Scores are
    counted in steps of 0.01; smoothing bounds them, so a few thousand rows are collected.
    """
    bins = (scored.groupBy(F.floor(F.col("score") * 100).alias("bin"))
            .agg(F.sum(F.when(F.col("verdict") == "allow", F.col("n")).otherwise(0)).alias("allow"),
                 F.sum(F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)).alias("block"))
            .orderBy("bin").collect())
    allow, block = sum(r["allow"] for r in bins), sum(r["block"] for r in bins)
    if not allow or not block:
        return 0.0
    best, threshold, kept, stopped, below = -1.0, 0.0, allow, 0, bins[0]["bin"]
    for r in bins:
        if (value := kept / allow + stopped / block) > best:
            best, threshold = value, (below + r["bin"]) / 200
        kept, stopped, below = kept - r["allow"], stopped + r["block"], r["bin"] + 1
    return threshold


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = RULES,
               order: int = 5) -> DataFrame:
    """The pages plus host, path, rule (null if none fits), score (mean log ratio) and verdict."""
    work_dir(pages.sparkSession)
    added = ("host", "path", "rule", "score", "verdict")
    parts = pages.withColumns({"_host": host_of(F.col(url_col)), "_path": path_of(F.col(url_col))})
    parts = parts.withColumns({"_ruled": matching_rule(F.col("_host"), F.col("_path"), rules),
                               "_address": F.concat("_host", "_path")})
    distinct = (parts.groupBy(F.col("_address").alias("address"), F.col("_ruled.verdict").alias("verdict"))
                .agg(F.count("*").alias("n")).withColumn("address_id", F.monotonically_increasing_id())).checkpoint()
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    learned = {v: F.when((F.col("verdict") == v) & ~held_out, F.col("n")).otherwise(0) for v in ("allow", "block")}
    model = markov_ratios(distinct.withColumns(learned), order)
    scores = distinct.join(address_scores(distinct, model, order), "address_id").checkpoint()
    threshold = calibrated_threshold(scores.filter(F.col("verdict").isNotNull() & held_out))
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (parts.join(scores, parts["_address"] == scores["address"])
            .select(*[parts[f"`{c}`"] for c in pages.columns if c not in added],
                    F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_ruled.rule").alias("rule"),
                    scores["score"].alias("score"), F.coalesce("_ruled.verdict", judged).alias("verdict")))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page of a landed crawl."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).drop("url")
