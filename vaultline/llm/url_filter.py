"""Allow or block URLs by rules and, where no rule fits, by how they read.

Two character models are learned from the URLs that rules decide, one from the allowed and one
from the blocked. Each predicts a character from up to five before it: the estimate from a
shorter context is the prior of the next longer one, so a context that was seldom seen counts
little. A URL's score is the difference of its log-likelihoods under both models, divided by its
length. The threshold is calibrated on labelled URLs that the models did not learn from: it lies
between the mean scores of both kinds, weighted by their spread.

The models are one table with a row per sequence of characters seen, which grows with the URLs.
A row's weight is what its sequence adds to the score beyond what the shorter ones inside it do.
So scoring is one join with a URL's sequences and one sum, at any order. Everything runs in
DataFrame functions. These tables are small as files and many times larger in memory, so they are
merged, never broadcast: a broadcast table passes whole through Spark's driver.

Null URLs and URLs without "://" have an empty host and path, match no rule and are scored like
any other; null ones score 0. When one kind has no labelled URL, all unruled URLs are allowed.
Repeated rows each get their verdict. An empty table gives no rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import stored

LONGEST = 6  # characters in a sequence: the one predicted, and its context
PRIOR = 4.0  # how many sightings the estimate from a shorter context weighs
LETTERS = 256  # an unseen character counts as one of so many
END = "\n"
HELD_BACK = 5  # one labelled URL in so many calibrates the threshold

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule is a host, which covers its subdomains, followed by the start of a path.
    """
    fits, verdict = [], []
    for rule, decision in sorted(rules, key=lambda x: -len(x[0])):
        name, slash, start = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits.append(F.when(fit, F.lit(rule)))
        verdict.append(F.when(fit, F.lit(decision)))
    return F.coalesce(*fits), F.coalesce(*verdict)


def sequences(urls: DataFrame, *columns: str) -> DataFrame:
    """One row per sequence of up to ``LONGEST`` characters in each URL, which ends with a mark, with ``columns``."""
    chars = F.regexp_extract_all(F.concat("url", F.lit(END)), F.lit("(?s)."), 0)
    ending = F.transform(F.sequence(F.lit(1), F.size("chars")), lambda at: F.transform(
        F.sequence(F.lit(1), F.least(at, F.lit(LONGEST))), lambda n: F.array_join(F.slice("chars", at - n + 1, n), "")))
    return (urls.where("url IS NOT NULL").select(*columns, chars.alias("chars"))
            .select(*columns, F.explode(F.flatten(ending)).alias("seen")))


def learn(labelled: DataFrame) -> tuple[DataFrame, float]:
    """The weight of every sequence in ``labelled`` (url, allowed), and that of any character at all.

    An unseen sequence leaves a context's prior to the next shorter one, which has a price: ``spare``,
    the log-ratio of what both models keep for it.
    """
    counts = stored(sequences(labelled, "allowed").groupBy("seen").agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad"))
        .withColumn("size", F.char_length("seen")), "url-sequences")
    total = counts.where("size = 1").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                                         F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()

    def spare(good: Column, bad: Column) -> Column:
        return F.log((bad + PRIOR) / (good + PRIOR))

    # What a sequence adds as the context of the next character; nothing follows the end.
    follows = F.when(F.col("seen").endswith(END), 0.0).otherwise(spare(F.col("good"), F.col("bad")))

    any_character = math.log((total.bad + PRIOR) / (total.good + PRIOR))
    level = counts.where("size = 1").select(
        "seen", "good", "bad", *[((F.col(kind) + PRIOR / LETTERS) / (total[kind] + PRIOR)).alias(f"p_{kind}")
                                 for kind in ("good", "bad")])
    level = level.withColumn("weight", F.log(F.col("p_good") / F.col("p_bad")) - any_character + follows)
    levels = [level]
    for size in range(2, LONGEST + 1):
        shorter = level.select(F.col("seen").alias("rest"), "p_good", "p_bad")
        context = level.select(F.col("seen").alias("context"), F.col("good").alias("c_good"), F.col("bad").alias("c_bad"))
        joined = (counts.where(F.col("size") == size)
                  .withColumns({"context": F.substring("seen", 1, size - 1), "rest": F.substring("seen", 2, size - 1)})
                  .join(shorter.hint("merge"), "rest").join(context.hint("merge"), "context"))
        before = F.log(F.col("p_good") / F.col("p_bad"))
        chances = [((F.col(kind) + PRIOR * F.col(f"p_{kind}")) / (F.col(f"c_{kind}") + PRIOR)).alias(f"p_{kind}")
                   for kind in ("good", "bad")]
        own = F.log(chances[0] / chances[1]) - before - spare(F.col("c_good"), F.col("c_bad"))
        level = stored(joined.select("seen", "good", "bad", *chances, (own + (follows if size < LONGEST else 0.0)).alias("weight")), "url-model")
        levels.append(level)
    return reduce(DataFrame.unionByName, levels).select("seen", "weight"), any_character


def scores(urls: DataFrame, model: tuple[DataFrame, float]) -> DataFrame:
    """The mean log-ratio of each distinct URL's characters, the end included."""
    weights, any_character = model
    name = F.unhex(F.substring(F.sha2("url", 256), 1, 32))  # 128 bits; each sequence is sent with it
    named = urls.where("url IS NOT NULL").select("url", name.alias("name")).distinct()
    sums = sequences(named, "name").join(weights.hint("merge"), "seen").groupBy("name").agg(F.sum("weight").alias("sum"))
    mean = F.coalesce("sum", F.lit(0.0)) / (F.char_length("url") + 1) + any_character
    return named.join(sums.hint("merge"), "name", "left").select("url", mean.alias("score"))


def calibrated_threshold(labelled: DataFrame, model: tuple[DataFrame, float]) -> float | None:
    """Where as many standard deviations part the threshold from the mean score of either kind."""
    scored = labelled.join(scores(labelled, model).hint("merge"), "url")
    kinds = {r.allowed: r for r in scored.groupBy("allowed").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(kinds) < 2:
        return None
    good, bad = kinds[True], kinds[False]
    spread = good.spread + bad.spread
    share = bad.spread / spread if spread else 0.5
    return bad.mean + (good.mean - bad.mean) * share


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule, score and verdict (allow or block).

    ``rules`` are pairs of a host with the start of a path, such as ``example.org/en/``, and a verdict.
    """
    pages = pages.select("page_id", "url")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), decision.alias("decision"))
    labelled = ruled.where("decision IS NOT NULL").select("url", (F.col("decision") == "allow").alias("allowed"))
    held_back = F.pmod(F.xxhash64("url"), F.lit(HELD_BACK)) == 0
    model = learn(labelled.where(~held_back))
    threshold = calibrated_threshold(labelled.where(held_back), model)
    scored = ruled.join(scores(ruled.where("decision IS NULL"), model).hint("merge"), "url", "left")
    if threshold is None:
        by_score = F.lit("allow")
    else:
        by_score = F.when(F.coalesce("score", F.lit(0.0)) >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "url", "host", "path", "rule", "score",
                         F.coalesce("decision", by_score).alias("verdict"))
