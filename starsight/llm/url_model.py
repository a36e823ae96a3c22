"""URL filtering: rules first, and a character language model for URLs without a rule.

The rules label part of the table.  Two variable-order Markov models, one of allowed and
one of blocked URLs, are counted from all labelled rows.  A URL is then judged by the
difference of its log-likelihoods per character, against the threshold that separates the
labelled URLs best.  The model is an ordinary table that grows with the URLs and is joined
to them, never sent whole to anyone.  Built-in functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.llm.tables import numbered, spare, stored

#: Starts every URL, so that its first characters have a context too.
_START = "\x02"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as (name, allow); null if none does."""
    found = F.lit(None).cast("struct<name:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _characters(urls: DataFrame, order: int) -> DataFrame:
    """Every character of ``text`` with up to ``order`` characters before it, as ``gram``."""
    padded = F.concat(F.lit(_START * order), F.col("text"))
    places = F.sequence(F.lit(1), F.length("text"))
    grams = F.transform(places, lambda i: F.substring(padded, i, F.lit(order + 1)))
    return urls.where(F.length("text") > 0).withColumn("gram", F.explode(grams)).drop("text")


def character_model(urls: DataFrame, order: int = 4, weight: float = 4.0) -> DataFrame:
    """``gram`` and ``ratio``: the log of its last character's probability after the ones
    before it among allowed URLs, minus the same among blocked ones.

    ``urls`` has ``text`` and ``allow`` (null: unlabelled).  The probability at each order
    is mixed with that of the next lower order, which counts as ``weight`` observations.
    """
    seen = lambda allow: F.sum((F.col("allow") == F.lit(allow)).cast("long"))
    counts = _characters(urls, order).groupBy("gram").agg(
        F.coalesce(seen(True), F.lit(0)).alias("good"), F.coalesce(seen(False), F.lit(0)).alias("bad")
    )
    counts = stored(counts, "url-grams")
    lower = None
    for k in range(order + 1):
        # All rows with one context: at most one for each character that follows it.
        context = Window.partitionBy(F.substring("gram", 1, k))
        level = (
            counts.groupBy(F.substring("gram", order + 1 - k, k + 1).alias("gram"))
            .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
            .withColumns({"all_good": F.sum("good").over(context), "all_bad": F.sum("bad").over(context)})
        )
        if lower is None:
            level = level.withColumns({"p_good": F.lit(1 / 128), "p_bad": F.lit(1 / 128)})
        else:
            level = level.withColumn("shorter", F.substring("gram", 2, k)).join(lower, "shorter")
        lower = level.select(
            F.col("gram").alias("shorter"),
            *(
                ((F.col(c) + weight * F.col(f"p_{c}")) / (F.col(f"all_{c}") + weight)).alias(f"p_{c}")
                for c in ("good", "bad")
            ),
        )
    return lower.select(F.col("shorter").alias("gram"), (F.log("p_good") - F.log("p_bad")).alias("ratio"))


def _threshold(scored: DataFrame, steps: int = 100) -> float:
    """The score that separates labelled URLs best: the largest difference between the share
    of allowed and of blocked ones above it.  0 unless there are both."""
    level = F.round(F.greatest(F.least("score", F.lit(8.0)), F.lit(-8.0)) * steps).cast("int")
    rows = scored.where("allow is not null and score is not null").groupBy(level.alias("level"), "allow").count().collect()
    good, bad = ({r["level"]: r["count"] for r in rows if r["allow"] == kind} for kind in (True, False))
    if not good or not bad:
        return 0.0
    best, at, above_good, above_bad = 0.0, 0.0, 0, 0
    for level in sorted(good.keys() | bad.keys(), reverse=True):
        above_good, above_bad = above_good + good.get(level, 0), above_bad + bad.get(level, 0)
        gain = above_good / sum(good.values()) - above_bad / sum(bad.values())
        if gain > best:
            best, at = gain, (level - 0.5) / steps
    return at


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", order: int = 4) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    The longest fitting rule decides; without one the model does, on host and path: scores
    from the threshold on are allowed.  A URL with neither host nor path has no score and is
    allowed.  If rules label nothing, all others score 0, which is the threshold then.  Columns of the five names are replaced.  Repeated rows get the
    same verdict.
    """
    row, rule = spare(pages, "row"), matching_rule(host_of(F.col(url_col)), path_of(F.col(url_col)), rules)
    placed = numbered(pages, row).withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col)), "_rule": rule})
    texts = placed.select(
        F.col(row).alias("row"), F.col("_rule.allow").alias("allow"), F.concat("host", F.lower("path")).alias("text")
    )
    scores = (
        _characters(texts, order)
        .join(stored(character_model(texts, order), "url-model"), "gram")
        .groupBy("row", "allow")
        .agg(F.avg("ratio").alias("score"))
    )
    scores = stored(scores, "url-scores")
    allowed = F.coalesce(F.col("_rule.allow"), F.col("score") >= _threshold(scores), F.lit(True))
    return (
        placed.drop("score").join(scores.select(F.col("row").alias(row), "score"), row, "left")
        .withColumns({"rule": F.col("_rule.name"), "verdict": F.when(allowed, "allow").otherwise("block")})
        .drop(row, "_rule")
    )
