"""Document quality from a text classifier and the record of the site a document is from.

A logistic model on a few text measures gives each document the evidence for good quality.
Grouped aggregation sums this evidence by site and by the parts of a site.  Each of these
gets a posterior that is shrunk towards the level above, the more so the fewer documents it
has (empirical Bayes: how strongly is estimated from how much sites differ).  A document's
final score adds what its site says to what its text says.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.llm.tables import placed, spare, stored, words


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_measures``: length, word length, the shares of symbols, letters,
    distinct words, distinct lines and distinct sentences, as an array of doubles."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumns({"_words": words(F.col(text_col)), "_lines": F.split(text, "\n"), "_sentences": F.split(text, r"[.!?|]\s")})
    n, chars = F.greatest(F.size("_words"), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    distinct = lambda c: F.size(F.array_distinct(c)) / F.greatest(F.size(c), F.lit(1))
    measures = (
        F.log1p(F.size("_words")),
        F.length(F.array_join("_words", "")) / n,
        F.least(F.regexp_count(text, F.lit(r"[#*$%&|<>]")) / n, F.lit(1.0)),
        F.regexp_count(text, F.lit(r"[0-9]")) / chars,
        distinct("_words"),
        distinct("_lines"),
        distinct("_sentences"),
        distinct("_words") * F.log1p(F.size("_words")),
    )
    return out.withColumn("_measures", F.array(*(m.cast("double") for m in measures))).drop("_words", "_lines", "_sentences")


def fit(sample: list[tuple[list[float], int]], ridge: float = 1.0, steps: int = 25) -> Column:
    """The log-odds of label 1 as a column over ``_measures``, by Newton's method.  Without
    both labels in the sample it is 0 everywhere, which judges by nothing."""
    if len({label for _, label in sample}) < 2:
        return F.lit(0.0)
    x, y = np.array([m for m, _ in sample]), np.array([label for _, label in sample], dtype=float)
    mean, spread = x.mean(0), x.std(0) + 1e-9
    z = np.c_[np.ones(len(x)), (x - mean) / spread]
    z = np.clip(z, -6, 6)
    w, penalty = np.zeros(z.shape[1]), ridge * np.eye(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z.T * (p * (1 - p))) @ z + penalty, z.T @ (y - p) - penalty @ w)
    total = F.lit(float(w[0]))
    for i, (m, s, weight) in enumerate(zip(mean, spread, w[1:], strict=True)):
        value = (F.get("_measures", F.lit(i)) - float(m)) / float(s)
        total = total + float(weight) * F.greatest(F.least(value, F.lit(6.0)), F.lit(-6.0))
    return total


def _labelled_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of ``labelled``, chosen by a hash of their id, so that neither their
    order nor their place in the table matters.  A label too rare to have a hundredth of
    ``rows`` among them gets that many, or all it has."""
    good = F.col("label") > 0
    counts = {r["good"]: r["count"] for r in labelled.groupBy(good.alias("good")).count().collect()}
    share = rows / max(sum(counts.values()), rows)
    shares = {kind: min(max(share, rows / 100 / n), 1.0) for kind, n in counts.items()}
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    return labelled.where(place < F.when(good, shares.get(True, 0.0)).otherwise(shares.get(False, 0.0)))


def _log_odds(p: Column) -> Column:
    held = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(held / (1 - held))


def _posteriors(evidence: DataFrame, levels: list[list[str]], prior: float) -> DataFrame:
    """One row per group of the finest level with ``site``, its posterior mean."""
    above, keys = None, []
    for columns in levels:
        groups = evidence.groupBy(*columns).agg(F.sum("p").alias("good"), F.count(F.lit(1)).alias("n"))
        base = F.lit(prior) if above is None else F.col("above")
        if above is not None:
            groups = groups.join(above.withColumnRenamed("site", "above"), keys)
        groups = stored(groups, "sites")
        # How far group means lie from their prior beyond what their size explains says how
        # many documents the prior is worth.
        expected = base * (1 - base)
        spread = groups.agg(
            F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - base, 2) - expected).alias("extra"),
            F.sum("n").alias("n"),
            F.avg(expected).alias("noise"),
        ).first()
        between = max((spread["extra"] or 0.0) / max(spread["n"] or 1, 1), 1e-5)
        strength = min(max((spread["noise"] or 0.0) / between, 2.0), 10_000.0)
        site = (F.col("good") + strength * base) / (F.col("n") + strength)
        above, keys = groups.select(*columns, site.alias("site")), columns
    return above


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    levels: tuple[tuple[str, ...], ...] = (("source",), ("source", "lang")),
    label_col: str = "quality",
    sample_rows: int = 20_000,
    site_weight: float = 0.5,
    row_col: str | None = None,
) -> DataFrame:
    """For every row of ``docs``: ``id_col``, ``row`` (a number of its own), ``text_score``,
    ``site_score`` and ``score``, the probability of good quality.

    ``levels`` names the columns of a site and of ever finer parts of it; a null there is a
    group of its own.  The text classifier is fitted on about ``sample_rows`` labelled
    rows, the site record on all documents.  Null and empty texts are scored like others.
    ``row_col`` is a column that names the rows, the same in every scan; otherwise they are
    numbered here.
    """
    sites = [f"_site{i}" for i in range(len(levels[-1]))]
    site_of = dict(zip(levels[-1], sites, strict=True))
    measured = text_measures(docs).select(
        F.col(id_col).alias("id"),
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("\x00")).alias(s) for c, s in site_of.items()),
        "_measures",
    )
    measured = stored(measured, "measures")
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = _labelled_sample(measured.join(known, "id"), sample_rows).select("_measures", "label")
    log_odds = fit([(r["_measures"], int(r["label"] > 0)) for r in chosen.collect()])
    evidence = measured.withColumn("log_odds", log_odds).withColumn("p", 1 / (1 + F.exp(-F.col("log_odds"))))
    prior = float(evidence.agg(F.avg("p")).first()[0] or 0.5)
    posteriors = _posteriors(evidence, [[site_of[c] for c in level] for level in levels], prior)
    shift = site_weight * (_log_odds(F.col("site")) - _log_odds(F.lit(prior)))
    return evidence.join(stored(posteriors, "posteriors"), sites).select(
        F.col("id").alias(id_col),
        "row",
        F.col("p").alias("text_score"),
        F.col("site").alias("site_score"),
        (1 / (1 + F.exp(-(F.col("log_odds") + shift)))).alias("score"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, place: Column | None = None, **options) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``, all columns intact.
    ``place`` names its rows, such as ``file_place()``; else a numbered copy is stored."""
    row = spare(docs, "row")
    rows = placed(docs, row, place)
    rejected = score_quality(rows, labels, row_col=row, **options).where(F.col("score") < threshold).select(F.col("row").alias(row))
    return rows.join(stored(rejected, "rejected"), row, "left_anti").select(*docs.columns)
