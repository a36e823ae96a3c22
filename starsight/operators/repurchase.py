"""Each customer's chance of ordering again soon, learnt from how earlier customers went on."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import as_date
from starsight.operators.common import dated
from starsight.session import checkpoint_root

_RECENT = (30, 90, 180, 365)
_FEATURES = ["since_last", "since_first", "orders", "order_days", "spend", "pace", *(f"last_{d}" for d in _RECENT)]


def _buying_days(lines: DataFrame) -> DataFrame:
    """One row per customer and order date: the day's sales, and how many of the customer's
    orders began on it, so that both add up over any span of days."""
    begins = F.min("order_date").over(Window.partitionBy("customer_key", "order_number"))
    return (
        lines.groupBy("customer_key", "order_number", "order_date")
        .agg(F.sum("sales_amount").alias("amount"))
        .withColumn("begins", F.col("order_number").isNotNull() & (F.col("order_date") == begins))
        .groupBy("customer_key", "order_date")
        .agg(F.sum("amount").alias("amount"), F.count_if("begins").alias("n_orders"))
    )


def _behaviour(day: Column, end: Column) -> Column:
    """Aggregate over a customer's buying days: how often, how much and how recently they
    bought before ``day`` (``last`` is NULL if never), and whether they did from then on and
    before ``end``."""
    age, date = F.datediff(day, "order_date"), F.col("order_date")
    before = lambda value, within=None: F.when((date < day) & (F.lit(True) if within is None else age <= within), value)
    return F.struct(
        F.min(before(age)).alias("last"),
        F.max(before(age)).alias("first"),
        F.count(before(date)).alias("days"),
        F.coalesce(F.sum(before(F.col("n_orders"))), F.lit(0)).alias("n_orders"),
        F.sum(before(F.col("amount"))).alias("amount"),
        *(F.count(before(date, d)).alias(f"days_{d}") for d in _RECENT),
        (F.count_if((date >= day) & (date < end)) > 0).alias("bought_again"),
    )


def _with_features(figures: DataFrame) -> DataFrame:
    return figures.select(
        "customer_key",
        "bought_again",
        F.log1p("last").alias("since_last"),
        F.log1p("first").alias("since_first"),
        F.log1p("n_orders").alias("orders"),
        F.log1p("days").alias("order_days"),
        F.log1p(F.greatest(F.coalesce("amount", F.lit(0)), F.lit(0))).alias("spend"),
        F.log((F.col("days") + 0.5) / (F.col("first") + 30)).alias("pace"),
        *(F.log1p(f"days_{d}").alias(f"last_{d}") for d in _RECENT),
    )


def customer_repurchase_scores(sales: DataFrame, cutoff, months: int = 6, lessons: int = 3) -> DataFrame:
    """For every customer with a dated line before ``cutoff``: the estimated chance (``score``)
    that they order again within ``months`` months from then, and whether they did.

    The model is a logistic regression.  It learns from the ``lessons`` latest periods of the
    same length that ended by the cutoff: what customers had bought before each, and whether
    they bought in it.  Later lines only fill ``bought_again``.  Without a period in which
    some customers bought again and others did not, every score is the share of those who did,
    or 0.5 if nobody had bought before.
    """
    lines = dated(sales).where(F.col("customer_key").isNotNull())
    cut = as_date(cutoff)
    # Period 0 is the one to score, the others are the lessons.  All are summed up in one pass
    # and stored, since fitting the model reads them many times.
    periods = [_behaviour(F.add_months(cut, -months * n), F.add_months(cut, -months * (n - 1))) for n in range(lessons + 1)]
    checkpoint_root(sales.sparkSession)
    figures = _buying_days(lines).groupBy("customer_key").agg(*(p.alias(f"period_{n}") for n, p in enumerate(periods))).checkpoint()
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")

    def period(*numbers: int) -> DataFrame:
        rows = figures.select("customer_key", F.inline(F.array(*(f"period_{n}" for n in numbers))))
        return assembler.transform(_with_features(rows.where("last IS NOT NULL")))

    customers = period(0)
    taught = period(*range(1, lessons + 1)).select("features", F.col("bought_again").cast("double").alias("label"))
    share = taught.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        scored = customers.withColumn("score", F.lit(0.5 if share is None else share))
    else:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(taught)
        scored = model.transform(customers).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("customer_key", "score", "bought_again")
