"""Column expressions shared by the analyses.

Everything here returns a native :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation; nothing is evaluated in Python.
"""

from starsight.functions.arithmetic import (
    guarded_div,
    int_div,
    percent_text,
    truncated_mean,
)
from starsight.functions.dates import (
    as_date,
    month_boundaries,
    month_start,
    period_label,
    year_boundaries,
    year_start,
)
from starsight.functions.labels import (
    AGE_BANDS,
    age_band,
    cost_band,
    customer_name,
    customer_segment,
    product_segment,
    versus_average,
)

__all__ = [
    "AGE_BANDS",
    "age_band",
    "as_date",
    "cost_band",
    "customer_name",
    "customer_segment",
    "guarded_div",
    "int_div",
    "month_boundaries",
    "month_start",
    "percent_text",
    "period_label",
    "product_segment",
    "truncated_mean",
    "versus_average",
    "year_boundaries",
    "year_start",
]
