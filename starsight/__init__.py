"""starsight: sales analytics over a customer / product / order-line star schema, on Spark.

Every analysis is a pure function from DataFrames to a lazy DataFrame, built only from
Spark's own relational operators so that Catalyst can push filters into the Parquet scan,
prune columns and pick join strategies.  Jobs in :mod:`starsight.plans.jobs` wrap the
analyses for a folder of Parquet tables; :mod:`starsight.plans.warehouse` loads and
publishes tables; :mod:`starsight.streaming` keeps results current as order lines arrive.
"""

__version__ = "0.1.0"
