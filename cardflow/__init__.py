"""cardflow: Spark-native preparation and analysis of labelled card-payment tables.

The library works on three stored tables (customer profiles, terminal profiles and
transactions) plus the raw incoming batch, a watchlist, free-text memo lines and the
load log. Every operator takes DataFrames and returns DataFrames; the jobs in
:mod:`cardflow.plans` read a dataset folder and write their results back as Parquet.
"""

__all__ = ["schemas", "session"]
