"""Event analytics for a food-ordering app, built on Spark.

The library turns the app's request log and the JSON records of its event
topic into typed Parquet tables (orders, other events, quarantined records)
and answers user-adoption questions over them: when people log in and order,
what they search for, how often searches become orders, how coupons are used,
how ratings and sign-ups are distributed, and how users come back.

Every transform is a function from DataFrames to a DataFrame, so the same
code serves batch jobs and Structured Streaming queries. The jobs in
:mod:`menulytics.jobs` bind those transforms to tables stored under one
folder.
"""

__version__ = "0.1.0"
