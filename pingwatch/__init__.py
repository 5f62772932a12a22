"""pingwatch: quality checks for vehicle position feeds on Apache Spark.

Operators (``pingwatch.operators``) take and return lazy DataFrames; plans
(``pingwatch.plans``) run them over a folder of feed tables; streaming jobs
(``pingwatch.streaming``) keep results current as reports arrive.
"""

__version__ = "0.1.0"
