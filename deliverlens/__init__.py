"""deliverlens: analytics for a grocery-delivery service on Apache Spark.

The library turns the raw tables of a delivery business (orders with
baskets, a customer event log, a courier event log, a product catalogue
and business inputs such as VAT lists, cost rates and campaigns) into
reports on revenue, unit economics, audience growth, courier operations,
cohort retention and advertising campaigns.

Layout:

* ``sources``   -- declared table schemas, readers and writers.
* ``functions`` -- column expressions: exact decimal ratios, dates.
* ``operators`` -- reusable DataFrame building blocks (order status,
  basket items, first-seen dates, daily activity, cohorts, costs).
* ``plans``     -- the reports, each a pure function of DataFrames.
* ``streaming`` -- Structured Streaming and incremental versions.
* ``jobs``      -- one entry point per report taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
