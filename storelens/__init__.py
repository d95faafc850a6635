"""storelens: e-commerce business-intelligence jobs on Apache Spark.

Cleans a raw order feed, computes KPIs and rankings, builds daily revenue
series, forecasts revenue with MLlib, flags unusual days with a distributed
isolation forest, and publishes report tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
