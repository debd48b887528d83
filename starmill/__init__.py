"""A product-review warehouse on stock Apache Spark.

Reviews land as JSON Lines files, are appended to a raw Bronze table, cleaned into Silver and modelled as a Gold
star schema that feeds data quality checks, dashboard views and models. `starmill.jobs.run` runs the whole pipeline.
"""

__version__ = "0.1.0"
