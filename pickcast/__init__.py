"""pickcast: hourly warehouse pick-volume forecasting on Spark.

Box-level pick history is aggregated into hourly volumes per site and equipment
type, joined to a business calendar, used to train regression models with
``pyspark.ml``, and turned into published forecasts that are merged by key.

Subpackages:

* ``sources``    reading and landing tables (Parquet, CSV) and ingest checks
* ``functions``  column-level helpers (hour clamp, group filters, calendar rules)
* ``operators``  DataFrame-in / DataFrame-out building blocks
* ``plans``      runnable jobs that take a SparkSession and a table folder
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
