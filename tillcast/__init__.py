"""tillcast: transaction cohorts, point-in-time customer features and
repeat-purchase propensity on Spark.

The library works on a table of invoice lines (one row per loaded line of a
retail invoice). It flags cancellations and postage, derives monthly buyer and
non-buyer cohorts, builds point-in-time spend, frequency and cancellation
features for many target months in one pass, and trains, applies and
evaluates MLlib tree models that estimate whether a customer will transact in
a coming month. It also ingests delivered export files into the line history.

Sub-packages:

* ``sources``   - typed readers, delimited text, other formats, export parsing
* ``functions`` - column expressions and small helpers (months, hashing)
* ``operators`` - DataFrame -> DataFrame building blocks (lines, cohorts,
  features, upserts, modeling, metrics)
* ``plans``     - end-to-end jobs over table folders, taking ``(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of the line and export jobs
"""

__version__ = "0.1.0"
