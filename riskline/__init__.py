"""Loan-default scoring and monitoring on Spark.

The package turns raw applicant and credit-history tables into a feature table,
fits and gates a class-weighted boosted-tree model, scores tables and streams,
and monitors captured scoring traffic for drift against stored baselines.

Layout:

* ``sources``   - readers and writers for tables, capture logs, baselines, matrices and reports.
* ``functions`` - column expressions (vector parsing, UTC calendar helpers, NaN handling).
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, roll-ups, profiling,
  encoding, splitting, metrics, model, drift).
* ``plans``     - end-to-end jobs composed from the operators; each job takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of ingestion, scoring and drift checks.
"""

__version__ = "0.1.0"
