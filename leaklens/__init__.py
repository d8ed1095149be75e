"""leaklens: Spark-native analytics for revenue leaks, anomalies, segments and model uncertainty.

The package is a set of composable ``DataFrame -> DataFrame`` operators plus the jobs that chain
them from raw tables to reports:

* ``sources``   schema-conformed loading, table bundles, sinks and CSV report export;
* ``operators`` cleaning, data-quality checks, daily marts, flow/seller/cohort reports,
  profiling, outlier detectors, clustering and classification-uncertainty scoring;
* ``plans``     end-to-end jobs over a folder of tables, idempotent partition refresh with a
  run log, and resumable backfills;
* ``streaming`` Structured Streaming versions of the daily marts;
* ``functions`` column-expression helpers (exact rounding, seeded randomness, special
  functions, array math, distributed ranking).
"""

__version__ = "0.1.0"
