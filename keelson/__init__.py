"""keelson: report-ready analyses of order, catalogue and timing tables on Spark.

The library is a set of plain functions from DataFrame to DataFrame:

* ``keelson.sources``   declared schemas, table readers, CSV and JSON helpers
* ``keelson.functions`` column expressions whose semantics differ from the
  obvious Spark function (white-space stripping, title case, half-even
  rounding, day-first dates, exact sums)
* ``keelson.operators`` reusable table operators (profiling, de-duplication,
  top-k, exact box statistics, regression, interval joins, baskets)
* ``keelson.plans``     the named analyses of each subject area
* ``keelson.jobs``      whole batch jobs that validate, quarantine and write
* ``keelson.streaming`` restartable streaming jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "jobs", "streaming"]
