"""chillcast: next-day refrigeration-energy analytics on Spark.

The package turns decoded workbook cells of metered industrial sites into a
clean daily table, profiles it, builds model features, fits and compares
forecasting models, and scores new days. Every step is a DataFrame operation,
so the same code runs on one laptop core or a large cluster.

Layout:

* ``sources``   -- table schemas, readers, writers and the model store.
* ``functions`` -- column expressions (text numbers, name rules, calendar,
  normal quantiles, row fingerprints).
* ``operators`` -- reusable DataFrame operators (fills, lags, quantiles,
  moment matrices, scaling, linear and tree models).
* ``plans``     -- the end-to-end jobs and reports built from the operators.
* ``streaming`` -- Structured Streaming versions of the ingest and alert jobs.
"""

__version__ = "0.1.0"
