"""shopframe: customer and sales analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``shopframe.sources``   - declared table schemas, file scans and sinks.
* ``shopframe.functions`` - column expressions and distributed helpers
  (exact percentiles, global ranks, running totals, histograms).
* ``shopframe.operators`` - ``DataFrame -> DataFrame`` business transforms
  (cleaning, profiling, RFM, lifetime value, churn, dashboards, measures).
* ``shopframe.plans``     - runnable jobs that read the raw tables from a
  folder, chain operators and publish results.
* ``shopframe.streaming`` - Structured Streaming ingest and aggregation jobs.
"""

__version__ = "0.1.0"
