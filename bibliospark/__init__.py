"""Spark-native analytics for research-assessment submissions and their metrics.

Sub-packages:

* ``sources``   -- explicit-schema scans of the landed tables and files, and sinks
* ``functions`` -- Column-level helpers (key normalisation, JSON payload parsing,
  normal distribution functions)
* ``operators`` -- reusable DataFrame -> DataFrame operators (cleaning, lookup
  fills, profiling, features, normality tests, clustering, evaluation)
* ``plans``     -- the named jobs that bind operators to the landed tables
* ``streaming`` -- Structured Streaming landing of payload responses
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
