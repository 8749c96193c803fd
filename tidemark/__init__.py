"""tidemark: DataFrame-in, DataFrame-out growth and performance analytics on Spark.

Sub-packages:

* ``sources``   -- declared table schemas, readers, current-version reduction, quality gates, writers.
* ``functions`` -- Column helpers (rounding, safe division, distances) and statistical tail functions.
* ``operators`` -- reusable analytics operators (funnels, cohorts, survival, segmentation, graphs, ...).
* ``plans``     -- the jobs that bind operators to the sports tables; each takes ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
