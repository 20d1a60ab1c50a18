"""itemsim: rating analytics and item-to-item similarity on Apache Spark.

The package loads delimited item catalogs and rating logs into typed,
deduplicated tables, computes per-item rating statistics, and scores
co-rated item pairs by Pearson correlation, cosine and Jaccard overlap.
Every operator is a function from DataFrames to DataFrames built from
Spark's own column expressions, so Catalyst plans and optimises it.

Sub-packages:

* ``functions``  column expressions (field splitting, validation, scores, number text)
* ``sources``    readers for raw logs and keyed stores, and table/file sinks
* ``operators``  table-level operators (latest-by-key, statistics, pairs, similarity)
* ``plans``      end-to-end jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming jobs that keep ratings and scores current
"""

__version__ = "0.1.0"
