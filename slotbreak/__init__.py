"""slotbreak: slot-receiver route analytics on player-tracking data, built on Spark.

The library turns 10 Hz positional tracking of team-sport plays into one labelled
feature row per slot receiver and play (route direction, depth of the first
break, alignment of the man defender), trains and explains boosted-tree models
on those rows with MLlib, and prepares the tables needed to draw a play.

Subpackages
-----------
sources    readers and writers with declared schemas (Parquet, CSV, week-partitioned tables)
functions  column-expression helpers with the null semantics the analysis needs
operators  the relational building blocks (scope, normalisation, lags, slots, routes, coverage, display)
plans      whole jobs composed from operators (feature build, incremental and merge runs)
ml         splits, folds, encodings, metrics, tuning, scoring and explanations
streaming  Structured Streaming versions of ingestion and route labelling
"""

__all__ = ["sources", "functions", "operators", "plans", "ml", "streaming"]
