"""Model tables, resampling, metrics, tuning and explanations on Spark and MLlib."""
