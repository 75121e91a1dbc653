"""reelstats: ratings analytics on Spark.

Loads a film catalogue and user rating events (from ``::``-delimited text or
typed Parquet tables), derives per-film rating statistics and per-user top
ratings, writes versioned Parquet outputs and audits them.  Every operator is a
function from DataFrames to a DataFrame built on Spark's own DataFrame API, so
the same code runs in local mode and on a cluster.
"""

__version__ = "0.1.0"
