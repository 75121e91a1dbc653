"""Checks of written outputs: a full-read audit and a one-part-file preview.

``count()`` alone can be answered without decoding a single data page, so it
proves nothing about a dataset's integrity.  The audit counts every column's
non-null values over an expression Spark cannot answer from Parquet footers,
and asks the reader to verify page checksums, so any damaged page makes the
audit fail instead of returning counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import fs
from reelstats.sources.parquet import read_parquet, read_part_file

PREVIEW_ROWS = 20


def audit_counts(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_<column>`` non-null counts (NaN counts as a value)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count(F.when(F.col(c).isNotNull(), F.lit(1))).alias(f"n_{c}") for c in df.columns]
    return df.agg(*aggs)


def parquet_audit(spark: SparkSession, path: str) -> DataFrame:
    """Audit a whole written Parquet dataset; raises on an unreadable page."""
    return audit_counts(read_parquet(spark, path, verify_checksums=True))


def first_part_file(spark: SparkSession, dataset_path: str) -> str:
    """The first data part file of a written dataset folder (by name)."""
    parts = fs.data_files(spark, dataset_path)
    if not parts:
        raise FileNotFoundError(f"no data files under {dataset_path}")
    return parts[0]


def parquet_part_preview(spark: SparkSession, part_path: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows of one Parquet part file, with the columns stored in it."""
    return read_part_file(spark, part_path, n)
