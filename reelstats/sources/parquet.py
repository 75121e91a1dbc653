"""Parquet sources and the versioned Parquet sink.

Outputs are written to ``<root>/<name>_<version>``; writing an existing
version replaces it, a new version leaves earlier ones intact.  Spark's
committer drops a ``_SUCCESS`` marker in a folder once all its files are in
place, which is what makes a version count as complete.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

VERSION_FORMAT = "%Y%m%d%H%M%S"


def new_version() -> str:
    """A version string: UTC time to the second, 14 digits, sortable as text."""
    return datetime.now(timezone.utc).strftime(VERSION_FORMAT)


def versioned_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}_{version}"


def write_versioned(df: DataFrame, root: str, name: str, version: str) -> str:
    """Write ``df`` as Parquet to ``<root>/<name>_<version>``, replacing it."""
    path = versioned_path(root, name, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str | list[str],
                 verify_checksums: bool = False) -> DataFrame:
    """Read Parquet with the schema stored in the files.

    ``verify_checksums`` makes the reader check each page's CRC, so a damaged
    page fails the read instead of decoding to wrong values.
    """
    reader = spark.read
    if verify_checksums:
        reader = reader.option("parquet.page.verify-checksum.enabled", "true")
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_part_file(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """At most ``n`` rows of one Parquet part file, in no defined order.

    The path names a single file, so rows of other part files never appear.
    """
    return spark.read.parquet(path).limit(n)
