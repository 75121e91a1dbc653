"""Readers and writers: delimited text, raw line tables and versioned Parquet."""

from reelstats.sources.delimited import read_delimited, read_movies, read_ratings
from reelstats.sources.parquet import read_parquet, read_part_file, write_versioned

__all__ = [
    "read_delimited", "read_movies", "read_ratings",
    
    "read_parquet", "read_part_file", "write_versioned",
]
