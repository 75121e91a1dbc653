"""Schemas of the inputs and outputs.

Ids and timestamps are 64-bit integers, ratings 32-bit floats.  The text
readers bind fields by position to these schemas and never infer types.
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("timestamp", T.LongType()),
])

RATING_STATS = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("max_rating", T.FloatType()),
    T.StructField("min_rating", T.FloatType()),
    T.StructField("avg_rating", T.DoubleType()),
])

MOVIE_RATINGS = T.StructType(MOVIES.fields + RATING_STATS.fields[1:])

TOP_MOVIES = T.StructType(RATINGS.fields + [T.StructField("rank", T.IntegerType())])

# Raw line tables: the text of a catalogue or rating file, one row per line.
MOVIE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# The whole-star scale of a valid rating.
STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)
