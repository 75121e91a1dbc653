"""String expressions over raw lines, titles and genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The genre vocabulary of the catalogue format, exactly as written.
KNOWN_GENRES = (
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)

# The genres value that stands for "no genre".
NO_GENRES = "(no genres listed)"

# A release year in parentheses at the very end of a title.
_YEAR_AT_END = r"\(([0-9]{4})\)\z"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)
                  ).otherwise(line)


def is_blank(line: Column) -> Column:
    """True for lines the text reader skips: empty or only control/space chars."""
    return line.rlike(r"\A[\x00-\x20]*\z")


def release_year(title: Column) -> Column:
    """The four-digit year of a trailing ``(YYYY)`` in the trimmed title, else null."""
    year = F.regexp_extract(F.trim(title), _YEAR_AT_END, 1)
    return F.when(year != "", year.cast("int"))


def genre_items(genres: Column) -> Column:
    """Normalised genre names: split on ``|``, trimmed, lower-cased, no empties."""
    items = F.transform(F.split(genres, r"\|", -1), lambda g: F.lower(F.trim(g)))
    return F.filter(items, lambda g: (g != "") & (g != NO_GENRES))


SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds value (no session time zone)."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """``YYYY-MM`` of an epoch-seconds value in UTC."""
    return F.date_format(utc_date(epoch_seconds), "yyyy-MM")


def month_number(epoch_seconds: Column) -> Column:
    """Months since 1970-01 of the UTC month of an epoch-seconds value."""
    date = utc_date(epoch_seconds)
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def utc_day_start(epoch_seconds: Column) -> Column:
    """The instant of UTC midnight starting the day of an epoch-seconds value."""
    return F.timestamp_seconds(F.floor(epoch_seconds / SECONDS_PER_DAY) * SECONDS_PER_DAY)
