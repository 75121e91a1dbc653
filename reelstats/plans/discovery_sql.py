"""Reference SQL (DuckDB) for the reports in ``discovery`` whose result SQL can state."""

from reelstats.plans.ingest_sql import _CHECKED_RATING_LINES
from reelstats.plans.report_sql import LATEST_RATING_PER_PAIR_SQL

FILM_SKYLINE_SQL = f"""
WITH latest AS ({LATEST_RATING_PER_PAIR_SQL}),
scores AS (
  SELECT movieId, avg(CAST(rating AS DOUBLE)) AS avg_rating, count(*) AS n_users
  FROM latest WHERE rating IN (1, 2, 3, 4, 5) GROUP BY movieId),
years AS (
  SELECT movieId, max(CAST(regexp_extract(trim(title), '\\(([0-9]{{4}})\\)$', 1) AS INTEGER)) AS year
  FROM movies WHERE regexp_matches(trim(title), '\\([0-9]{{4}}\\)$') GROUP BY movieId),
films AS (SELECT movieId, avg_rating, n_users, year FROM scores JOIN years USING (movieId))
SELECT * FROM films f WHERE NOT EXISTS (
  SELECT 1 FROM films o
  WHERE o.avg_rating >= f.avg_rating AND o.n_users >= f.n_users AND o.year >= f.year
    AND (o.avg_rating > f.avg_rating OR o.n_users > f.n_users OR o.year > f.year))
"""

RATINGS_KNOWN_AT_SQL = _CHECKED_RATING_LINES + """
, v AS (
  SELECT CAST(p[2] AS BIGINT) AS movieId, CAST(p[3] AS DOUBLE) AS rating,
         strftime(make_timestamp(CAST(p[4] AS BIGINT) * 1000000), '%Y-%m') AS month,
         CAST(l.received_at AS DATE) AS day
  FROM checked JOIN rating_lines l USING (line_id) WHERE reason IS NULL),
days AS (SELECT DISTINCT movieId, month, day FROM v)
SELECT d.movieId, d.month, d.day AS known_from,
       lead(d.day) OVER (PARTITION BY d.movieId, d.month ORDER BY d.day) AS known_until,
       count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM days d JOIN v ON v.movieId = d.movieId AND v.month = d.month AND v.day <= d.day
GROUP BY d.movieId, d.month, d.day
"""

RATING_FEATURES_JOB_SQL = """
WITH r AS (SELECT * FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND isfinite(rating))
SELECT userId, movieId, rating, timestamp,
       count(*) OVER u AS user_n, avg(CAST(rating AS DOUBLE)) OVER u AS user_avg,
       count(*) OVER m AS movie_n, avg(CAST(rating AS DOUBLE)) OVER m AS movie_avg
FROM r
WINDOW u AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ANONYMOUS_PROFILES_JOB_SQL = """
WITH p AS (
  SELECT userId, nullif(upper(trim(gender)), '') AS gender, age, occupation,
         left(nullif(upper(trim(zip)), ''), 1) AS area FROM users),
s1 AS (SELECT *, count(*) OVER (PARTITION BY gender, age, occupation, area) >= 5 AS out1 FROM p),
s2 AS (SELECT *, count(*) OVER (PARTITION BY gender, age, occupation) >= 5 AS out2 FROM s1 WHERE NOT out1),
s3 AS (SELECT *, count(*) OVER (PARTITION BY gender, age) >= 5 AS out3 FROM s2 WHERE NOT out2),
s4 AS (SELECT *, count(*) OVER (PARTITION BY gender) >= 5 AS out4 FROM s3 WHERE NOT out3),
s5 AS (SELECT *, count(*) OVER () >= 5 AS out5 FROM s4 WHERE NOT out4)
SELECT userId, gender, age, occupation, area, 1 AS stage FROM s1 WHERE out1
UNION ALL SELECT userId, gender, age, occupation, NULL, 2 FROM s2 WHERE out2
UNION ALL SELECT userId, gender, age, NULL, NULL, 3 FROM s3 WHERE out3
UNION ALL SELECT userId, gender, NULL, NULL, NULL, 4 FROM s4 WHERE out4
UNION ALL SELECT userId, NULL, NULL, NULL, NULL, 5 FROM s5 WHERE out5
"""
