"""Reference SQL for the reports, in DuckDB's dialect.

Each constant states in plain SQL what the report of the same name in
``reelstats.plans.reports`` returns, over views named after the tables
(``movies``, ``users``, ``ratings``).  The test suite runs both and compares
the results as multisets.
"""

RATING_STATS_SQL = """
SELECT movieId, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
FROM ratings GROUP BY movieId
"""

MOVIE_RATINGS_SQL = """
WITH s AS (
  SELECT movieId, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
  FROM ratings GROUP BY movieId)
SELECT m.movieId, m.title, m.genres, s.max_rating, s.min_rating, s.avg_rating
FROM movies m JOIN s ON m.movieId = s.movieId
"""

RATING_STATS_AS_OF_SQL = """
WITH s AS (
  SELECT movieId, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating
  FROM ratings WHERE timestamp < 1041379200 GROUP BY movieId)
SELECT m.movieId, m.title, m.genres, s.max_rating, s.min_rating, s.avg_rating
FROM movies m JOIN s ON m.movieId = s.movieId
"""

MOVIE_AVG_LOOKUP_SQL = """
WITH s AS (SELECT movieId, avg(rating) AS avg_rating FROM ratings GROUP BY movieId)
SELECT s.avg_rating FROM movies m JOIN s ON m.movieId = s.movieId WHERE m.movieId = 1
"""

USER_RATING_STATS_SQL = """
SELECT userId, max(rating) AS max_rating, min(rating) AS min_rating, avg(rating) AS avg_rating,
       count(*) AS n_ratings
FROM ratings GROUP BY userId
"""

USER_RATING_RANK_SQL = """
SELECT userId, movieId, rating, timestamp,
       CAST(rank() OVER (PARTITION BY userId ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rank
FROM ratings
"""

TOP_MOVIES_SQL = """
SELECT * FROM (
  SELECT userId, movieId, rating, timestamp,
         CAST(rank() OVER (PARTITION BY userId ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rank
  FROM ratings) WHERE rank <= 3
"""

TOP_MOVIES_K_SQL = """
SELECT * FROM (
  SELECT userId, movieId, rating, timestamp,
         CAST(rank() OVER (PARTITION BY userId ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rank
  FROM ratings) WHERE rank <= 10
"""

USER_TOP_COUNT_SQL = """
SELECT count(*) AS n_rows FROM (
  SELECT userId, rank() OVER (PARTITION BY userId ORDER BY rating DESC NULLS LAST) AS rank
  FROM ratings) WHERE rank <= 3 AND userId = 1
"""

MOVIE_TOP_RATERS_SQL = """
SELECT * FROM (
  SELECT userId, movieId, rating, timestamp,
         CAST(rank() OVER (PARTITION BY movieId ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rank
  FROM ratings) WHERE rank <= 3
"""

TOP_MOVIES_TITLED_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT userId, movieId, rating, timestamp,
           CAST(rank() OVER (PARTITION BY userId ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rank
    FROM ratings) WHERE rank <= 3)
SELECT t.userId, t.movieId, t.rating, t.timestamp, t.rank, m.title, m.genres
FROM t LEFT JOIN movies m ON t.movieId = m.movieId
"""

PREVIEW_ROWS_SQL = """
SELECT movieId, title, genres FROM movies ORDER BY movieId LIMIT 5
"""

SCAN_PARQUET_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings
"""

MOST_ACTIVE_USERS_SQL = """
WITH c AS (SELECT userId, count(*) AS n_ratings FROM ratings WHERE userId IS NOT NULL GROUP BY userId)
SELECT * FROM (
  SELECT userId, n_ratings, CAST(rank() OVER (ORDER BY n_ratings DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 100
"""

MOVIE_LEADERBOARD_SQL = """
WITH c AS (
  SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY movieId HAVING count(*) >= 100)
SELECT * FROM (
  SELECT movieId, n_ratings, avg_rating,
         CAST(rank() OVER (ORDER BY avg_rating DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 50
"""

GENRE_RATING_STATS_SQL = """
WITH g AS (
  SELECT DISTINCT movieId, lower(trim(item)) AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS item FROM movies
        WHERE movieId IS NOT NULL AND genres IS NOT NULL)),
g2 AS (SELECT * FROM g WHERE genre <> '' AND genre <> '(no genres listed)')
SELECT genre, count(*) AS n_ratings, max(rating) AS max_rating, min(rating) AS min_rating,
       avg(rating) AS avg_rating
FROM ratings r JOIN g2 ON r.movieId = g2.movieId GROUP BY genre
"""

RELEASE_YEAR_STATS_SQL = """
WITH y AS (
  SELECT DISTINCT movieId, CAST(regexp_extract(trim(title), '\\(([0-9]{4})\\)$', 1) AS INTEGER) AS year
  FROM movies WHERE movieId IS NOT NULL AND regexp_matches(trim(title), '\\([0-9]{4}\\)$'))
SELECT year, count(DISTINCT r.movieId) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings r JOIN y ON r.movieId = y.movieId GROUP BY year
"""

RATING_STATS_BY_DEMOGRAPHIC_SQL = """
SELECT upper(trim(u.gender)) AS gender, u.age, count(*) AS n_ratings,
       count(DISTINCT r.userId) AS n_users, avg(r.rating) AS avg_rating
FROM ratings r JOIN users u ON r.userId = u.userId
GROUP BY upper(trim(u.gender)), u.age
"""

MONTHLY_ACTIVITY_SQL = """
SELECT strftime(make_timestamp(timestamp * 1000000), '%Y-%m') AS month, count(*) AS n_ratings,
       count(DISTINCT userId) AS n_users, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
"""

MOVIE_STAR_HISTOGRAM_SQL = """
SELECT movieId,
       count(*) FILTER (WHERE rating = 1) AS n_1, count(*) FILTER (WHERE rating = 2) AS n_2,
       count(*) FILTER (WHERE rating = 3) AS n_3, count(*) FILTER (WHERE rating = 4) AS n_4,
       count(*) FILTER (WHERE rating = 5) AS n_5,
       count(*) FILTER (WHERE rating IS NOT NULL AND (isnan(rating) OR rating NOT IN (1, 2, 3, 4, 5)))
         AS n_other,
       count(*) FILTER (WHERE rating IS NULL) AS n_null
FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
"""

ROLLING_MOVIE_AVERAGE_SQL = """
WITH d AS (
  SELECT movieId, CAST(floor(timestamp / 86400) AS BIGINT) AS dn, count(*) AS n,
         sum(CAST(rating AS DOUBLE)) AS s
  FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY 1, 2)
SELECT movieId, CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS day,
       sum(n) OVER w AS n_30d, sum(s) OVER w / sum(n) OVER w AS avg_30d
FROM d
WINDOW w AS (PARTITION BY movieId ORDER BY dn RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT userId, movieId, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY timestamp DESC, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL)
WHERE rn = 1
"""

REPEATED_RATING_PAIRS_SQL = """
SELECT userId, movieId, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL
GROUP BY userId, movieId HAVING count(*) >= 2
"""

UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT * FROM ratings r
WHERE r.movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
"""

UNRATED_MOVIES_SQL = """
SELECT * FROM movies m WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movieId = m.movieId)
"""

DUPLICATE_CATALOGUE_IDS_SQL = """
SELECT movieId, count(*) AS n_rows, count(DISTINCT title) AS n_titles
FROM movies GROUP BY movieId HAVING count(*) >= 2
"""

RATINGS_VALIDATION_REPORT_SQL = """
SELECT 'null_user' AS check_name, count(*) FILTER (WHERE userId IS NULL) AS n_rows FROM ratings
UNION ALL SELECT 'null_movie', count(*) FILTER (WHERE movieId IS NULL) FROM ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM ratings
UNION ALL SELECT 'off_scale', count(*) FILTER (
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating NOT IN (1, 2, 3, 4, 5)) FROM ratings
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings r
  WHERE r.movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
UNION ALL SELECT 'repeated_row',
  (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'repeated_pair',
  (SELECT count(*) FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL)
  - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM ratings
                           WHERE userId IS NOT NULL AND movieId IS NOT NULL))
"""

CATALOGUE_VALIDATION_REPORT_SQL = """
SELECT 'duplicate_id' AS check_name,
  (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT movieId FROM movies)) AS n_rows
UNION ALL SELECT 'repeated_row',
  (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies))
UNION ALL SELECT 'null_genres', count(*) FILTER (WHERE genres IS NULL) FROM movies
UNION ALL SELECT 'no_genres_listed', count(*) FILTER (WHERE genres = '(no genres listed)') FROM movies
UNION ALL SELECT 'unknown_genre', count(*) FILTER (
  WHERE genres IS NOT NULL AND genres <> '(no genres listed)'
    AND len(list_filter(string_split(genres, '|'), lambda x: x NOT IN (
      'Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
      'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller',
      'War', 'Western'))) > 0) FROM movies
UNION ALL SELECT 'no_year', count(*) FILTER (WHERE NOT regexp_matches(trim(title), '\\([0-9]{4}\\)$'))
  FROM movies
UNION ALL SELECT 'padded_title', count(*) FILTER (WHERE title <> trim(title)) FROM movies
"""

VERSION_DIFF_SQL = """
WITH old AS (
  SELECT movieId, max(rating) AS mx, min(rating) AS mn, avg(rating) AS av FROM ratings
  WHERE timestamp < 1041379200 AND movieId IN (SELECT movieId FROM movies) GROUP BY movieId),
new AS (
  SELECT movieId, max(rating) AS mx, min(rating) AS mn, avg(rating) AS av FROM ratings
  WHERE movieId IN (SELECT movieId FROM movies) GROUP BY movieId)
SELECT coalesce(o.movieId, n.movieId) AS movieId,
  CASE WHEN o.movieId IS NULL THEN 'added'
       WHEN n.movieId IS NULL THEN 'removed'
       WHEN o.mx IS NOT DISTINCT FROM n.mx AND o.mn IS NOT DISTINCT FROM n.mn
            AND (o.av IS NOT DISTINCT FROM n.av
                 OR abs(o.av - n.av) <= 1e-9 * greatest(abs(o.av), abs(n.av))) THEN 'same'
       ELSE 'changed' END AS status,
  o.av AS old_avg, n.av AS new_avg
FROM old o FULL OUTER JOIN new n ON o.movieId = n.movieId
"""

_MOVIE_GENRES = """
WITH g AS (
  SELECT DISTINCT movieId, lower(trim(item)) AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS item FROM movies
        WHERE movieId IS NOT NULL AND genres IS NOT NULL)),
mg AS (SELECT * FROM g WHERE genre <> '' AND genre <> '(no genres listed)')
"""

TOP_MOVIES_BY_GENRE_SQL = _MOVIE_GENRES + """
, pm AS (
  SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings
  WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY movieId HAVING count(*) >= 50)
SELECT * FROM (
  SELECT mg.genre, pm.movieId, pm.n_ratings, pm.avg_rating,
         CAST(rank() OVER (PARTITION BY mg.genre ORDER BY pm.avg_rating DESC) AS INTEGER) AS rank
  FROM pm JOIN mg ON pm.movieId = mg.movieId)
WHERE rank <= 10
"""

USER_GENRE_AFFINITY_SQL = _MOVIE_GENRES + """
, u AS (SELECT userId, avg(rating) AS user_avg FROM ratings WHERE userId IS NOT NULL GROUP BY userId)
SELECT r.userId, mg.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating,
       avg(r.rating) - any_value(u.user_avg) AS lift
FROM ratings r JOIN mg ON r.movieId = mg.movieId JOIN u ON r.userId = u.userId
GROUP BY r.userId, mg.genre
"""

USER_RATING_SESSIONS_SQL = """
WITH marked AS (
  SELECT userId, movieId, timestamp,
         coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 1800, true) AS starts
  FROM ratings WHERE userId IS NOT NULL),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY userId ORDER BY timestamp) AS sitting
  FROM marked)
SELECT userId, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS n_ratings,
       count(DISTINCT movieId) AS n_movies
FROM numbered GROUP BY userId, sitting
"""

RATER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT userId, date_trunc('month', make_timestamp(timestamp * 1000000)) AS month
  FROM ratings WHERE userId IS NOT NULL),
cohorts AS (SELECT userId, min(month) AS joined FROM active GROUP BY userId),
sizes AS (SELECT joined, count(*) AS cohort_size FROM cohorts GROUP BY joined)
SELECT strftime(joined, '%Y-%m') AS cohort, CAST(date_diff('month', joined, month) AS INT) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS n_active
FROM active JOIN cohorts USING (userId) JOIN sizes USING (joined) GROUP BY joined, month
"""

MOVIE_RATING_DRIFT_SQL = """
WITH means AS (
  SELECT movieId, date_trunc('quarter', make_timestamp(timestamp * 1000000)) AS q,
         count(*) AS n_ratings, avg(rating) AS avg_rating
  FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY ALL)
SELECT a.movieId, year(a.q) || '-Q' || quarter(a.q) AS quarter, a.n_ratings, a.avg_rating,
       a.avg_rating - b.avg_rating AS change
FROM means a LEFT JOIN means b ON a.movieId = b.movieId AND b.q = a.q - INTERVAL 3 MONTH
"""
