"""Reference SQL (DuckDB) for the line-table jobs in ``reelstats.plans.ingest``.

``_CHECKED_RATING_LINES`` restates the strict rating-line rules: one trailing
carriage return removed, four ``::`` fields, positive 64-bit ids in plain
digits, a whole star 1-5 and epoch seconds below 10^10.
"""

_CHECKED_RATING_LINES = """
WITH l AS (
  SELECT line_id, file, received_at, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS c
  FROM rating_lines),
f AS (SELECT *, string_split(c, '::') AS p FROM l),
checked AS (
  SELECT line_id, file, received_at, line, p,
    CASE
      WHEN c = '' THEN 'empty'
      WHEN len(p) <> 4 THEN 'field_count'
      WHEN NOT (regexp_full_match(p[1], '[0-9]+') AND length(ltrim(p[1], '0')) BETWEEN 1 AND 19
                AND (length(ltrim(p[1], '0')) < 19 OR ltrim(p[1], '0') <= '9223372036854775807'))
        THEN 'bad_user'
      WHEN NOT (regexp_full_match(p[2], '[0-9]+') AND length(ltrim(p[2], '0')) BETWEEN 1 AND 19
                AND (length(ltrim(p[2], '0')) < 19 OR ltrim(p[2], '0') <= '9223372036854775807'))
        THEN 'bad_movie'
      WHEN p[3] NOT IN ('1', '2', '3', '4', '5') THEN 'bad_rating'
      WHEN NOT (regexp_full_match(p[4], '[0-9]+') AND length(ltrim(p[4], '0')) <= 10)
        THEN 'bad_timestamp'
    END AS reason
  FROM f)
"""

RATING_LINES_QUARANTINE_SQL = _CHECKED_RATING_LINES + """
SELECT line_id, file, line, reason FROM checked WHERE reason IS NOT NULL
"""

DEDUPE_RATING_LINES_SQL = """
SELECT min(line_id) AS line_id, file, line FROM rating_lines GROUP BY file, line
"""

FILE_INGEST_LOG_SQL = _CHECKED_RATING_LINES + """
SELECT file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(reason) AS n_rejected, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM checked GROUP BY file
"""

LATE_RATING_LINES_SQL = _CHECKED_RATING_LINES + """
, v AS (
  SELECT line_id, file, CAST(p[4] AS BIGINT) AS ts,
         CAST(regexp_extract(file, 'ratings_([0-9]{4})-([0-9]{2})_', 1) AS INTEGER) * 12
           + CAST(regexp_extract(file, 'ratings_([0-9]{4})-([0-9]{2})_', 2) AS INTEGER) AS fm
  FROM checked WHERE reason IS NULL),
m AS (
  SELECT line_id, file, ts,
         CAST(fm - (year(make_timestamp(ts * 1000000)) * 12
                    + month(make_timestamp(ts * 1000000))) AS INTEGER) AS months_late
  FROM v)
SELECT line_id, file, ts AS timestamp, months_late FROM m WHERE months_late >= 1
"""
