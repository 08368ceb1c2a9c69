"""DuckDB SQL definitions of the queries on the daily snapshot archive."""

from callsheet.plans.sql import (
    CLEANED_DAILY,
    IS_COMPLETE,
    LEADER_ORDER,
    MEASURES,
    PERSON,
    TIER,
)

_CALENDAR_CTE = """
calendar AS (
    SELECT snapshot_date, lag(snapshot_date) OVER days AS previous_date,
           row_number() OVER days AS snapshot_no
    FROM (SELECT DISTINCT snapshot_date FROM people_daily) WINDOW days AS (ORDER BY snapshot_date)
)"""

_ENTRIES_CTE = f"""
entries AS (
    SELECT *, {TIER} AS tier FROM people_daily
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY person_id, snapshot_date)
)"""

_TRANSITIONS_CTE = f"""
{_CALENDAR_CTE}, {_ENTRIES_CTE}, earlier AS (
    SELECT e.* REPLACE (c.snapshot_date AS snapshot_date)
    FROM entries e JOIN calendar c ON e.snapshot_date = c.previous_date
), later AS (
    SELECT * FROM entries JOIN calendar USING (snapshot_date) WHERE previous_date IS NOT NULL
)"""

SNAPSHOT_DIFF = f"""
WITH {_TRANSITIONS_CTE}
SELECT snapshot_date, person_id,
       CASE WHEN a.entry_id IS NULL THEN 'added' WHEN b.entry_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           if(a.name IS DISTINCT FROM b.name, 'name', NULL),
           if(a.gender IS DISTINCT FROM b.gender, 'gender', NULL),
           if(a.known_for_department IS DISTINCT FROM b.known_for_department,
              'known_for_department', NULL),
           if(a.original_name IS DISTINCT FROM b.original_name, 'original_name', NULL),
           if(a.popularity IS DISTINCT FROM b.popularity, 'popularity', NULL))
       END AS changed_columns
FROM earlier a FULL JOIN later b USING (snapshot_date, person_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

TIER_TRANSITIONS = f"""
WITH {_TRANSITIONS_CTE}
SELECT snapshot_date, coalesce(a.tier, 'Absent') AS from_tier,
       coalesce(b.tier, 'Absent') AS to_tier, count(*) AS person_count
FROM earlier a FULL JOIN later b USING (snapshot_date, person_id) GROUP BY ALL
"""

TOP_MOVERS = f"""
WITH {_TRANSITIONS_CTE}, moves AS (
    SELECT snapshot_date, person_id, b.name, b.popularity,
           round(b.popularity - a.popularity, 6) AS popularity_change,
           if(popularity_change > 0, 'up', 'down') AS direction
    FROM earlier a JOIN later b USING (snapshot_date, person_id) WHERE popularity_change <> 0
)
SELECT snapshot_date, direction, (row_number() OVER board)::INTEGER AS position,
       person_id, name, popularity, popularity_change
FROM moves
WINDOW board AS (PARTITION BY snapshot_date, direction ORDER BY -abs(popularity_change), person_id)
QUALIFY position <= 10
"""

TOP_THREE_STREAKS = f"""
WITH {_CALENDAR_CTE}, {_ENTRIES_CTE}, leaders AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, known_for_department
                                 ORDER BY {LEADER_ORDER}, person_id) AS place
    FROM entries JOIN calendar USING (snapshot_date) WHERE {IS_COMPLETE} QUALIFY place <= 3
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY known_for_department, person_id
                                               ORDER BY snapshot_no) AS run
    FROM leaders
)
SELECT known_for_department, person_id, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, count(*) AS snapshot_count, min(place)::INTEGER AS best_rank
FROM runs GROUP BY known_for_department, person_id, run
"""

ROLLING_POPULARITY = f"""
WITH {_ENTRIES_CTE}
SELECT e.person_id, e.snapshot_date, e.popularity, count(w.popularity) AS scored_days,
       avg(w.popularity) AS avg_popularity_7d, max(w.popularity) AS max_popularity_7d
FROM entries e JOIN entries w
  ON e.person_id = w.person_id AND e.snapshot_date - w.snapshot_date BETWEEN 0 AND 6
GROUP BY ALL
"""

DAILY_VOLUME_CHECK = f"""
WITH {CLEANED_DAILY}, {_CALENDAR_CTE}, grid AS (
    SELECT department,
           unnest((SELECT generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)
                   FROM calendar))::DATE AS check_date
    FROM departments
), counts AS (
    SELECT check_date, department, count(entry_id) AS row_count
    FROM grid LEFT JOIN cleaned ON snapshot_date = check_date AND known_for_department = department
    GROUP BY ALL
), archived AS (
    SELECT * FROM counts WHERE check_date IN (SELECT snapshot_date FROM calendar)
)
SELECT c.*, p.row_count AS previous_count,
       CASE WHEN c.check_date NOT IN (SELECT snapshot_date FROM calendar) THEN 'missing_day'
            WHEN c.row_count < p.row_count / 2 THEN 'dropped' ELSE 'ok' END AS status
FROM counts c
ASOF LEFT JOIN archived p ON c.department = p.department AND c.check_date > p.check_date
"""

POPULARITY_DRIFT = f"""
WITH {CLEANED_DAILY}, {_CALENDAR_CTE}, fractions AS (
    SELECT c.snapshot_date, previous_date,
           count(*) FILTER (s.snapshot_date > previous_date) OVER step AS n,
           count(*) FILTER (s.snapshot_date = previous_date) OVER step AS m,
           count(*) FILTER (s.snapshot_date > previous_date) OVER rising / nullif(n, 0)
           - count(*) FILTER (s.snapshot_date = previous_date) OVER rising / nullif(m, 0) AS gap
    FROM calendar c LEFT JOIN (FROM cleaned WHERE popularity IS NOT NULL) s
      ON s.snapshot_date BETWEEN previous_date AND c.snapshot_date
    WHERE previous_date IS NOT NULL
    WINDOW step AS (PARTITION BY c.snapshot_date),
           rising AS (PARTITION BY c.snapshot_date ORDER BY popularity)
)
SELECT snapshot_date, previous_date, n AS scored_count, m AS previous_scored_count,
       max(abs(gap)) AS ks_distance
FROM fractions GROUP BY ALL
"""

DAILY_REPORTS_BACKFILL = f"""
WITH {CLEANED_DAILY}
SELECT snapshot_date, known_for_department, {MEASURES},
       row_number() OVER (PARTITION BY snapshot_date
                          ORDER BY count(*) DESC, known_for_department)::INTEGER AS position
FROM cleaned GROUP BY snapshot_date, known_for_department
"""

WEEKLY_SUMMARY_ROLLUP = f"""
WITH {CLEANED_DAILY}
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, known_for_department,
       count(DISTINCT snapshot_date) AS day_count, count(*) AS person_count,
       coalesce(avg(popularity), 0) AS avg_popularity, count(popularity) AS popularity_count
FROM cleaned GROUP BY ALL
"""

DAILY_FULL_REFRESH = f"""
WITH {CLEANED_DAILY}, {_CALENDAR_CTE}, days AS (
    SELECT snapshot_date, count(entry_id) AS row_count, avg(popularity) AS mean,
           list_distinct(list(known_for_department)) AS held
    FROM calendar LEFT JOIN cleaned USING (snapshot_date) GROUP BY ALL
)
SELECT snapshot_date, row_count, len(held) AS department_count, coalesce(mean, 0) AS avg_popularity,
       len(held_before) - len(list_intersect(held_before, held)) AS departments_removed
FROM (SELECT *, lag(held, 1, []) OVER (ORDER BY snapshot_date) AS held_before FROM days)
"""

SNAPSHOT_MERGE = f"""
SELECT person_id, {PERSON}, min(snapshot_date) OVER person AS first_seen,
       snapshot_date AS last_seen, count(DISTINCT snapshot_date) OVER person AS days_listed,
       snapshot_date = max(snapshot_date) OVER () AS is_listed
FROM people_daily WINDOW person AS (PARTITION BY person_id)
QUALIFY row_number() OVER (person ORDER BY snapshot_date DESC, entry_id DESC) = 1
"""

FILLED_ARCHIVE = f"""
WITH known AS (
    SELECT *, nullif(known_for_department, '') AS department,
           last_value(name IGNORE NULLS) OVER past AS last_name,
           last_value(gender IGNORE NULLS) OVER past AS last_gender,
           last_value(department IGNORE NULLS) OVER past AS last_department,
           last_value(original_name IGNORE NULLS) OVER past AS last_original,
           last_value(popularity IGNORE NULLS) OVER past AS last_score
    FROM people_daily WINDOW past AS (PARTITION BY person_id ORDER BY snapshot_date, entry_id)
)
SELECT entry_id, snapshot_date, person_id, last_name AS name, last_gender AS gender,
       coalesce(last_department, known_for_department) AS known_for_department,
       last_original AS original_name, last_score AS popularity,
       concat_ws(',', if(name IS DISTINCT FROM last_name, 'name', NULL),
                 if(gender IS DISTINCT FROM last_gender, 'gender', NULL),
                 if(department IS DISTINCT FROM last_department, 'known_for_department', NULL),
                 if(original_name IS DISTINCT FROM last_original, 'original_name', NULL),
                 if(popularity IS DISTINCT FROM last_score, 'popularity', NULL)) AS filled_columns,
       ({IS_COMPLETE}) IS NOT TRUE AND last_name IS NOT NULL AND last_department IS NOT NULL AS rescued
FROM known
"""
