"""DuckDB SQL reference queries for the daily report plans."""

from callsheet.plans.exports.sql import CSV_TABLES_CTE, EXPORT_PREFLIGHT
from callsheet.plans.sql import CLEANED, IS_COMPLETE, LEADER_ORDER, MEASURES, VERDICT

_REPORTS = f"""
{CLEANED}, by_department AS (
    SELECT known_for_department, {MEASURES},
           row_number() OVER (ORDER BY count(*) DESC, known_for_department)::INTEGER AS position
    FROM cleaned GROUP BY known_for_department
), by_gender AS (
    SELECT gender_label, count(*) AS person_count,
           row_number() OVER (ORDER BY count(*) DESC, gender_label)::INTEGER AS position
    FROM cleaned GROUP BY gender_label
), leaders AS (
    SELECT *, (row_number() OVER board)::INTEGER AS "row_number" FROM cleaned
    WINDOW board AS (PARTITION BY known_for_department ORDER BY {LEADER_ORDER}, gender NULLS FIRST)
    QUALIFY "row_number" <= 3
)"""

CLEANED_TABLE = f"WITH {CLEANED} SELECT * FROM cleaned"

PARTITIONED_SCAN = f"{CLEANED_TABLE} WHERE known_for_department = 'Acting'"

PARQUET_OVERWRITE = f"""
SELECT count(*) AS rows_replaced, count(*) FILTER ({IS_COMPLETE}) AS rows_written,
       rows_written AS rows_stored
FROM people
"""

DEPARTMENT_STATS = (
    f"WITH {_REPORTS} SELECT *, position <= 5 AS in_top5 FROM by_department"
)

LARGEST_DEPARTMENTS = f"""
WITH {_REPORTS}
SELECT known_for_department, person_count, position FROM by_department WHERE position <= 5
"""

GENDER_DISTRIBUTION = f"WITH {_REPORTS} SELECT * FROM by_gender"

TOP_THREE_BY_DEPARTMENT = f"WITH {_REPORTS} SELECT * FROM leaders"

DEPARTMENT_GENDER_TIER_CUBE = f"""
WITH {CLEANED}
SELECT known_for_department, gender_label, popularity_tier, {MEASURES} FROM cleaned
GROUP BY CUBE (known_for_department, gender_label, popularity_tier) HAVING count(*) > 0
"""

GENDER_GAP_BY_DEPARTMENT = f"""
WITH {CLEANED}
SELECT known_for_department,
       count(*) FILTER (gender = 1) AS female_count,
       count(*) FILTER (gender = 2) AS male_count,
       count(*) FILTER (gender = 3) AS other_count,
       count(*) - female_count - male_count - other_count AS unknown_count,
       female_count / count(*) AS female_share,
       avg(popularity) FILTER (gender = 1) AS female_avg_popularity,
       avg(popularity) FILTER (gender = 2) AS male_avg_popularity
FROM cleaned GROUP BY known_for_department
"""

SQL_REPORT_SET = f"""
WITH {_REPORTS}
SELECT report, position, group_name, person_count, avg_popularity, popularity_count,
       "row_number", name, original_name, popularity
FROM (
    SELECT 'dept_stats' AS report, known_for_department AS group_name, * FROM by_department
    UNION ALL BY NAME
    SELECT 'gender_distribution' AS report, gender_label AS group_name, * FROM by_gender
    UNION ALL BY NAME
    SELECT 'top3_by_dept' AS report, known_for_department AS group_name, *,
           row_number() OVER (ORDER BY known_for_department, "row_number")::INTEGER AS position
    FROM leaders
)
"""

WEIGHTED_SUMMARY = f"""
WITH {CLEANED}
SELECT count(*) AS row_count, count(popularity) AS popularity_count,
       coalesce(avg(popularity), 0) AS avg_popularity, count(*) AS cleaned_count,
       true AS totals_match
FROM cleaned
"""

REPORT_TOTAL_CHECK = f"""
WITH {CLEANED}
SELECT unnest(['dept_stats', 'gender_distribution']) AS report, count(*) AS report_total,
       count(*) AS cleaned_count, true AS passed
FROM cleaned
"""

# Only valid for scores in [0.0001, 10^16): DuckDB uses scientific notation outside that range.
TEXT_REPORT = f"""
WITH {_REPORTS}, report AS (
    SELECT flatten([
        ['People report', 'Created at: 2024-01-01T00:00:00', 'Total rows: ' || count(*),
         'Cleaned rows: ' || count(*),
         printf('Average popularity: %.4f', coalesce(avg(popularity), 0))],
        ['', 'Top 5 departments by people:'],
        (SELECT list(printf('%s: %d, average %.4f', known_for_department, person_count,
                            coalesce(avg_popularity, 0)) ORDER BY position)
         FROM by_department WHERE position <= 5),
        ['', 'Distribution by gender:'],
        (SELECT list(gender_label || ': ' || person_count ORDER BY position) FROM by_gender),
        ['', 'Top 3 in each department:'],
        (SELECT list(concat_ws(' | ', known_for_department, "row_number", name,
                               coalesce(popularity::VARCHAR, 'None'))
                     ORDER BY known_for_department, "row_number") FROM leaders)
    ]) AS lines
    FROM cleaned
)
SELECT generate_subscripts(lines, 1)::INTEGER AS position, unnest(lines) AS line FROM report
"""

TEXT_REPORT_SINK = (
    f"SELECT unnest(string_split(line, chr(10))) AS line FROM ({TEXT_REPORT})"
)

QUALITY_VERDICT = f"""
SELECT *, {VERDICT}
FROM (SELECT snapshot_date, count(*) FILTER ({IS_COMPLETE}) AS row_count
      FROM people_daily GROUP BY snapshot_date)
"""

STATUS_MESSAGE = f"WITH {CLEANED} SELECT *, {VERDICT} FROM (SELECT count(*) AS row_count FROM cleaned)"

DAILY_REPORT_JOB = f"""
WITH {CSV_TABLES_CTE}
SELECT export_date,
       CASE WHEN lacking IS NULL THEN 'missing_file'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            WHEN raw_rows <= 9000 THEN 'too_few_rows'
            ELSE 'ok' END AS status,
       coalesce(raw_rows, 0) AS raw_rows,
       if(status = 'ok', coalesce(cleaned_rows, 0), NULL) AS cleaned_rows,
       if(status = 'ok', coalesce(department_count, 0), NULL) AS department_count,
       if(status = 'ok', coalesce(avg_popularity, 0), NULL) AS avg_popularity,
       if(status = 'ok', if(cleaned_rows > 100, 'notify_success', 'notify_warning'), NULL)
           AS verdict
FROM export_schedule LEFT JOIN exports USING (export_date)
"""

RUN_HISTORY_WITHOUT_TIMES = f"""
SELECT export_date, status, if(passed, raw_rows, NULL) AS raw_rows,
       if(passed, column_names, NULL) AS column_names, if(passed, engine_version, NULL) AS engine_version,
       max(export_date) FILTER (passed) OVER so_far AS published_date,
       last_value(cleaned_rows IGNORE NULLS) OVER so_far AS published_rows
FROM ({DAILY_REPORT_JOB}) JOIN ({EXPORT_PREFLIGHT}) USING (export_date)
WINDOW so_far AS (ORDER BY export_date)
"""

REPORT_JOB_RESTART = f"""
WITH {_REPORTS}
SELECT unnest(['cleaned', 'partitioned']) AS output_name, count(*) AS row_count,
       count(*) AS people_counted
FROM cleaned
UNION ALL SELECT 'dept_stats', count(*), coalesce(sum(person_count), 0)::BIGINT FROM by_department
UNION ALL
SELECT 'gender_distribution', count(*), coalesce(sum(person_count), 0)::BIGINT FROM by_gender
UNION ALL SELECT 'top3_by_dept', count(*), NULL FROM leaders
UNION ALL
SELECT 'final_report',
       11 + least(count(*), 5) + (SELECT count(*) FROM by_gender) + (SELECT count(*) FROM leaders),
       NULL
FROM by_department
"""
