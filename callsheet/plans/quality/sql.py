"""DuckDB SQL reference queries for the data quality plans."""

import pyspark

from callsheet.plans.sql import CLEANED, GENDER_LABEL, IS_COMPLETE, PERSON, TIER

EMPTY_TO_NULL = """
SELECT * REPLACE (nullif(known_for_department, '') AS known_for_department) FROM people
"""

DROP_MISSING = f"SELECT * FROM people WHERE {IS_COMPLETE}"

DECODE_CODES = f"SELECT *, {GENDER_LABEL} AS gender_label FROM people"

THRESHOLD_TIERS = f"SELECT *, {TIER} AS popularity_tier FROM people"

REJECTED_ROWS_QUARANTINE = """
SELECT *, CASE WHEN name IS NULL THEN 'missing_name'
               WHEN known_for_department IS NULL THEN 'missing_department'
               WHEN known_for_department = '' THEN 'empty_department' END AS reason
FROM people WHERE reason IS NOT NULL
"""

_FOLD = """
    translate(regexp_replace(trim({}, ' '), ' +', ' ', 'g'),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

DEPARTMENT_SPELLING_REPAIR = f"""
WITH {CLEANED}, seen AS (
    SELECT known_for_department, count(*) AS row_count FROM cleaned GROUP BY ALL
), matched AS (
    SELECT *, known_for_department IN (SELECT department FROM departments) AS is_exact,
           (SELECT min(department) FROM departments
            WHERE {_FOLD.format("department")} = {_FOLD.format("known_for_department")}) AS alike
    FROM seen
)
SELECT known_for_department, if(is_exact, known_for_department, alike) AS department,
       CASE WHEN is_exact THEN 'exact' WHEN alike IS NULL THEN 'unknown' ELSE 'repaired' END
           AS status,
       row_count
FROM matched
"""

TABLE_PROFILE = f"""
SELECT count(*) AS row_count, '{PERSON}' AS column_names, '{pyspark.__version__}' AS spark_version
FROM people
"""

_COLUMN_PROFILE = """
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count,
       count(DISTINCT {column}) AS distinct_count,
       min({size})::DOUBLE AS min_value, max({size})::DOUBLE AS max_value
FROM people
"""

COLUMN_PROFILE = f"""
{_COLUMN_PROFILE.format(column="name", size="length(name)")} UNION ALL
{_COLUMN_PROFILE.format(column="gender", size="gender")} UNION ALL
{_COLUMN_PROFILE.format(column="known_for_department", size="length(known_for_department)")}
UNION ALL
{_COLUMN_PROFILE.format(column="original_name", size="length(original_name)")} UNION ALL
{_COLUMN_PROFILE.format(column="popularity", size="popularity")}
"""

DUPLICATE_ROWS_REPORT = f"""
WITH {CLEANED} SELECT {PERSON}, count(*) AS copies FROM cleaned GROUP BY ALL HAVING copies > 1
"""
