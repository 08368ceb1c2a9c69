"""Business rules as DuckDB SQL fragments, shared by the SQL definitions of all results."""

PERSON = "name, gender, known_for_department, original_name, popularity"

IS_COMPLETE = "name IS NOT NULL AND known_for_department <> ''"

GENDER_LABEL = """
    CASE gender WHEN 1 THEN 'Female' WHEN 2 THEN 'Male' WHEN 3 THEN 'Other' ELSE 'Unknown' END
"""

TIER = """
    CASE WHEN popularity >= 40 THEN 'A-list' WHEN popularity >= 20 THEN 'B-list'
         WHEN popularity >= 10 THEN 'C-list' ELSE 'Unknown' END
"""

LABELS = f"{GENDER_LABEL} AS gender_label, {TIER} AS popularity_tier"

MEASURES = """
    count(*) AS person_count, avg(popularity) AS avg_popularity,
    count(popularity) AS popularity_count
"""

LEADER_ORDER = "popularity DESC NULLS LAST, name, original_name NULLS FIRST"

VERDICT = """
    if(row_count > 100, 'notify_success', 'notify_warning') AS verdict,
    if(row_count > 100, 'Pipeline finished successfully: ' || row_count || ' rows processed',
       'WARNING: fewer rows than expected — ' || row_count) AS message
"""

CLEANED = f"cleaned AS (SELECT {PERSON}, {LABELS} FROM people WHERE {IS_COMPLETE})"

CLEANED_DAILY = f"cleaned AS (SELECT * FROM people_daily WHERE {IS_COMPLETE})"

UPDATES = "updates AS (SELECT DISTINCT * FROM person_updates)"

LAST_UPDATES = """
last_updates AS (
    SELECT * FROM person_updates
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, update_id DESC) = 1
)"""
