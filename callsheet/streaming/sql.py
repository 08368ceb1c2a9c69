"""DuckDB reference queries that define each stream's final result over the full input tables."""

from callsheet.plans.exports.sql import CSV_TABLES_CTE
from callsheet.plans.sql import (
    CLEANED,
    GENDER_LABEL,
    IS_COMPLETE,
    LABELS,
    LAST_UPDATES,
    LEADER_ORDER,
    MEASURES,
    PERSON,
    TIER,
    UPDATES,
)

INGESTED_CSV = f"""
WITH {CSV_TABLES_CTE}
SELECT export_date, file_id, {PERSON}, {LABELS} FROM raw WHERE len(missing) = 0 AND {IS_COMPLETE}
"""

LIVE_DEPARTMENT_STATS = f"""
WITH {CLEANED} SELECT known_for_department, {MEASURES} FROM cleaned GROUP BY ALL
"""

ROUTED_MESSAGES = f"""
WITH {UPDATES}
SELECT update_id, person_id, changed_at,
       CASE WHEN change_type = 'delete' THEN 'deleted' WHEN {IS_COMPLETE} THEN 'cleaned'
            ELSE 'rejected' END AS route,
       if(route = 'cleaned', {GENDER_LABEL}, NULL) AS gender_label,
       if(route = 'cleaned', {TIER}, NULL) AS popularity_tier
FROM updates
"""

HOURLY_ACTIVITY = f"""
WITH {UPDATES}, timed AS (
    SELECT *, epoch_us(received_at) - epoch_us(changed_at) > 3600e6 AS is_late
    FROM updates WHERE change_type <> 'delete' AND {IS_COMPLETE}
)
SELECT date_trunc('hour', changed_at) AS hour_start, known_for_department,
       count(*) FILTER (NOT is_late) AS on_time_count, count(*) FILTER (is_late) AS late_count,
       avg(popularity) FILTER (NOT is_late) AS avg_popularity
FROM timed GROUP BY ALL
"""

CURRENT_PEOPLE = f"""
WITH {LAST_UPDATES}
SELECT person_id, update_id, changed_at, {PERSON} FROM last_updates WHERE change_type <> 'delete'
"""

LIVE_LEADERS = f"""
WITH {LAST_UPDATES}
SELECT known_for_department, (row_number() OVER board)::INTEGER AS "row_number",
       person_id, name, popularity
FROM last_updates WHERE change_type <> 'delete' AND {IS_COMPLETE}
WINDOW board AS (PARTITION BY known_for_department ORDER BY {LEADER_ORDER}, person_id)
QUALIFY "row_number" <= 3
"""

TIER_CHANGES = f"""
WITH {UPDATES}
SELECT update_id, person_id, changed_at, lag({TIER}) OVER person AS from_tier, {TIER} AS to_tier,
       popularity
FROM updates WHERE change_type <> 'delete' AND popularity IS NOT NULL
WINDOW person AS (PARTITION BY person_id ORDER BY changed_at, update_id)
QUALIFY from_tier <> to_tier
"""
