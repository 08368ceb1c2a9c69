"""DuckDB SQL reference queries for the change feed jobs."""

from callsheet.plans.sql import (
    IS_COMPLETE,
    LABELS,
    LAST_UPDATES,
    MEASURES,
    PERSON,
    UPDATES,
)

PEOPLE_UPSERT = f"""
WITH {LAST_UPDATES}, base AS (
    SELECT * FROM people_daily
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY snapshot_date DESC, entry_id DESC) = 1
), applied AS (
    SELECT u.* FROM last_updates u LEFT JOIN base USING (person_id)
    WHERE snapshot_date IS NULL OR changed_at >= snapshot_date::TIMESTAMP
), merged AS (
    SELECT person_id, {PERSON}, 'update' AS origin FROM applied WHERE change_type <> 'delete'
    UNION ALL
    SELECT person_id, {PERSON}, 'snapshot' FROM base ANTI JOIN applied USING (person_id)
)
SELECT person_id, {PERSON}, {LABELS}, origin FROM merged WHERE {IS_COMPLETE}
"""

INCREMENTAL_DEPARTMENT_STATS = f"""
WITH batches AS (
    SELECT DISTINCT received_at::DATE AS batch_date FROM person_updates
), states AS (
    SELECT * FROM batches JOIN person_updates ON received_at::DATE <= batch_date
    QUALIFY row_number() OVER (PARTITION BY batch_date, person_id
                               ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT batch_date, known_for_department, {MEASURES}
FROM states WHERE change_type <> 'delete' AND {IS_COMPLETE} GROUP BY ALL
"""

PURGE_DELETED_PEOPLE = f"""
WITH {LAST_UPDATES}, erased AS (
    SELECT person_id AS erased_id FROM last_updates WHERE change_type = 'delete'
)
SELECT snapshot_date, count(*) AS rows_before, count(erased_id) AS rows_removed,
       count(DISTINCT erased_id) AS persons_removed, rows_before - rows_removed AS rows_after
FROM people_daily LEFT JOIN erased ON person_id = erased_id GROUP BY snapshot_date
"""

PERSON_HISTORY = f"""
WITH {UPDATES}, instants AS (
    SELECT *, change_type = 'delete' AS deletes,
           to_json((name, gender, known_for_department, original_name))::VARCHAR AS version
    FROM updates QUALIFY update_id = max(update_id) OVER (PARTITION BY person_id, changed_at)
), turns AS (
    SELECT * FROM instants WINDOW person AS (PARTITION BY person_id ORDER BY changed_at)
    QUALIFY deletes OR lag(deletes, 1, true) OVER person OR version <> lag(version) OVER person
)
SELECT person_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY person_id ORDER BY changed_at) AS valid_to,
       valid_to IS NULL AS is_current, name, gender, known_for_department, original_name
FROM turns QUALIFY NOT deletes
"""

SNAPSHOT_FEED_RECONCILIATION = f"""
WITH {UPDATES}, instants AS (
    SELECT * FROM updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY person_id, changed_at)
)
SELECT entry_id, snapshot_date, d.person_id, update_id,
       CASE WHEN update_id IS NULL THEN 'no_update'
            WHEN change_type = 'delete' THEN 'deleted'
            WHEN d.name IS DISTINCT FROM u.name OR d.gender IS DISTINCT FROM u.gender
                 OR d.known_for_department IS DISTINCT FROM u.known_for_department
                 OR d.original_name IS DISTINCT FROM u.original_name
                 OR d.popularity IS DISTINCT FROM u.popularity THEN 'differs'
            ELSE 'match' END AS status
FROM people_daily d
ASOF LEFT JOIN instants u ON d.person_id = u.person_id AND snapshot_date::TIMESTAMP > changed_at
"""

BUSIEST_PEOPLE = """
SELECT person_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM person_updates GROUP BY person_id QUALIFY estimated_rows * 200 >= total_rows
"""
