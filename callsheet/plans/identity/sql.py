"""DuckDB SQL definitions of the identity results."""

from callsheet.plans.sql import CLEANED

# DuckDB lowercases every capital sigma to the medial form; Unicode uses the final form at a word's end.
NAME_VARIANT_GROUPS = rf"""
WITH {CLEANED}, names AS (
    SELECT name, count(*) AS row_count FROM cleaned GROUP BY name
), folded AS (
    SELECT *, regexp_replace(strip_accents(name), '(\pL)Σ(\PL|$)', '\1ς\2', 'g') AS plain,
           trim(regexp_replace(lower(plain), '[\t-\r\x{{85}}\pZ]+', ' ', 'g'), ' ') AS fold
    FROM names
)
SELECT name, first_value(name) OVER (PARTITION BY fold ORDER BY row_count DESC, name)
                 AS canonical_name,
       row_count, count(*) OVER (PARTITION BY fold) AS variant_count
FROM folded WHERE fold <> '' QUALIFY variant_count > 1
"""

# Two names are one edit apart if deleting the same position makes them equal (place 0 deletes nothing).
NEAR_DUPLICATE_NAMES = f"""
WITH {CLEANED}, places AS (
    SELECT *, unnest(range(length(name) + 1)) AS place
    FROM (SELECT known_for_department, name, count(*) AS row_count FROM cleaned GROUP BY ALL)
), shortened AS (
    SELECT *, if(place = 0, name, left(name, place - 1) || substr(name, place + 1)) AS rest
    FROM places
)
SELECT DISTINCT known_for_department, a.name AS name_a, b.name AS name_b,
       a.row_count AS rows_a, b.row_count AS rows_b
FROM shortened a JOIN shortened b USING (known_for_department, rest)
WHERE a.name < b.name AND (a.place = b.place OR a.place = 0 OR b.place = 0)
"""

ALIAS_CLUSTERS = f"""
WITH RECURSIVE {CLEANED}, pairs AS (
    SELECT if(trim(name, ' -') <> '', name, NULL) AS a,
           if(trim(original_name, ' -') <> '', original_name, NULL) AS b
    FROM cleaned
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reach AS (
    SELECT DISTINCT a AS alias_name, a AS reached FROM links WHERE a IS NOT NULL
    UNION
    SELECT alias_name, b FROM reach JOIN links ON reached = a WHERE b IS NOT NULL
)
SELECT alias_name, min(reached) AS cluster_name, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

LINK_PEOPLE_TO_IDS = f"""
WITH {CLEANED}, entries AS (
    SELECT name, known_for_department, count(*) AS row_count FROM cleaned GROUP BY ALL
)
SELECT name, known_for_department, row_count, count(DISTINCT d.person_id) AS candidate_count,
       CASE candidate_count WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END
           AS status,
       if(candidate_count = 1, min(d.person_id), NULL) AS person_id
FROM entries LEFT JOIN people_daily d USING (name, known_for_department)
GROUP BY name, known_for_department, row_count
"""
