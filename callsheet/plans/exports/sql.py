"""DuckDB SQL reference queries for the CSV export jobs."""

import pyspark

from callsheet.plans.sql import IS_COMPLETE, LABELS, PERSON

_REQUIRED_COLUMNS = (
    "['gender', 'known_for_department', 'name', 'original_name', 'popularity']"
)

# Parses the archived lines into `headers`, `records` and typed `raw` rows, with per-export counts in `exports`.
CSV_TABLES_CTE = rf"""
numbered AS (
    SELECT *, row_number() OVER file = 1 AS is_header,
           coalesce(sum(strlen(line_text) - strlen(replace(line_text, '"', '')))
                    OVER (file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) & 1 = 0
               AS starts_record
    FROM export_lines WINDOW file AS (PARTITION BY export_date, file_id ORDER BY line_no)
), joined AS (
    SELECT export_date, file_id, min(line_no) AS line_no, bool_or(is_header) AS is_header,
           string_agg(if(is_header, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text),
                      chr(10) ORDER BY line_no) AS record_text
    FROM (SELECT *, count_if(starts_record)
                    OVER (PARTITION BY export_date, file_id ORDER BY line_no) AS record_no
          FROM numbered)
    GROUP BY export_date, file_id, record_no
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM joined
), headers AS (
    SELECT export_date, file_id, if(record_text = '', [], fields) AS names,
           list_filter({_REQUIRED_COLUMNS}, lambda n: NOT list_contains(names, n)) AS missing
    FROM split WHERE is_header
), records AS (
    SELECT *, fields[list_position(names, 'gender')] AS gender_text,
           fields[list_position(names, 'popularity')] AS popularity_text
    FROM split JOIN headers USING (export_date, file_id)
    WHERE NOT is_header AND record_text <> ''
), raw AS (
    SELECT *, fields[list_position(names, 'name')] AS name,
           if(gender_text ~ '^-?[0-9]+$', try_cast(gender_text AS INTEGER), NULL) AS gender,
           fields[list_position(names, 'known_for_department')] AS known_for_department,
           fields[list_position(names, 'original_name')] AS original_name,
           if(popularity_text ~ '^-?[0-9]+(\.[0-9]+)?$', try_cast(popularity_text AS DOUBLE), NULL)
               AS popularity
    FROM records
), exports AS (
    SELECT export_date, lacking, coalesce(raw_rows, 0) AS raw_rows,
           coalesce(loaded_rows, 0) AS loaded_rows, cleaned_rows, department_count, avg_popularity
    FROM (SELECT export_date, flatten(list(missing)) AS lacking FROM headers GROUP BY ALL)
    LEFT JOIN (SELECT export_date, count(*) AS raw_rows FROM raw GROUP BY ALL) USING (export_date)
    LEFT JOIN (SELECT export_date, count(*) AS loaded_rows FROM numbered
               WHERE NOT is_header AND trim(line_text, ' ') <> '' GROUP BY ALL) USING (export_date)
    LEFT JOIN (SELECT export_date, count(*) AS cleaned_rows, avg(popularity) AS avg_popularity,
                      count(DISTINCT known_for_department) AS department_count
               FROM raw WHERE {IS_COMPLETE} GROUP BY ALL) USING (export_date)
)"""

# Lists each export's column names in order of first appearance. Must follow CSV_TABLES_CTE.
LAYOUTS_CTE = """
layouts AS (
    SELECT export_date, string_agg(name, ', ' ORDER BY first) AS column_names
    FROM (SELECT export_date, name, min([file_id, place]) AS first
          FROM (SELECT export_date, file_id, unnest(names) AS name, generate_subscripts(names, 1) AS place
                FROM headers)
          GROUP BY ALL)
    GROUP BY ALL
)"""

CSV_SCAN = f"WITH {CSV_TABLES_CTE} SELECT export_date, file_id, {PERSON} FROM raw"

CLEAN_AND_ENRICH = f"""
WITH {CSV_TABLES_CTE}
SELECT export_date, {PERSON}, {LABELS} FROM raw WHERE len(missing) = 0 AND {IS_COMPLETE}
"""

EXTRA_COLUMNS_CARRY = f"""
WITH {CSV_TABLES_CTE}, offered AS (
    SELECT export_date, column_name, count(*) AS file_count
    FROM (SELECT export_date, unnest(names) AS column_name FROM headers WHERE len(missing) = 0)
    WHERE NOT list_contains({_REQUIRED_COLUMNS}, column_name) GROUP BY ALL
)
SELECT export_date, column_name, file_count,
       count(fields[list_position(names, column_name)]) AS filled_rows,
       count(name) - filled_rows AS null_rows,
       max(length(fields[list_position(names, column_name)]))::INTEGER AS max_length
FROM offered LEFT JOIN (FROM raw WHERE len(missing) = 0 AND {IS_COMPLETE}) USING (export_date)
GROUP BY export_date, column_name, file_count
"""

TYPED_EXTRA_COLUMNS = rf"""
WITH {CSV_TABLES_CTE}, cells AS (
    SELECT export_date, name, known_for_department, unnest(names) AS column_name, unnest(fields) AS text
    FROM raw WHERE len(missing) = 0
), typed AS (
    SELECT *, text ~ '^-?[0-9]+$' AS is_integer,
           CASE WHEN bool_and(is_integer AND try_cast(text AS INTEGER) IS NOT NULL) OVER same THEN 'int'
                WHEN bool_and(is_integer AND try_cast(text AS BIGINT) IS NOT NULL) OVER same THEN 'bigint'
                WHEN bool_and(text ~ '^-?[0-9]+(\.[0-9]+)?$') OVER same THEN 'double'
                ELSE 'string' END AS stored_type
    FROM cells WHERE text IS NOT NULL AND NOT list_contains({_REQUIRED_COLUMNS}, column_name)
    WINDOW same AS (PARTITION BY export_date, column_name)
)
SELECT export_date, name, column_name, stored_type,
       if(stored_type IN ('int', 'bigint'), try_cast(text AS BIGINT), NULL) AS integer_value,
       if(stored_type = 'double', try_cast(text AS DOUBLE), NULL) AS double_value,
       if(stored_type = 'string', text, NULL) AS text_value
FROM typed WHERE {IS_COMPLETE}
"""

EXPORT_PREFLIGHT = f"""
WITH {CSV_TABLES_CTE}, {LAYOUTS_CTE}
SELECT export_date, coalesce(files, 0) AS file_count, coalesce(raw_rows, 0) AS row_count,
       coalesce(column_names, '') AS column_names,
       coalesce(array_to_string(list_sort(list_distinct(lacking)), ', '), '') AS missing_columns,
       if(file_count = 0, 'missing_file',
          concat_ws(', ', if(missing_columns <> '', 'missing_columns', NULL),
                    if(row_count <= 9000, 'too_few_rows', NULL))) AS failed_checks,
       failed_checks = '' AS passed, '{pyspark.__version__}' AS engine_version
FROM export_schedule FULL JOIN exports USING (export_date) LEFT JOIN layouts USING (export_date)
LEFT JOIN (SELECT export_date, count(*) AS files FROM headers GROUP BY ALL) USING (export_date)
"""

GUARDED_INGEST = f"""
WITH {CSV_TABLES_CTE}
SELECT export_date,
       CASE WHEN lacking IS NULL THEN 'missing_file'
            WHEN raw_rows <= 9000 THEN 'too_few_rows'
            WHEN raw_rows <> loaded_rows THEN 'count_mismatch'
            WHEN NOT list_has_all(['original_name'], lacking) THEN 'clean_failed'
            ELSE 'ok' END AS status,
       coalesce(raw_rows, 0) AS validated_rows, coalesce(loaded_rows, 0) AS loaded_rows,
       if(status = 'ok', coalesce(cleaned_rows, 0), NULL) AS cleaned_rows
FROM export_schedule LEFT JOIN exports USING (export_date)
"""

MIN_ROWS_CHECK = f"""
WITH {CSV_TABLES_CTE}
SELECT export_date, coalesce(raw_rows, 0) AS validated_rows, validated_rows > 9000 AS passed
FROM export_schedule LEFT JOIN exports USING (export_date)
"""

LOAD_COUNT_CHECK = f"""
WITH {CSV_TABLES_CTE}
SELECT export_date, raw_rows AS validated_rows, loaded_rows, raw_rows = loaded_rows AS passed
FROM exports
"""

REQUIRED_COLUMNS_CHECK = f"""
WITH {CSV_TABLES_CTE}
SELECT export_date, file_id, len(names)::INTEGER AS column_count,
       coalesce(array_to_string(missing, ', '), '') AS missing_columns, len(missing) = 0 AS passed
FROM headers
"""

CSV_LOAD_PROFILE = rf"""
WITH {CSV_TABLES_CTE}, named AS (
    SELECT export_date, file_id, generate_subscripts(names, 1)::INTEGER AS position,
           unnest(names) AS column_name
    FROM headers
)
SELECT export_date, file_id, position, column_name,
       CASE WHEN bool_and(fields[position] ~ '^-?[0-9]+$') THEN 'integer'
            WHEN bool_and(fields[position] ~ '^-?[0-9]+(\.[0-9]+)?$') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(fields) AS row_count, count(fields[position]) AS value_count
FROM named LEFT JOIN records USING (export_date, file_id) GROUP BY ALL
"""

MALFORMED_RECORD_QUARANTINE = f"""
WITH {CSV_TABLES_CTE}
SELECT export_date, file_id, line_no,
       CASE WHEN len(fields) < len(names) THEN 'short_record'
            WHEN len(fields) > len(names) THEN 'long_record'
            WHEN gender_text IS NOT NULL AND gender IS NULL THEN 'bad_gender'
            WHEN popularity_text IS NOT NULL AND popularity IS NULL THEN 'bad_popularity'
            WHEN contains(record_text, chr(10)) THEN 'line_break' END AS fault,
       record_text
FROM raw WHERE fault IS NOT NULL
"""

RESENT_FILE_DETECTION = """
WITH files AS (
    SELECT export_date, file_id, list(line_text ORDER BY line_no) AS content
    FROM export_lines GROUP BY ALL
)
SELECT export_date, file_id, first_value(export_date) OVER same AS first_export_date,
       first_value(file_id) OVER same AS first_file_id, len(content) AS line_count
FROM files WINDOW same AS (PARTITION BY content ORDER BY export_date, file_id)
QUALIFY row_number() OVER same > 1
"""
