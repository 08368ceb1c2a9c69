"""DuckDB SQL definitions of the popularity results."""

from callsheet.plans.sql import CLEANED, LEADER_ORDER

_SCORED = f"{CLEANED}, scored AS (SELECT * FROM cleaned WHERE popularity IS NOT NULL)"

FULL_POPULARITY_RANKING = f"""
WITH {_SCORED}
SELECT name, known_for_department, popularity,
       rank() OVER (ORDER BY popularity DESC) AS overall_rank,
       rank() OVER (department ORDER BY popularity DESC) AS department_rank,
       cume_dist() OVER (department ORDER BY popularity) AS department_percentile
FROM scored WINDOW department AS (PARTITION BY known_for_department)
"""

TOP_PEOPLE_OVERALL = f"""
WITH {CLEANED}
SELECT row_number() OVER (ORDER BY {LEADER_ORDER}, known_for_department)::INTEGER AS position,
       name, original_name, known_for_department, popularity, popularity_tier
FROM cleaned QUALIFY position <= 100
"""

LEADERS_WITHOUT_REPEATS = f"""
WITH {CLEANED}, persons AS (
    SELECT known_for_department, name, original_name, max(popularity) AS popularity,
           count(*) AS row_count
    FROM cleaned GROUP BY ALL
)
SELECT known_for_department, (row_number() OVER board)::INTEGER AS "row_number",
       name, original_name, popularity, row_count
FROM persons WINDOW board AS (PARTITION BY known_for_department ORDER BY {LEADER_ORDER})
QUALIFY "row_number" <= 3
"""

POPULARITY_PERCENTILES = f"""
WITH {CLEANED}
SELECT known_for_department, count(popularity) AS popularity_count,
       min(popularity) AS min_popularity,
       quantile_cont(popularity, 0.25) AS p25, quantile_cont(popularity, 0.5) AS p50,
       quantile_cont(popularity, 0.75) AS p75, quantile_cont(popularity, 0.9) AS p90,
       quantile_cont(popularity, 0.99) AS p99, max(popularity) AS max_popularity
FROM cleaned GROUP BY ALL
"""

POPULARITY_HISTOGRAM = f"""
WITH {_SCORED}, bins AS (
    SELECT known_for_department, floor(popularity)::BIGINT AS bin_start, count(*) AS person_count
    FROM scored GROUP BY ALL
)
SELECT *, sum(person_count) OVER (department ORDER BY bin_start)
          / sum(person_count) OVER department AS cumulative_share
FROM bins WINDOW department AS (PARTITION BY known_for_department)
"""

POPULARITY_OUTLIERS = f"""
WITH {_SCORED}, quartiles AS (
    SELECT known_for_department, scores[(len(scores) + 3) // 4] AS q1,
           scores[(3 * len(scores) + 3) // 4] AS q3
    FROM (SELECT known_for_department, list(popularity ORDER BY popularity) AS scores
          FROM scored GROUP BY ALL)
)
SELECT name, known_for_department, popularity, q1, q3,
       CASE WHEN popularity < q1 - 3 * (q3 - q1) - 1e-9 THEN 'low'
            WHEN popularity > q3 + 3 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM scored JOIN quartiles USING (known_for_department) WHERE side IS NOT NULL
"""

POPULARITY_CONCENTRATION = f"""
WITH {CLEANED}, placed AS (
    SELECT known_for_department, popularity, count(*) OVER department AS n,
           row_number() OVER (department ORDER BY popularity DESC) AS place
    FROM cleaned WHERE popularity > 0 WINDOW department AS (PARTITION BY known_for_department)
)
SELECT known_for_department, n AS scored_count, sum(popularity) AS total_popularity,
       sum(popularity) FILTER (place <= (n + 99) // 100) / total_popularity AS top_percent_share,
       sum(popularity * (n + 1 - 2 * place)) / (n * total_popularity) AS gini
FROM placed GROUP BY known_for_department, n
"""

CLIPPED_DEPARTMENT_MEAN = f"""
WITH RECURSIVE {_SCORED}, clipping AS (
    SELECT known_for_department, count(*) AS n, 0 AS clippings, list(popularity) AS kept
    FROM scored GROUP BY known_for_department
    UNION ALL
    SELECT known_for_department, n, clippings + 1, remaining
    FROM (SELECT *, list_filter(kept, lambda x: abs(x - mean) <= reach) AS remaining
          FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-6 AS reach
                FROM clipping WHERE clippings < 30))
    WHERE len(remaining) < len(kept)
)
SELECT known_for_department, len(kept) AS kept_count, n - len(kept) AS removed_count,
       list_avg(kept) AS clipped_mean, clippings AS rounds
FROM clipping QUALIFY clippings = max(clippings) OVER (PARTITION BY known_for_department)
"""

TIER_SCHEME_COMPARISON = f"""
WITH {CLEANED}, entries AS (
    SELECT popularity, unnest((SELECT list(DISTINCT scheme) FROM tier_bounds)) AS scheme FROM cleaned
), placed AS (
    SELECT e.scheme, coalesce(b.tier, 'Unknown') AS tier, popularity, true AS taken
    FROM entries e ASOF LEFT JOIN tier_bounds b ON e.scheme = b.scheme AND popularity >= lower_bound
)
SELECT scheme, tier, count(taken) AS person_count, avg(popularity) AS avg_popularity
FROM (SELECT scheme, tier FROM tier_bounds UNION SELECT scheme, 'Unknown' FROM tier_bounds)
LEFT JOIN placed USING (scheme, tier) GROUP BY ALL
"""

NATURAL_TIER_BOUNDS = f"""
WITH RECURSIVE {_SCORED}, refining AS (
    SELECT 0 AS step, [5, 15, 25, 55]::DOUBLE[] AS c, [0, 0, 0, 0]::BIGINT[] AS sizes,
           coalesce(list(popularity), []) AS scores
    FROM scored
    UNION ALL
    SELECT step + 1, list_transform(members, lambda m, k: coalesce(list_avg(m), c[k])),
           list_transform(members, lambda m: len(m)), scores
    FROM (SELECT *, [list_filter(scores, lambda x: x < b2),
                     list_filter(scores, lambda x: x >= b2 AND x < b3),
                     list_filter(scores, lambda x: x >= b3 AND x < b4),
                     list_filter(scores, lambda x: x >= b4)] AS members
          FROM (SELECT *, (c[1] + c[2]) / 2 AS b2, (c[2] + c[3]) / 2 AS b3, (c[3] + c[4]) / 2 AS b4
                FROM refining WHERE step < 20))
)
SELECT cluster_no, c[cluster_no] AS centre, (c[cluster_no - 1] + centre) / 2 AS lower_bound,
       sizes[cluster_no] AS person_count
FROM (SELECT c, sizes, unnest([1, 2, 3, 4]) AS cluster_no FROM refining WHERE step = 20)
"""
