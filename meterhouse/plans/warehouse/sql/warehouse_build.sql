WITH trips AS {{trips}},
results AS (
    SELECT 'yellow' AS name, passed FROM {{test_fct_yellow}}
    UNION ALL
    SELECT 'green', passed FROM {{test_fct_green}}
)
SELECT 'dim_' || dimension AS relation_name, count(*) AS row_count, count(DISTINCT code) AS distinct_keys,
    0 AS tests, 0 AS failed_tests
FROM {{codes}} GROUP BY dimension
UNION ALL
SELECT 'dim_borough', count(*), count(DISTINCT borough_id), 0, 0 FROM {{dim_borough}}
UNION ALL
SELECT 'dim_zone_lookup', count(*), count(DISTINCT location_id), 0, 0 FROM {{dim_zone_lookup}}
UNION ALL
SELECT 'fct_' || name, (SELECT count(*) FROM trips WHERE service = name),
    (SELECT count(*) FROM trips WHERE service = name), count(*)::INTEGER, (count(*) FILTER (NOT passed))::INTEGER
FROM results GROUP BY name
