WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM ${stg_zones}
    UNION ALL
    (SELECT DISTINCT ON (zone_id, revised_at) zone_id, zone_name, borough, revised_at
     FROM zone_revisions
     ORDER BY revision_id DESC)
),
versions AS (
    FROM states
    WHERE zone_id IS NOT NULL
    QUALIFY [zone_name, borough] IS DISTINCT FROM
            lag([zone_name, borough]) OVER (PARTITION BY zone_id ORDER BY valid_from NULLS FIRST)
)
SELECT *, (row_number() OVER in_time)::INT AS version_no, lead(valid_from) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY zone_id ORDER BY valid_from NULLS FIRST)
