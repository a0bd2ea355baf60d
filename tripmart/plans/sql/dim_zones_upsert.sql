WITH listed AS ${stg_zones},
latest AS (
    SELECT DISTINCT ON (zone_id) zone_id, zone_name, borough
    FROM zone_revisions
    WHERE zone_id IS NOT NULL
    ORDER BY revised_at DESC, revision_id DESC
),
changes AS (FROM latest EXCEPT FROM listed),
named_zones AS (
    SELECT *, if(zone_id IN (SELECT zone_id FROM listed), 'updated', 'inserted') AS merge_action FROM changes
    UNION ALL
    SELECT *, 'unchanged' FROM listed ANTI JOIN changes USING (zone_id)
)
FROM ${flagged_zones}
