WITH fact AS ${fct_merge_late_trips}
SELECT *, pickup_date IN (SELECT pickup_date FROM fact WHERE merge_action <> 'unchanged') AS refreshed
FROM ${daily_measures}
