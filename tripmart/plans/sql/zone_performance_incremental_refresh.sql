WITH fact AS ${fct_merge_late_trips}
FROM ${zone_measures}
