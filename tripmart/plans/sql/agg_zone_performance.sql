WITH fact AS ${fct_trips}
FROM ${zone_measures}
