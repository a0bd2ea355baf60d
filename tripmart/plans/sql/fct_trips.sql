FROM ${trips_enriched}
