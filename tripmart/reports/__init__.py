"""Reports for analysts and dashboards, computed from the star schema."""
