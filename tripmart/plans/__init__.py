"""Jobs that load, build and maintain the warehouse tables."""
