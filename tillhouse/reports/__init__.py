"""Dashboard metrics computed from the star schema or the operational table."""
