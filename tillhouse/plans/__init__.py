"""End-to-end batch jobs. Each is safe to rerun, even after an interrupted run."""
