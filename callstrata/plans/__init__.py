"""Jobs that write tables. Each is safe to rerun, even after an interrupted run."""
