"""Table-level plans: flat layouts, the nested loan table, sinks and jobs."""
