"""Named queries and reference SQL for data profiling."""
