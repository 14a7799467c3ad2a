"""Named queries and reference SQL for incremental merges into stored results."""
