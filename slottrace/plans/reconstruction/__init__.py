"""Named queries and reference SQL for slot statuses and events."""
