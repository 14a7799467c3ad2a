"""Named queries and reference SQL for slot posting times."""
