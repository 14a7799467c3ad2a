"""Named queries and reference SQL for wait times and demand."""
