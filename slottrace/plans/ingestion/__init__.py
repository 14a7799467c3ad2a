"""Named queries and reference SQL for run file ingestion and the master table."""
