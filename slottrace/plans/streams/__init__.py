"""Named queries and reference SQL for stream replays."""
