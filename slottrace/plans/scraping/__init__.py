"""Named queries and reference SQL for crawled pages."""
