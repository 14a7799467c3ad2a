"""Statistical demand models. Aggregation runs in Spark; only a few parameters are collected."""
