"""Statistical models. Rows are aggregated in Spark; only model-sized summaries are collected."""
