"""Per-value helpers that run inside Spark tasks: word lists and stemmers."""
