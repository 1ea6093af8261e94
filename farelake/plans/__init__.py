"""End-to-end pipelines, from landing files to published tables."""
