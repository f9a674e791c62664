"""The ingestion jobs, the runnable queries over a folder of input tables, and their oracle SQL."""
