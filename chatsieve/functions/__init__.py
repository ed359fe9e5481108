"""Column expressions and small per-batch helpers; nothing here reads data or triggers a job."""
