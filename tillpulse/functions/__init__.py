"""Column expressions and small per-row helpers used across jobs."""
