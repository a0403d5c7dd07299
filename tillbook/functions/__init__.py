"""Column expressions and column metadata shared by the jobs."""
