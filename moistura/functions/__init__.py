"""Column expressions and window recipes shared by the jobs."""
