"""Column expressions shared by the jobs (keys, state ranks, id parsing)."""
