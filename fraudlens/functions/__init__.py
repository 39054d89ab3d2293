"""Column expressions shared by the jobs (all Spark built-ins)."""
