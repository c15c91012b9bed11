"""Column expressions and vectorized array helpers that run on executors."""
