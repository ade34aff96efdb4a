"""Column expressions: per-row losses and model scores."""
