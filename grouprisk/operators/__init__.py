"""DataFrame-to-DataFrame steps of preparation, weighting and auditing."""
