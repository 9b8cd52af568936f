"""Column expressions for paths, times, names, envelopes and JSON."""
