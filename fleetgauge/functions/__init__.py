"""Column expressions: exact ratios, derived indicators, rule truth, encodings, joins."""
