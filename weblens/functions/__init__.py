"""Column expressions: CLF parsing, message decoding, lenient extraction, predicates."""
