"""Column expressions: text analysis, time conversion and strict JSON access."""
