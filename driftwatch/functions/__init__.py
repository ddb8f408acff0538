"""Column-level building blocks: time arithmetic, rounding, rule predicates and text lines."""
