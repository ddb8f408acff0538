"""End-to-end jobs and the named query catalog built from the operators."""
