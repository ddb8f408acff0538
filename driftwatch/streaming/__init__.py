"""Structured Streaming versions of the ingest, scoring, rollup and alerting jobs."""
