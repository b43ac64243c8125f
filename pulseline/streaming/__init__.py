"""Structured Streaming jobs: durable line capture, wire ingest, first-delivery
dedup, hourly counts with a lateness cut-off, latest-post state, and the
incremental refresh of dimensions and facts.

Every sink is replay-safe: a micro-batch that is run again after a failure
(same batch id) rewrites exactly what it wrote before, so a restart from the
checkpoint neither loses nor repeats rows."""
