"""DataFrame-to-DataFrame operators: ingest, series, joins, frames, aggregates, models."""
