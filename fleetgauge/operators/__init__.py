"""DataFrame operators: pairing, deltas, rollups, series, alerts, ingest, user metrics."""
