"""fleetgauge: fleet-wide database server metrics on Spark.

Periodic snapshots of server counters, gauges and settings become
restart-aware deltas and rates, hourly and daily rollups, derived health
indicators, alert episodes and notices, chart series and reports.  Every
operator is a DataFrame function keyed by ``source_id`` so one plan serves
one server or a whole fleet, in batch or as a Structured Streaming job.
"""

from fleetgauge.schema import MetricSchema

__all__ = ["MetricSchema"]
