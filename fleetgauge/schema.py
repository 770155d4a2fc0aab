"""Metric kinds of the snapshot table.

A snapshot row carries three key columns (``id``, ``source_id``, ``ts``)
and one nullable column per metric.  Each metric has a kind that decides
how it is differenced and rolled up:

* parameter -- configuration values (stored as ``decimal(20,0)``); never
  differenced, changes are logged, rolled up by ``max``.
* signed    -- gauges and log positions whose change may be negative; the
  delta is a plain difference.
* counter   -- every other numeric metric, cumulative since the server
  (or host) started; a drop means a restart and the delta is the new value.

The kinds are derived from the DataFrame schema plus the fixed list of
signed names, so any new counter column works without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

KEY_COLUMNS = ("id", "source_id", "ts")

# Metrics whose change may be negative (plain difference, no restart rule).
SIGNED_METRICS = (
    "threads_cached", "threads_connected", "threads_running",
    "open_table_definitions", "open_tables", "slave_open_temp_tables",
    "qcache_free_blocks", "qcache_free_memory", "qcache_queries_in_cache", "qcache_total_blocks",
    "innodb_page_size",
    "innodb_buffer_pool_pages_total", "innodb_buffer_pool_pages_free", "innodb_buffer_pool_pages_data",
    "innodb_buffer_pool_pages_dirty", "innodb_buffer_pool_pages_flushed", "innodb_buffer_pool_pages_misc",
    "key_blocks_unused", "key_cache_block_size",
    "master_status_position", "read_master_log_pos", "exec_master_log_pos",
    "relay_log_pos", "relay_log_space", "seconds_behind_master",
)

# Text attributes a capture reports; read for context, never stored as metrics.
ATTRIBUTES = ("hostname", "datadir", "tmpdir", "version", "sql_mode")

PARAMETER_TYPE = T.DecimalType(20, 0)


@dataclass(frozen=True)
class MetricSchema:
    """Name -> kind for every metric column of a snapshot frame."""

    counters: tuple[str, ...] = field(default_factory=tuple)
    signed: tuple[str, ...] = field(default_factory=tuple)
    parameters: tuple[str, ...] = field(default_factory=tuple)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "MetricSchema":
        counters, signed, params = [], [], []
        for f in df.schema.fields:
            if f.name in KEY_COLUMNS:
                continue
            if isinstance(f.dataType, T.DecimalType):
                params.append(f.name)
            elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
                (signed if f.name in SIGNED_METRICS else counters).append(f.name)
        return cls(tuple(counters), tuple(signed), tuple(params))

    @property
    def differenced(self) -> tuple[str, ...]:
        """Metrics that get ``_diff`` and ``_psec`` columns, in table order."""
        return self.counters + self.signed

    @property
    def metrics(self) -> tuple[str, ...]:
        return self.counters + self.signed + self.parameters

    def kind(self, name: str) -> str:
        if name in self.parameters:
            return "parameter"
        if name in self.signed:
            return "signed"
        if name in self.counters:
            return "counter"
        raise KeyError(name)

    def restrict(self, names) -> "MetricSchema":
        keep = set(names)
        return MetricSchema(
            tuple(n for n in self.counters if n in keep),
            tuple(n for n in self.signed if n in keep),
            tuple(n for n in self.parameters if n in keep),
        )
