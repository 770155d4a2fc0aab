"""Ingest jobs: incoming captures to clean metric rows, wide samples and the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.operators import ingest as I
from fleetgauge.operators.schema_evolution import describe_upgrade, upgraded_schema
from fleetgauge.schema import MetricSchema
from fleetgauge.session import ensure_utc
from fleetgauge.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


_IGNORED_SQL = "(name LIKE 'ssl\\_%' ESCAPE '\\' OR name LIKE 'ndb\\_%' ESCAPE '\\' OR name IN ('last_query_cost', 'rpl_status'))"


def _cleaned_sql(scopes: str) -> str:
    return (
        "SELECT * FROM (SELECT source_id, ts, scope, lower(trim(name)) AS name, lower(trim(value)) AS value, received_at, "
        "row_number() OVER (PARTITION BY source_id, ts, lower(trim(name)) ORDER BY received_at, lower(trim(value))) AS rn "
        f"FROM raw_variables WHERE scope IN ({scopes})) WHERE rn = 1 AND NOT {_IGNORED_SQL}"
    )


# --- normalize_status_names ---------------------------------------------------

def normalize_status_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming status rows with canonical names and values, untracked names dropped, first received wins."""
    return I.cleaned_rows(_t(spark, data_dir, "raw_variables")).select("source_id", "ts", "name", "value")


NORMALIZE_STATUS_NAMES_SQL = "SELECT source_id, ts, name, value FROM (" + _cleaned_sql("'status'") + ")"


# --- capture_values_long --------------------------------------------------------

def capture_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked status and variable row as an exact integer, one row per source, capture time and name."""
    params = MetricSchema.from_frame(_t(spark, data_dir, "snapshots")).parameters
    good, _ = I.capture_values(_t(spark, data_dir, "raw_variables"), params)
    return good


def capture_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked rows whose non-empty value does not map to a number, kept aside for inspection."""
    params = MetricSchema.from_frame(_t(spark, data_dir, "snapshots")).parameters
    _, bad = I.capture_values(_t(spark, data_dir, "raw_variables"), params)
    return bad


CAPTURE_VALUES_LONG_SQL = (
    "WITH c AS (" + _cleaned_sql("'status', 'variable'") + "), "
    "params AS (SELECT column_name FROM (DESCRIBE snapshots) WHERE column_type = 'DECIMAL(20,0)'), "
    "k AS (SELECT * FROM c WHERE scope = 'status' OR (name IN (SELECT column_name FROM params) "
    "AND name NOT IN ('hostname', 'datadir', 'tmpdir', 'version', 'sql_mode'))) "
    "SELECT source_id, ts, scope, name, CAST(CASE "
    "WHEN value = '' THEN NULL "
    "WHEN value IN ('off', 'no', 'not started') THEN 0 "
    "WHEN value IN ('on', 'yes', 'started') THEN 1 "
    "WHEN value = 'demand' THEN 2 "
    "WHEN name = 'delay_key_write' AND value = 'all' THEN 2 "
    "WHEN name = 'concurrent_insert' AND value IN ('never', 'auto', 'always') THEN "
    "CASE value WHEN 'never' THEN 0 WHEN 'auto' THEN 1 ELSE 2 END "
    "ELSE TRY_CAST(round(TRY_CAST(value AS DECIMAL(38,6)), 0) AS DECIMAL(20,0)) END AS DECIMAL(20,0)) AS value FROM k"
)


# --- capture_attributes -----------------------------------------------------------

def capture_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text attributes per capture (host name, directories, version, SQL mode)."""
    return I.capture_attributes(_t(spark, data_dir, "raw_variables"))


CAPTURE_ATTRIBUTES_SQL = """
WITH a AS (SELECT source_id, ts, lower(trim(name)) AS name, trim(value) AS value, received_at FROM raw_variables
           WHERE scope = 'variable' AND lower(trim(name)) IN ('hostname', 'datadir', 'tmpdir', 'version', 'sql_mode')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, ts, name ORDER BY received_at, value) AS rn FROM a) WHERE rn = 1)
SELECT source_id, ts,
  max(value) FILTER (WHERE name = 'hostname') AS hostname, max(value) FILTER (WHERE name = 'datadir') AS datadir,
  max(value) FILTER (WHERE name = 'tmpdir') AS tmpdir, max(value) FILTER (WHERE name = 'version') AS version,
  max(value) FILTER (WHERE name = 'sql_mode') AS sql_mode
FROM w GROUP BY source_id, ts
"""


# --- replication_positions -----------------------------------------------------------

def replication_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary-log file number and position, and replica positions, as metric rows."""
    return I.replication_positions(_t(spark, data_dir, "master_status"), _t(spark, data_dir, "replica_status"))


REPLICATION_POSITIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (source_id, ts) * FROM master_status),
r AS (SELECT DISTINCT ON (source_id, ts) * FROM replica_status)
SELECT source_id, ts, 'master_status_file_number' AS name,
       CASE WHEN contains(file, '.') AND regexp_matches(split_part(file, '.', -1), '^[0-9]+$')
            THEN TRY_CAST(split_part(file, '.', -1) AS BIGINT) END AS value FROM m
UNION ALL SELECT source_id, ts, 'master_status_position', position FROM m
UNION ALL SELECT source_id, ts, 'read_master_log_pos', read_master_log_pos FROM r
UNION ALL SELECT source_id, ts, 'relay_log_pos', relay_log_pos FROM r
UNION ALL SELECT source_id, ts, 'exec_master_log_pos', exec_master_log_pos FROM r
UNION ALL SELECT source_id, ts, 'relay_log_space', relay_log_space FROM r
UNION ALL SELECT source_id, ts, 'seconds_behind_master', seconds_behind_master FROM r
"""


# --- host text parsers -------------------------------------------------------------------

def parse_cpu_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU time counters and core count from captured kernel statistics text."""
    return I.parse_cpu(_t(spark, data_dir, "os_captures"))


def parse_loadavg(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute load average in thousandths from captured load text."""
    return I.parse_loadavg(_t(spark, data_dir, "os_captures"))


def parse_meminfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory and swap sizes in kB from captured memory text."""
    return I.parse_meminfo(_t(spark, data_dir, "os_captures"))


def parse_vmstat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative paging and swapping counters from captured virtual-memory text."""
    return I.parse_vmstat(_t(spark, data_dir, "os_captures"))


def _capture_sql(kind: str) -> str:
    return (
        "c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, ts ORDER BY received_at, text) AS rn "
        f"FROM os_captures WHERE kind = '{kind}') WHERE rn = 1)"
    )


def _toks(expr: str) -> str:
    return f"string_split(trim(regexp_replace({expr}, '\\s+', ' ', 'g')), ' ')"


PARSE_LOADAVG_SQL = (
    "WITH " + _capture_sql("loadavg") + ", t AS (SELECT source_id, ts, " + _toks("text") + "[1] AS tok FROM c) "
    "SELECT source_id, ts, CAST(trunc(CASE WHEN regexp_matches(tok, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
    "THEN TRY_CAST(tok AS DECIMAL(38,10)) END * 1000) AS BIGINT) AS os_loadavg_millis FROM t"
)

PARSE_CPU_STAT_SQL = (
    "WITH " + _capture_sql("stat") + ", t AS (SELECT source_id, ts, string_split(text, chr(10)) AS lines, "
    + _toks("string_split(text, chr(10))[1]") + " AS f FROM c) "
    "SELECT source_id, ts, "
    + ", ".join(
        f"CASE WHEN f[1] = 'cpu' AND len(f) >= 5 AND regexp_matches(f[2], '^-?[0-9]+$') AND regexp_matches(f[3], '^-?[0-9]+$') "
        f"AND regexp_matches(f[4], '^-?[0-9]+$') AND regexp_matches(f[5], '^-?[0-9]+$') THEN TRY_CAST(f[{i}] AS BIGINT) END AS {n}"
        for i, n in [(2, "os_cpu_user"), (3, "os_cpu_nice"), (4, "os_cpu_system"), (5, "os_cpu_idle")]
    )
    + ", CAST(len(list_filter(lines, lambda x: regexp_matches(x, '^cpu[0-9]+\\s'))) AS BIGINT) AS os_total_cpu_cores FROM t"
)


def _kv_sql(kind: str, keys: dict, lower: bool, strip_colon: bool, drop_unterminated: bool) -> str:
    key = "toks[1]"
    if strip_colon:
        key = f"replace({key}, ':', '')"
    if lower:
        key = f"lower({key})"
    lines = "string_split(text, chr(10))"
    if drop_unterminated:
        lines = f"CASE WHEN ends_with(text, chr(10)) THEN {lines} ELSE {lines}[1:len({lines}) - 1] END"
    return (
        "WITH " + _capture_sql(kind) + f", l AS (SELECT source_id, ts, unnest({lines}) AS line, "
        "generate_subscripts(" + lines + ", 1) AS pos FROM c), "
        "t AS (SELECT source_id, ts, pos, " + _toks("line") + " AS toks FROM l), "
        f"kv AS (SELECT source_id, ts, pos, {key} AS k, CASE WHEN regexp_matches(toks[2], '^-?[0-9]+$') "
        "THEN TRY_CAST(toks[2] AS BIGINT) END AS v FROM t WHERE len(toks) >= 2) "
        "SELECT c.source_id, c.ts, "
        + ", ".join(
            f"(SELECT arg_max(v, pos) FROM kv WHERE kv.source_id = c.source_id AND kv.ts = c.ts AND k = '{k}') AS {n}"
            for k, n in keys.items()
        )
        + " FROM c"
    )


PARSE_MEMINFO_SQL = _kv_sql("meminfo", I.MEMINFO_KEYS, True, True, False)
PARSE_VMSTAT_SQL = _kv_sql("vmstat", I.VMSTAT_KEYS, False, False, True)


# --- mount_usage_percent -------------------------------------------------------------------

def mount_usage_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disk use percent of the file systems holding each server's root, data and temp directories."""
    return I.mount_usage(_t(spark, data_dir, "mounts"), _t(spark, data_dir, "sources"))


def _strip(p: str) -> str:
    return f"(CASE WHEN {p} = '/' THEN {p} ELSE regexp_replace({p}, '/+$', '') END)"


MOUNT_USAGE_PERCENT_SQL = (
    "WITH m AS (SELECT DISTINCT ON (source_id, ts, mountpoint) * FROM mounts), "
    f"p AS (SELECT source_id, '/' AS p_root, {_strip('datadir')} AS p_datadir, {_strip('tmpdir')} AS p_tmpdir FROM sources), "
    f"j AS (SELECT m.*, p.p_root, p.p_datadir, p.p_tmpdir, {_strip('mountpoint')} AS mp, blocks - bfree AS used FROM m JOIN p USING (source_id)), "
    "u AS (SELECT *, CASE WHEN used + bavail = 0 THEN NULL ELSE CAST(ceil(CAST(used AS HUGEINT) * 100 / CAST(used + bavail AS DOUBLE)) AS BIGINT) END AS pct FROM j) "
    "SELECT source_id, ts, "
    + ", ".join(
        f"arg_max(pct, CASE WHEN mp = p_{r} OR mp = '/' OR starts_with(p_{r}, mp || '/') THEN length(mp) END) "
        f"FILTER (WHERE mp = p_{r} OR mp = '/' OR starts_with(p_{r}, mp || '/')) AS os_{r}_mountpoint_usage_percent"
        for r in ("root", "datadir", "tmpdir")
    )
    + " FROM u GROUP BY source_id, ts"
)


# --- new_metric_columns ---------------------------------------------------------------------

def new_metric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status names reported by captures that the store has no column for."""
    snaps = _t(spark, data_dir, "snapshots")
    return I.new_status_names(_t(spark, data_dir, "raw_variables"), snaps.columns)


NEW_METRIC_COLUMNS_SQL = (
    "WITH r AS (SELECT source_id, ts, lower(trim(name)) AS name FROM raw_variables WHERE scope = 'status') "
    "SELECT name, count(DISTINCT source_id) AS sources, min(ts) AS first_ts FROM r "
    f"WHERE NOT {_IGNORED_SQL} AND name NOT IN (SELECT column_name FROM (DESCRIBE snapshots)) GROUP BY name"
)


def add_metric_columns(df: DataFrame, names) -> DataFrame:
    """Add new metric columns as NULL bigint; existing columns are never dropped or changed."""
    new = [n for n in names if n not in df.columns]
    return df.select("*", *[F.lit(None).cast("long").alias(n) for n in new])


def upgrade_report(generations: Sequence[DataFrame], captures: DataFrame, custom_queries: DataFrame) -> DataFrame:
    """What a new release changes in a sample store of several ``generations``: one row for each column."""
    columns = list(dict.fromkeys(c for rows in generations for c in rows.columns))
    new = [r["name"] for r in I.new_status_names(captures, columns).select("name").orderBy("name").collect()]
    ids = [r["custom_query_id"] for r in custom_queries.select("custom_query_id").collect()]
    return describe_upgrade(generations, upgraded_schema([rows.schema for rows in generations], new, ids))


# --- late_capture_report -----------------------------------------------------------------------

def late_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: captures received, late (over an hour), resent, and the largest delay."""
    return I.late_captures(_t(spark, data_dir, "raw_variables"))


LATE_CAPTURE_REPORT_SQL = """
WITH c AS (SELECT source_id, ts, min(received_at) AS f, count(DISTINCT received_at) AS n FROM raw_variables GROUP BY source_id, ts)
SELECT source_id, count(*) AS captures, count(*) FILTER (WHERE epoch(f) - epoch(ts) > 3600) AS late,
       count(*) FILTER (WHERE n >= 2) AS resent, CAST(max(epoch(f) - epoch(ts)) AS BIGINT) AS max_delay_seconds
FROM c GROUP BY source_id
"""


# --- assemble_snapshots / ingest_captures --------------------------------------------------------

def assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide sample per (source, capture time) from every incoming capture.

    Long metric rows (status, variables, host text, mounts, replication)
    are unioned and pivoted onto the store's metric columns in one
    aggregation; every known metric is present, NULL when unreported.
    """
    snaps = _t(spark, data_dir, "snapshots")
    schema = MetricSchema.from_frame(snaps)
    known = list(schema.metrics)
    values, _ = I.capture_values(_t(spark, data_dir, "raw_variables"), schema.parameters)
    longs = [values.select("source_id", "ts", "name", F.col("value").cast("decimal(20,0)").alias("value"))]
    caps = _t(spark, data_dir, "os_captures")
    for parsed in (I.parse_cpu(caps), I.parse_loadavg(caps), I.parse_meminfo(caps), I.parse_vmstat(caps),
                   I.mount_usage(_t(spark, data_dir, "mounts"), _t(spark, data_dir, "sources"))):
        cols = [c for c in parsed.columns if c not in ("source_id", "ts")]
        longs.append(parsed.unpivot(["source_id", "ts"], cols, "name", "value")
                     .select("source_id", "ts", "name", F.col("value").cast("decimal(20,0)").alias("value")))
    rep = I.replication_positions(_t(spark, data_dir, "master_status"), _t(spark, data_dir, "replica_status"))
    longs.append(rep.select("source_id", "ts", "name", F.col("value").cast("decimal(20,0)").alias("value")))
    long = longs[0]
    for x in longs[1:]:
        long = long.unionByName(x)
    long = long.filter(F.col("name").isin(*known))
    wide = long.groupBy("source_id", "ts").pivot("name", known).agg(F.first("value", ignorenulls=True))
    types = {f.name: f.dataType for f in snaps.schema.fields}
    return wide.select("source_id", "ts", *[F.col(m).cast(types[m]).alias(m) for m in known])


def assemble_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide samples assembled from the incoming captures, every known metric present."""
    return assemble(spark, data_dir)


def ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """New samples from the captures that the store does not hold yet, with ids after each source's stored maximum.

    ``(source_id, ts)`` is the store key: resent or already stored samples
    are dropped with an anti-join.  Writing them is ``store.append_new``.
    """
    snaps = _t(spark, data_dir, "snapshots")
    wide = assemble(spark, data_dir)
    new = wide.join(snaps.select("source_id", "ts"), ["source_id", "ts"], "left_anti")
    top = snaps.groupBy("source_id").agg(F.max("id").alias("_top"))
    n = F.row_number().over(Window.partitionBy("source_id").orderBy("ts"))
    out = new.join(top, "source_id", "left").withColumn("id", F.coalesce(F.col("_top"), F.lit(0)) + n).drop("_top")
    return out.select("id", "source_id", "ts", *[c for c in wide.columns if c not in ("source_id", "ts")])
