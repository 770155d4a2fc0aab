"""Incoming captures turned into clean metric rows.

Agents send long rows (one per reported name), host text files and mount
tables.  These operators clean names and values, pick one winner per key
among resends and repeats, parse host text with regular expressions and
array functions inside each row (no shuffle), and assemble wide samples.
Every winner is chosen by a window over the full capture key
``(source_id, ts, name)``, which is fine-grained, so a busy source spreads
over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.schema import ATTRIBUTES

# Status names never tracked: prefixes and exact names.
IGNORED_PREFIXES = ("ssl_", "ndb_")
IGNORED_NAMES = ("last_query_cost", "rpl_status")

# Text values read as numbers.
FALSE_WORDS = ("off", "no", "not started")
TRUE_WORDS = ("on", "yes", "started")
CONCURRENT_INSERT = {"never": 0, "auto": 1, "always": 2}

MEMINFO_KEYS = {
    "memtotal": "os_mem_total_kb", "memfree": "os_mem_free_kb", "active": "os_mem_active_kb",
    "swaptotal": "os_swap_total_kb", "swapfree": "os_swap_free_kb",
}
VMSTAT_KEYS = {"pgpgin": "os_page_ins", "pgpgout": "os_page_outs", "pswpin": "os_swap_ins", "pswpout": "os_swap_outs"}
REPLICA_FIELDS = ("read_master_log_pos", "relay_log_pos", "exec_master_log_pos", "relay_log_space", "seconds_behind_master")
INTEGER = r"^-?[0-9]+$"


def clean_name(c: Column) -> Column:
    return F.lower(trimmed(c))


def trimmed(c: Column) -> Column:
    """``c`` without white space at either end."""
    return F.btrim(c, F.lit(" \t\n\v\f\r"))


def is_ignored(name: Column) -> Column:
    cond = name.isin(*IGNORED_NAMES)
    for p in IGNORED_PREFIXES:
        cond = cond | name.startswith(p)
    return cond


def first_received(df: DataFrame, key: Sequence[str], tiebreak: str) -> DataFrame:
    """One row per ``key``: the earliest ``received_at``, ties by the least ``tiebreak``."""
    w = Window.partitionBy(*key).orderBy(F.col("received_at").asc(), F.col(tiebreak).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def tracked_rows(raw: DataFrame, scopes: Sequence[str] = ("status",)) -> DataFrame:
    """Rows of ``scopes`` with trimmed lower-case names and values; untracked names dropped."""
    return raw.filter(F.col("scope").isin(*scopes)).select(
        "source_id", "ts", "scope", clean_name(F.col("name")).alias("name"),
        F.lower(trimmed(F.col("value"))).alias("value"), "received_at",
    ).filter(~is_ignored(F.col("name")))


def cleaned_rows(raw: DataFrame, scopes: Sequence[str] = ("status",)) -> DataFrame:
    """Tracked rows of ``scopes``, one winner per key."""
    return first_received(tracked_rows(raw, scopes), ["source_id", "ts", "name"], "value")


def normalize_value(name: Column, value: Column) -> Column:
    """A cleaned text value as an exact integer (decimal(20,0)); NULL when it does not map.

    Fractions are rounded half away from zero once: the first decimal decides.
    """
    tenths = F.regexp_replace(value, r"^([+-]?[0-9]*\.[0-9])[0-9]+$", "$1").try_cast("decimal(38,1)")
    number = F.round(tenths, 0).try_cast("decimal(20,0)")
    ci = F.lit(None).cast("decimal(20,0)")
    for word, n in CONCURRENT_INSERT.items():
        ci = F.when(value == word, F.lit(n).cast("decimal(20,0)")).otherwise(ci)
    return (
        F.when(value == "", F.lit(None))
        .when(value.isin(*FALSE_WORDS), F.lit(0))
        .when(value.isin(*TRUE_WORDS), F.lit(1))
        .when(value == "demand", F.lit(2))
        .when((name == "delay_key_write") & (value == "all"), F.lit(2))
        .when((name == "concurrent_insert") & value.isin(*CONCURRENT_INSERT), ci)
        .otherwise(number)
        .cast("decimal(20,0)")
    )


def capture_values(raw: DataFrame, parameters: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Tracked status and variable rows as exact integers, and the quarantined rows.

    Variables are kept only when they are parameters of the store (and not
    text attributes).  Rows whose non-empty value maps to NULL go to the
    quarantine output with their text value.
    """
    r = cleaned_rows(raw, ("status", "variable"))
    params = [p for p in parameters if p not in ATTRIBUTES]
    keep = (F.col("scope") == "status") | F.col("name").isin(*params)
    r = r.filter(keep).withColumn("_v", normalize_value(F.col("name"), F.col("value")))
    good = r.select("source_id", "ts", "scope", "name", F.col("_v").alias("value"))
    bad = r.filter(F.col("_v").isNull() & (F.col("value") != "")).select(
        "source_id", "ts", "scope", "name", "value", "received_at"
    )
    return good, bad


def capture_attributes(raw: DataFrame) -> DataFrame:
    """Host name, directories, version and SQL mode per capture (trimmed, case kept)."""
    r = raw.filter(F.col("scope") == "variable").select(
        "source_id", "ts", clean_name(F.col("name")).alias("name"), F.trim(F.col("value")).alias("value"), "received_at"
    ).filter(F.col("name").isin(*ATTRIBUTES))
    w = first_received(r, ["source_id", "ts", "name"], "value")
    return w.groupBy("source_id", "ts").agg(
        *[F.max(F.when(F.col("name") == a, F.col("value"))).alias(a) for a in ATTRIBUTES]
    )


def replication_positions(master: DataFrame, replica: DataFrame) -> DataFrame:
    """Binary-log and replica positions as ``(source_id, ts, name, value)`` rows."""
    m = master.dropDuplicates(["source_id", "ts"])
    suffix = F.when(F.col("file").contains("."), F.substring_index("file", ".", -1))
    number = F.when(suffix.rlike("^[0-9]+$"), suffix.try_cast("long"))
    mrows = m.select(
        "source_id", "ts",
        F.inline(F.array(
            F.struct(F.lit("master_status_file_number").alias("name"), number.alias("value")),
            F.struct(F.lit("master_status_position").alias("name"), F.col("position").cast("long").alias("value")),
        )),
    )
    r = replica.dropDuplicates(["source_id", "ts"])
    rrows = r.unpivot(["source_id", "ts"], list(REPLICA_FIELDS), "name", "value")
    return mrows.unionByName(rrows.select("source_id", "ts", "name", F.col("value").cast("long")))


def latest_capture(captures: DataFrame, kind: str) -> DataFrame:
    """One text per ``(source_id, ts)`` of ``kind``: the earliest received, ties by the least text."""
    c = captures.filter(F.col("kind") == kind)
    return first_received(c, ["source_id", "ts"], "text")


def at(arr: Column, i: int) -> Column:
    """Element ``i`` (1-based, negative from the end) or NULL when out of range."""
    return F.try_element_at(arr, F.lit(i))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _tokens(line: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(line, r"\s+", " ")), " ")


def parse_cpu(captures: DataFrame) -> DataFrame:
    """CPU jiffies from the first line of the kernel statistics text, and the core count."""
    c = latest_capture(captures, "stat")
    first = _tokens(at(_lines(F.col("text")), 1))
    ok = (at(first, 1) == "cpu") & (F.size(first) >= 5)
    for i in range(2, 6):
        ok = ok & F.coalesce(at(first, i).rlike(INTEGER), F.lit(False))
    names = ["os_cpu_user", "os_cpu_nice", "os_cpu_system", "os_cpu_idle"]
    cores = F.size(F.filter(_lines(F.col("text")), lambda ln: ln.rlike(r"^cpu[0-9]+\s")))
    return c.select(
        "source_id", "ts",
        *[F.when(ok, at(first, i + 2).try_cast("long")).alias(n) for i, n in enumerate(names)],
        cores.cast("long").alias("os_total_cpu_cores"),
    )


def parse_loadavg(captures: DataFrame) -> DataFrame:
    """One-minute load average in thousandths, truncated toward zero."""
    c = latest_capture(captures, "loadavg")
    tok = at(_tokens(F.col("text")), 1)
    num = F.when(tok.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), tok.try_cast("decimal(38,10)"))
    millis = num * F.lit(1000)
    trunc = F.when(millis >= 0, F.floor(millis)).otherwise(F.ceil(millis))
    return c.select("source_id", "ts", trunc.cast("long").alias("os_loadavg_millis"))


def _key_values(text: Column, lower_keys: bool, strip_colon: bool, drop_unterminated: bool) -> Column:
    """Array of (pos, key, value) structs, one per line of ``text``."""
    lines = _lines(text)
    if drop_unterminated:
        lines = F.when(text.endswith("\n"), lines).otherwise(F.slice(lines, 1, F.size(lines) - 1))

    def parse(line):
        t = _tokens(line)
        k = at(t, 1)
        if strip_colon:
            k = F.regexp_replace(k, ":", "")
        if lower_keys:
            k = F.lower(k)
        v = at(t, 2)
        return F.struct(k.alias("k"), F.when(v.rlike(INTEGER), v.try_cast("long")).alias("v"),
                        (F.size(t) >= 2).alias("has"))

    return F.transform(lines, parse)


def _last_value(kv: Column, key: str) -> Column:
    hits = F.filter(kv, lambda x: (x["k"] == key) & x["has"])
    return at(hits, -1)["v"]


def parse_meminfo(captures: DataFrame) -> DataFrame:
    """Memory and swap sizes in kB; exact keys (``Active(anon)`` is not ``Active``), last line wins."""
    c = latest_capture(captures, "meminfo")
    kv = _key_values(F.col("text"), lower_keys=True, strip_colon=True, drop_unterminated=False)
    return c.select("source_id", "ts", *[_last_value(kv, k).alias(n) for k, n in MEMINFO_KEYS.items()])


def parse_vmstat(captures: DataFrame) -> DataFrame:
    """Cumulative paging and swapping counters; an unterminated (cut) last line counts as absent."""
    c = latest_capture(captures, "vmstat")
    kv = _key_values(F.col("text"), lower_keys=False, strip_colon=False, drop_unterminated=True)
    return c.select("source_id", "ts", *[_last_value(kv, k).alias(n) for k, n in VMSTAT_KEYS.items()])


def _strip_slash(p: Column) -> Column:
    return F.when(p == "/", p).otherwise(F.regexp_replace(p, "/+$", ""))


def mount_usage(mounts: DataFrame, sources: DataFrame) -> DataFrame:
    """Disk use percent of the file systems holding root, data and temp directories.

    The mount of a path is the longest mountpoint equal to it or a
    whole-segment prefix of it; percent = ceil(100 * used / (used + bavail)),
    used = blocks - bfree, as ``df`` reports it.
    """
    m = mounts.dropDuplicates(["source_id", "ts", "mountpoint"])
    paths = sources.select(
        "source_id",
        F.lit("/").alias("p_root"),
        _strip_slash(F.col("datadir")).alias("p_datadir"),
        _strip_slash(F.col("tmpdir")).alias("p_tmpdir"),
    )
    j = m.join(paths, "source_id")
    mp = _strip_slash(F.col("mountpoint"))
    used = F.col("blocks") - F.col("bfree")
    pct = F.ceil(F.try_divide((used.try_cast("decimal(20,0)") * 100).try_cast("decimal(22,0)"),
                              (used + F.col("bavail")).try_cast("decimal(20,0)")))

    def encloses(path: Column) -> Column:
        return (mp == path) | (mp == "/") | path.startswith(F.concat(mp, F.lit("/")))

    aggs = []
    for role in ("root", "datadir", "tmpdir"):
        path = F.col(f"p_{role}")
        aggs.append(F.max_by(pct, F.when(encloses(path), F.length(mp))).cast("long").alias(f"os_{role}_mountpoint_usage_percent"))
    return j.groupBy("source_id", "ts").agg(*aggs)


def new_status_names(raw: DataFrame, known_columns: Sequence[str]) -> DataFrame:
    """Cleaned status names the store has no column for: how many sources report each, and since when."""
    r = raw.filter(F.col("scope") == "status").select("source_id", "ts", clean_name(F.col("name")).alias("name"))
    r = r.filter(~is_ignored(F.col("name")) & ~F.col("name").isin(*known_columns))
    return r.groupBy("name").agg(F.count_distinct("source_id").alias("sources"), F.min("ts").alias("first_ts"))


def late_captures(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per source: captures, late ones, resent ones and the largest delivery delay."""
    per = raw.groupBy("source_id", "ts").agg(
        F.min("received_at").alias("_first"), F.count_distinct("received_at").alias("_sends")
    )
    delay = F.col("_first").cast("long") - F.col("ts").cast("long")
    return per.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(delay > late_after_seconds).alias("late"),
        F.count_if(F.col("_sends") >= 2).alias("resent"),
        F.max(delay).alias("max_delay_seconds"),
    )
