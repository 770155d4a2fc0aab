"""Hand-worked ingest cases: value mapping, dropped names, exact integers, file numbers, load, mounts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from fleetgauge.operators import ingest as I

T0 = datetime(2026, 3, 7, 12, 0, 0)
RAW = "source_id string, ts timestamp, scope string, name string, value string, received_at timestamp"


def test_value_mapping_and_dropped_names(spark):
    # Made-up capture rows for the test.
    rows = [
        ("s", T0, "status", "Slave_running", "ON", T0), ("s", T0, "variable", "query_cache_type", "DEMAND", T0),
        ("s", T0, "variable", "delay_key_write", "ALL", T0), ("s", T0, "variable", "concurrent_insert", "AUTO", T0),
        ("s", T0, "status", "Ssl_accepts", "3", T0), ("s", T0, "status", "Last_query_cost", "1.5", T0),
        ("s", T0, "variable", "max_join_size", "18446744073709551615", T0),
        ("s", T0, "status", " Uptime ", "10.5", T0), ("s", T0, "status", "Odd_status", "banana", T0),
    ]
    raw = spark.createDataFrame(rows, RAW)
    params = ["query_cache_type", "delay_key_write", "concurrent_insert", "max_join_size"]
    good, bad = I.capture_values(raw, params)
    got = {r.name: r.value for r in good.collect()}
    assert got["slave_running"] == 1 and got["query_cache_type"] == 2 and got["delay_key_write"] == 2
    assert got["concurrent_insert"] == 1
    assert got["max_join_size"] == Decimal("18446744073709551615")
    assert got["uptime"] == 11  # 10.5 rounds half away from zero
    assert "ssl_accepts" not in got and "last_query_cost" not in got
    assert [r.name for r in bad.collect()] == ["odd_status"]


def test_file_number_load_and_mounts(spark):
    master = spark.createDataFrame([("s", T0, "mysql-bin.000042", 7), ("s", T0, "mysql-bin.000042", 7)],
                                   "source_id string, ts timestamp, file string, position long")
    replica = spark.createDataFrame([], "source_id string, ts timestamp, read_master_log_pos long, relay_log_pos long, "
                                        "exec_master_log_pos long, relay_log_space long, seconds_behind_master long")
    pos = {r.name: r.value for r in I.replication_positions(master, replica).collect()}
    assert pos == {"master_status_file_number": 42, "master_status_position": 7}

    caps = spark.createDataFrame([("s", T0, "loadavg", "0.25 0.30 0.40 1/200 999", T0)],
                                 "source_id string, ts timestamp, kind string, text string, received_at timestamp")
    assert I.parse_loadavg(caps).first().os_loadavg_millis == 250

    mounts = spark.createDataFrame(
        [("s", T0, "/", 1000, 400, 350), ("s", T0, "/var/lib", 100, 90, 10)],
        "source_id string, ts timestamp, mountpoint string, blocks long, bfree long, bavail long",
    )
    sources = spark.createDataFrame([("s", "/var/library/", "/var/lib/tmp")], "source_id string, datadir string, tmpdir string")
    m = I.mount_usage(mounts, sources).first()
    assert m.os_root_mountpoint_usage_percent == 64
    assert m.os_datadir_mountpoint_usage_percent == 64   # /var/library is on /, not /var/lib
    assert m.os_tmpdir_mountpoint_usage_percent == 50    # /var/lib/tmp is on /var/lib: used 10, avail 10
