"""Lasting runs: the load log, stepwise history runs, and erased authors that stay away."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.plans import erasure, loads
from ledgerline.session import work_folder
from ledgerline.streaming import recurring
from tests.oracle import assert_same, duck


def rows(df):
    return Counter(map(tuple, df.collect()))


def warehouses(spark, data_dir):
    root = work_folder(spark, "lasting")
    return {feed: loads.default_warehouse(spark, data_dir, feed, root) for feed in loads.FEEDS}


def test_audit_log_matches_sql_and_keeps_old_rows(spark, data_root):
    for sub in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{sub}"
        stores = warehouses(spark, data_dir)
        log = loads.load_audit_log(spark, data_dir, stores)
        assert_same(log, duck(data_dir), loads.LOAD_AUDIT_LOG_SQL)
        before = rows(log)
        appended = loads.both_warehouses(stores).count()
        assert rows(loads.load_audit_log(spark, data_dir, stores)) == before
        assert loads.both_warehouses(stores).count() == appended


def test_manual_and_backfill_loads_add_a_log_row_each(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    stores = warehouses(spark, data_dir)
    count = loads.load_day(spark, data_dir, "forum", warehouse=stores["forum"]).count
    (entry,) = loads.run_log(stores).collect()
    assert (entry.status, entry.appended) == ("loaded", count) and entry.rows_read == entry.dropped + entry.known + count
    loads.backfill_load(spark, data_dir, stores)
    days = loads.latest_batches(spark, data_dir).select("feed", "batch_key").distinct().count()
    assert loads.run_log(stores).count() == 1 + days


def test_no_requests_erase_nothing(spark, data_root):
    data_dir = f"{data_root}/odd"
    stored = loads.both_warehouses({feed: loads.default_warehouse(spark, data_dir, feed) for feed in loads.FEEDS})
    assert rows(erasure.author_erasure(spark, data_dir)) == rows(stored)


def test_recurring_load_logs_every_landing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    stores = warehouses(spark, data_dir)
    appended = recurring.recurring_load(spark, data_dir, warehouses=stores)
    landings = spark.read.parquet(f"{data_dir}/daily_batches.parquet").select("feed", "batch_key", "landed_at").distinct().count()
    log = loads.run_log(stores)
    assert log.count() == landings
    assert log.agg(F.sum("appended")).first()[0] == appended.count()
