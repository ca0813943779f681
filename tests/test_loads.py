"""Batch views and loads agree with their check SQL, and loads are idempotent."""

from __future__ import annotations

import pytest

from ledgerline.plans import loads
from tests.oracle import assert_same, duck

DIRS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sub", DIRS)
@pytest.mark.parametrize(
    "job, sql",
    [
        (loads.latest_landing_rows, loads.LATEST_LANDING_SQL),
        (loads.drop_incomplete_rows, loads.DROP_INCOMPLETE_SQL),
        (loads.keyed_rows, loads.KEYED_BATCH_SQL),
        (loads.new_rows_all_days, loads.NEW_ROWS_SQL),
        (loads.count_new, loads.COUNT_NEW_SQL),
        (loads.backfill_rows, loads.BACKFILL_LOAD_SQL),
        (loads.backfill_summary, loads.BACKFILL_SUMMARY_SQL),
    ],
    ids=["latest_landing", "drop_incomplete", "keyed_batch", "new_rows", "count_new", "backfill_rows", "backfill_summary"],
)
def test_view_matches_sql(spark, data_root, sub, job, sql):
    data_dir = f"{data_root}/{sub}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("feed", ["forum", "news"])
def test_day_load_matches_sql_and_rerun_appends_nothing(spark, data_root, feed):
    data_dir = f"{data_root}/sf0.01"
    wh = loads.default_warehouse(spark, data_dir, feed)
    first = loads.load_day(spark, data_dir, feed, warehouse=wh)
    sql = loads.FORUM_LOAD_SQL if feed == "forum" else loads.NEWS_LOAD_SQL
    assert_same(first.rows, duck(data_dir), sql)
    assert first.count == first.rows.count()
    again = loads.load_day(spark, data_dir, feed, warehouse=wh)
    assert again.count == 0


def test_backfill_appends_day_by_day_and_rerun_appends_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    whs = {f: loads.default_warehouse(spark, data_dir, f) for f in loads.FEEDS}
    out = loads.backfill_load(spark, data_dir, whs)
    assert_same(out.select(*out.columns), duck(data_dir), loads.BACKFILL_LOAD_SQL)
    before = {f: wh.read().count() for f, wh in whs.items()}
    summary = loads.backfill_summary(spark, data_dir).groupBy().sum("appended").first()[0]
    assert summary == out.count()
    again = loads.backfill_load(spark, data_dir, whs)
    assert again.count() == 0
    assert {f: wh.read().count() for f, wh in whs.items()} == before
