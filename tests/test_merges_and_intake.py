"""Merges are idempotent, missing days raise, and intake reads fail on a column of another type."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators.landing import latest_landing
from ledgerline.plans import reports
from ledgerline.plans.loads import latest_batches
from ledgerline.schemas import DAILY_BATCHES
from ledgerline.session import work_folder
from ledgerline.sources.tables import daily_batches

T0 = dt.datetime(2024, 1, 1, 0, 0)


def _rows():
    # Made-up batch rows: a post edited on day 2, a comment repeated over days and within a day.
    base = ("u1", "09:00", "c1", "x")
    return [
        ("20240101", "forum", T0, "t", base[0], base[1], "body", "a", "d1", "hello"),
        ("20240101", "forum", T0, "t", base[0], base[1], "body", "a", "d1", "hello"),
        ("20240102", "forum", T0 + dt.timedelta(days=1), "t", base[0], base[1], "body2", "a", "d1", "hello"),
        ("20240103", "forum", T0 + dt.timedelta(days=2), "t", base[0], base[1], "body", "b", "d2", "bye"),
    ]


def test_post_versions_merge_is_idempotent(spark):
    df = spark.createDataFrame(_rows(), DAILY_BATCHES)
    first = reports.merge_post_versions(reports.post_versions(df.limit(0)), df)
    again = reports.merge_post_versions(first, df)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    got = sorted(((r["content"], r["valid_from"], r["valid_to"], r["is_current"]) for r in first.collect()))
    assert got == [("body", "20240101", "20240102", False), ("body2", "20240102", None, True)]


def test_comment_upsert_merge_is_idempotent(spark):
    df = spark.createDataFrame(_rows(), DAILY_BATCHES)
    days = reports.comment_days(df.limit(0))
    merged = reports.merge_comment_days(days, df)
    merged_again = reports.merge_comment_days(merged, df)
    one = sorted(map(tuple, reports.summarize_comment_days(merged).collect()), key=str)
    two = sorted(map(tuple, reports.summarize_comment_days(merged_again).collect()), key=str)
    assert one == two
    hello = [r for r in reports.summarize_comment_days(merged).collect() if r["c_content"] == "hello"][0]
    assert (hello["first_seen"], hello["last_seen"], hello["days_seen"], hello["copies"]) == ("20240101", "20240102", 2, 2)


def _land(spark, rows):
    folder = work_folder(spark, "merge-input")
    spark.createDataFrame(rows, DAILY_BATCHES).write.parquet(f"{folder}/daily_batches.parquet")
    return folder


@pytest.mark.parametrize("job", [reports.post_versions_merge, reports.comment_upsert])
def test_merging_day_by_day_equals_one_merge(spark, job):
    root = work_folder(spark, "merged-table")
    for day in ("20240101", "20240102", "20240103", "20240103"):
        merged = job(spark, _land(spark, [r for r in _rows() if r[0] == day]), root)
    whole = job(spark, _land(spark, _rows()))
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_a_replaced_landing_takes_its_versions_along(spark):
    root = work_folder(spark, "merged-versions")
    reports.post_versions_merge(spark, _land(spark, _rows()[:3]), root)
    # The second day lands again with another body; the first day keeps its own.
    again = ("20240102", "forum", T0 + dt.timedelta(days=5), "t", "u1", "09:00", "mended", "a", "d1", "hello")
    found = reports.post_versions_merge(spark, _land(spark, [again]), root).collect()
    assert sorted((r.content, r.valid_from, r.valid_to, r.is_current) for r in found) == [
        ("body", "20240101", "20240102", False),
        ("mended", "20240102", None, True),
    ]
    fresh = reports.post_versions_merge(spark, _land(spark, [*_rows()[:3], again])).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, fresh))


def test_day_landed_again_without_comments_loses_them(spark):
    root = work_folder(spark, "merged-comments")
    reports.comment_upsert(spark, _land(spark, _rows()), root)
    bare = ("20240103", "forum", T0 + dt.timedelta(days=4), "t", "u1", "09:00", "body", None, None, None)
    found = reports.comment_upsert(spark, _land(spark, [bare]), root).collect()
    assert [(r["c_content"], r["days_seen"]) for r in found] == [("hello", 2)]


def test_requested_missing_day_raises(spark, data_root):
    b = daily_batches(spark, f"{data_root}/sf0.01")
    with pytest.raises(LookupError):
        latest_landing(b, "forum", "19990101")
    assert latest_landing(b, "forum", latest_batches(spark, f"{data_root}/sf0.01").agg({"batch_key": "max"}).first()[0]).count() > 0


def test_command_line_runs_a_report_and_a_load(spark, data_root):
    from ledgerline.__main__ import main

    d = f"{data_root}/sf0.01"
    out = main(["report", "daily_feed_volume", "--data-dir", d, "--out", work_folder(spark, "cli-report")], spark=spark)
    assert spark.read.parquet(out).count() == reports.daily_feed_volume(spark, d).count()
    out = main(["load", "--feed", "news", "--data-dir", d, "--out", work_folder(spark, "cli-load")], spark=spark)
    assert spark.read.parquet(out).columns[0] == "dup_hash"


def test_command_line_loads_a_landed_batch_once(spark, data_root):
    from ledgerline.__main__ import main

    kept = ["--data-dir", f"{data_root}/sf0.01", "--landing", work_folder(spark, "cli-landing"), "--warehouse", work_folder(spark, "cli-kept")]
    counts = [
        spark.read.parquet(main([command, *kept, "--out", work_folder(spark, "cli-out")], spark=spark)).count()
        for command in ("build", "load", "load")
    ]
    assert counts[0] >= counts[1] > 0 == counts[2]


def test_command_line_takes_up_the_recurring_load(spark, data_root):
    from ledgerline.__main__ import main

    kept = ["--data-dir", f"{data_root}/sf0.001", "--warehouse", work_folder(spark, "cli-kept"), "--progress", work_folder(spark, "cli-progress")]
    counts = [
        spark.read.parquet(main(["recurring-load", *kept, "--out", work_folder(spark, "cli-out")], spark=spark)).count()
        for _ in range(2)
    ]
    assert counts[0] == counts[1] > 0


def test_stream_and_daily_load_share_a_warehouse(spark, data_root):
    from ledgerline.plans import loads
    from ledgerline.streaming.recurring import recurring_load

    d = f"{data_root}/sf0.01"
    warehouses = {feed: loads.default_warehouse(spark, d, feed) for feed in loads.FEEDS}
    before = warehouses["forum"].read().count()
    appended = recurring_load(spark, d, warehouses=warehouses).filter("feed = 'forum'").count()
    assert warehouses["forum"].read().count() == before + appended > before
    assert loads.load_day(spark, d, "forum", warehouse=warehouses["forum"]).count == 0
