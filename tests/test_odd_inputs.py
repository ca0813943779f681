"""Folder tables, landings split over files, odd markup, URLs with edge spaces, long chains.  All rows are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.operators.html import parse_html, select_first, visible_text
from ledgerline.plans.sketches import approx_daily_authors
from ledgerline.session import work_folder
from ledgerline.sources.batches import read_url_list, write_url_list
from ledgerline.streaming.activity import PostActivity, stream_first_seen_authors, stream_hot_thread_alerts, stream_post_activity
from ledgerline.streaming.recurring import RecurringLoad, recurring_load


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def folder_copy(spark, data_root, n_files):
    """The tables that streams read, with the batches as a folder of ``n_files`` files."""
    target = work_folder(spark, "tables")
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/daily_batches.parquet").repartition(n_files).write.parquet(f"{target}/daily_batches.parquet")
    for name in ("forum_history", "news_history"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return source, target


def test_streams_read_file_and_folder_tables_alike(spark, data_root):
    one_file, folder = folder_copy(spark, data_root, 3)
    for query in (recurring_load, stream_post_activity, stream_hot_thread_alerts, stream_first_seen_authors):
        expected = rows(query(spark, one_file))
        # No thread of these small tables is hot; the alert test below has rows of its own.
        assert expected or query is stream_hot_thread_alerts
        assert rows(query(spark, folder)) == expected, query.__name__


BATCH = "batch_key string, feed string, landed_at timestamp, title string, url string, datetime string, content string, c_author string, c_datetime string, c_content string"


def split_landing(spark, n):
    """One landing of ``n`` equal rows, every row in a file of its own."""
    folder = work_folder(spark, "split-landing")
    df = spark.createDataFrame([("20240101", "forum", None, "t", "u", "d", "c", "a", "e", "x")] * n, BATCH)
    df.withColumn("landed_at", F.lit("2024-01-02 00:00:00").cast("timestamp")).repartition(n).write.parquet(folder)
    return folder


def test_copies_in_a_landing_split_over_files_all_stay(spark):
    job = RecurringLoad(spark, work_folder(spark, "recurring"), {})
    folder = split_landing(spark, 2)
    for i in range(2):
        job.run(folder, f"part-0000{i}*")
    assert job.appended().count() == 2


def test_alerts_count_the_whole_landing(spark):
    job = PostActivity(spark, work_folder(spark, "alerts"), threshold=3)
    for batch in range(2):
        part = spark.read.schema(BATCH).parquet(split_landing(spark, 3))
        job.process(part, batch)
    assert [(r.rows, r.share) for r in job.alerts().collect()] == [(6, 1.0)]
    # Raised once, by the files that brought the landing over the threshold.
    assert [(r.rows, r.batch) for r in job.emitted().collect()] == [(3, 0)]


def test_unknown_marked_section_keeps_the_page():
    page = parse_html("<div><![foo[ x ]]><p class='t'>kept</p></div>")
    assert visible_text(select_first(page, "p.t")).strip() == "kept"


def test_url_list_keeps_spaces_and_quotes(spark):
    urls = [" http://a.test/x ", 'http://a.test/"q"', "http://a.test/,y"]
    root = work_folder(spark, "urls")
    write_url_list(spark.createDataFrame([(u,) for u in urls], "url string"), root, "forum", "20240101")
    assert sorted(r.url for r in read_url_list(spark, root, "forum", "20240101").collect()) == sorted(urls)


def test_long_chain_is_one_component(spark):
    names = list(range(300))
    random.Random(5).shuffle(names)
    edges = spark.createDataFrame([*zip(names, names[1:]), (900, 900)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(names, 0), 900: 900}


def test_empty_author_names_count(spark):
    folder = work_folder(spark, "authors")
    rows_ = [("20240101", "forum", None, "t", "u", "d", "c", a, "e", "x") for a in ("", "", "b", None)]
    df = spark.createDataFrame(rows_, BATCH).withColumn("landed_at", F.lit("2024-01-02 00:00:00").cast("timestamp"))
    df.write.parquet(f"{folder}/daily_batches.parquet")
    assert [r.authors for r in approx_daily_authors(spark, folder).collect()] == [2]
