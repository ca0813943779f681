"""Scalar functions, the load's edge rows, and the three warehouse stores."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.functions import batch_key, dedup_text, dup_hash, last_segment, parse_display_time, remove_newlines, row_digest, strip_space
from ledgerline.plans.loads import load_rows
from ledgerline.schemas import BATCH, WAREHOUSE
from ledgerline.session import work_folder
from ledgerline.sources.batches import read_batch, read_url_list, write_batch, write_url_list
from ledgerline.sources.warehouse import JdbcWarehouse, ParquetWarehouse, TableWarehouse


def one(spark, expr, *values, schema="a string, b string, c string"):
    row = spark.createDataFrame([values], schema).select(expr.alias("x")).first()
    return row["x"]


def test_hash_and_text_scalars(spark):
    h = dup_hash(dedup_text("a", "b", "c"))
    assert one(spark, h, "a", "b", "c") == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert one(spark, h, "제목", "본문", "댓글") == "dedbd6a5d652006dcfed5610838080a5b9d5b57cb93460488705206c7340fbd9"
    assert one(spark, dedup_text("a", "b", "c"), "a", None, "b") is None
    assert one(spark, remove_newlines("a"), "a\r\nb", "", "") == "a\rb"
    assert one(spark, last_segment("a"), "a|b| c ", "", "") == " c "
    assert one(spark, last_segment("a"), "abc", "", "") == "abc"
    assert one(spark, last_segment("a"), "abc|", "", "") == ""
    assert one(spark, strip_space("a"), "\t a b 　\n\x1c", "", "") == "a b"
    d = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
    assert d.select(batch_key("d", 1)).first()[0] == "20240229"


def test_row_digest_keeps_nulls_and_borders_apart(spark):
    rows = [("a", "b", "c"), ("ab", "", "c"), ("a", 'b","c', ""), ("a", None, "c"), ("a", "null", "c"), ("a", "", "c"), (None, "a", "c")]
    digests = spark.createDataFrame(rows + rows, "a string, b string, c string").select(row_digest("a", "b", "c")).distinct()
    assert digests.count() == len(rows)


@pytest.mark.parametrize(
    "feed, field, text, expected",
    [
        ("forum", "datetime", " 2024.01.11 15:55 ", dt.datetime(2024, 1, 11, 6, 55)),
        ("forum", "c_datetime", "24.01.12 01:02", dt.datetime(2024, 1, 11, 16, 2)),
        ("news", "datetime", "2024.03.16. 오전 8:02", dt.datetime(2024, 3, 15, 23, 2)),
        ("news", "datetime", "2024.03.16. 오후 12:05", dt.datetime(2024, 3, 16, 3, 5)),
        ("news", "datetime", "2024.03.16. 오전 12:05", dt.datetime(2024, 3, 15, 15, 5)),
        ("news", "c_datetime", "2024.03.17. 22:55", dt.datetime(2024, 3, 17, 13, 55)),
        ("forum", "datetime", "2024.02.30 10:00", None),
        ("forum", "datetime", "2024.1.11 15:55", None),
        ("news", "datetime", "2024.03.16. 오전 13:05", None),
        ("news", "c_datetime", "２024.03.17. 22:55", None),
    ],
)
def test_display_time_parse(spark, feed, field, text, expected):
    df = spark.createDataFrame([(feed, text)], "feed string, t string")
    assert df.select(parse_display_time("feed", field, "t")).first()[0] == expected


# The load's edge rows: history holds ('t', 'b', 'old'); the first load appends 4, the next 0.
EDGE_ROWS = [
    ("t", "u", "d", "b", "a", "x", "old"),
    ("t", "u", "d", "b", "a", "x", "new"),
    ("t", "u", "d", "b", "z", "x", "new"),
    ("t", "u", "d", "b", "z", "x", "old"),
    ("tb", "u", "d", "", "a", "x", "old"),
    ("t", "u", "d", "b", "a", "x", ""),
    ("t", "u", "d", "b", "a", "x", None),
    ("t", "u", "d", "b", None, "x", "x"),
    ("t", "u", "d", "b2", "a", "x", "old"),
]


def _seed_history(spark, path):
    hist = spark.createDataFrame([("t", "u", "d", "b", "a", "x", "old")], BATCH)
    hist = hist.select(dup_hash(dedup_text("title", "content", "c_content")).alias("dup_hash"), "*", dedup_text("title", "content", "c_content").alias("concatenated"))
    hist.select(*WAREHOUSE.fieldNames()).write.parquet(path)


def _check_edge_load(spark, wh):
    batch = spark.createDataFrame(EDGE_ROWS, BATCH)
    first = load_rows(batch, wh)
    assert first.count == 4
    assert sorted((r["c_author"], r["content"], r["c_content"]) for r in first.rows.collect()) == sorted(
        [("a", "b", "new"), ("z", "b", "new"), ("a", "b", ""), ("a", "b2", "old")]
    )
    assert load_rows(batch, wh).count == 0


def test_parquet_warehouse_edge_rows(spark):
    root = work_folder(spark, "test-wh")
    _seed_history(spark, f"{root}/seed")
    _check_edge_load(spark, ParquetWarehouse(spark, root, [f"{root}/seed"]))


def test_missing_warehouse_is_empty_history(spark):
    wh = ParquetWarehouse(spark, work_folder(spark, "empty-wh"), [work_folder(spark, "nothing-here")])
    assert wh.read().count() == 0
    batch = spark.createDataFrame(EDGE_ROWS, BATCH)
    assert load_rows(batch, wh).count == 7


def test_table_warehouse_bucketed(spark):
    wh = TableWarehouse(spark, "edge_history", buckets=4)
    root = work_folder(spark, "seed")
    _seed_history(spark, root)
    wh.append(spark.read.schema(WAREHOUSE).parquet(root))
    _check_edge_load(spark, wh)
    assert spark.table("edge_history").count() == 5


def test_jdbc_warehouse_in_memory_derby(spark):
    wh = JdbcWarehouse(spark, "jdbc:derby:memory:edgewh;create=true", "EDGE_HISTORY", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert wh.read().count() == 0
    root = work_folder(spark, "seed")
    _seed_history(spark, root)
    wh.append(spark.read.schema(WAREHOUSE).parquet(root))
    _check_edge_load(spark, wh)
    assert wh.read().count() == 5
    # A made-up row with a malformed key still reads back through the split read.
    odd = spark.createDataFrame([("X-not-a-hash", "t", "u", "d", "b", "a", "x", "q", "tbq")], WAREHOUSE)
    odd.write.mode("append").jdbc(wh.url, wh.table, properties=wh.properties)
    assert wh.read().count() == 6


def test_batch_and_url_list_round_trips(spark):
    root = work_folder(spark, "landing")
    batch = spark.createDataFrame(EDGE_ROWS, BATCH)
    write_batch(batch, root, "forum", "20240217")
    back = read_batch(spark, root, "forum", "20240217")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(EDGE_ROWS, key=str)
    write_batch(batch.limit(2), root, "forum", "20240217")
    assert read_batch(spark, root, "forum", "20240217").count() == 2
    with pytest.raises(FileNotFoundError):
        read_batch(spark, root, "forum", "20240218")
    urls = spark.createDataFrame([("https://x/1?a=1&b=\"q\"",), ("https://x/1?a=1&b=\"q\"",), ("u,2",)], "url string")
    write_url_list(urls, root + "/urls", "forum", "20240217")
    assert sorted(r["url"] for r in read_url_list(spark, root + "/urls", "forum", "20240217").collect()) == sorted(
        r["url"] for r in urls.collect()
    )


def test_scale_conf_sizes_partitions():
    from ledgerline.session import scale_conf

    conf = scale_conf(100 * 2**40)
    assert conf["spark.sql.shuffle.partitions"] == str(100 * 2**40 // (256 * 2**20))
    assert scale_conf(10, cores=8)["spark.sql.shuffle.partitions"] == "16"
