"""Property tests: the thread join equals pandas' merge, trimming equals str.strip, loads are idempotent."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions import strip_space
from ledgerline.operators.dedup import keyed_batch, new_rows
from ledgerline.operators.threads import assemble_threads
from ledgerline.plans.loads import load_rows
from ledgerline.schemas import BATCH, CONTENT_COLUMNS, POST, WAREHOUSE_COLUMNS
from ledgerline.session import work_folder
from ledgerline.sources.warehouse import ParquetWarehouse

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

small_text = st.one_of(st.none(), st.sampled_from(["", "a", "b", "ab", "가"]))
post = st.tuples(small_text, small_text, small_text, small_text)
comment = st.tuples(small_text, small_text, small_text, small_text, small_text, small_text, small_text)


@SETTINGS
@given(posts=st.lists(post, max_size=6), comments=st.lists(comment, max_size=8))
def test_thread_join_matches_pandas_merge(spark, posts, comments):
    p = spark.createDataFrame(posts, POST)
    c = spark.createDataFrame(comments, BATCH)
    got = Counter(tuple(r) for r in assemble_threads(p, c).collect())
    pp = pd.DataFrame(posts, columns=POST.fieldNames(), dtype=object)
    cc = pd.DataFrame(comments, columns=CONTENT_COLUMNS, dtype=object)
    merged = pp.merge(cc, how="inner", on=POST.fieldNames())[CONTENT_COLUMNS]
    want = Counter(tuple(None if v is None or v != v else v for v in row) for row in merged.itertuples(index=False))
    assert got == want


# Made-up strings drawn from spaces, separators and letters.
edge_text = st.text(alphabet=st.sampled_from(list(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　ab가")), max_size=12)


@SETTINGS
@given(values=st.lists(edge_text, min_size=1, max_size=10))
def test_strip_space_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_space("s")).collect()]
    assert got == [v.strip() for v in values]


batch_row = st.tuples(
    st.sampled_from(["t", "tb", None]), st.just("u"), st.just("d"), st.sampled_from(["", "b", "b2"]),
    st.sampled_from(["a", "z", None]), st.just("x"), st.sampled_from(["", "old", "new", None]),
)


@SETTINGS
@given(rows=st.lists(batch_row, max_size=10), parts=st.integers(min_value=1, max_value=5))
def test_load_twice_appends_nothing_and_never_a_known_hash(spark, rows, parts):
    wh = ParquetWarehouse(spark, work_folder(spark, "prop-wh"))
    seed = spark.createDataFrame(rows[: len(rows) // 2], BATCH)
    load_rows(seed, wh)
    known = {r[0] for r in wh.hashes().collect()}
    batch = spark.createDataFrame(rows, BATCH).repartition(parts)
    first = load_rows(batch, wh)
    assert not ({r["dup_hash"] for r in first.rows.collect()} & known)
    assert load_rows(batch, wh).count == 0
    expected = Counter(tuple(r) for r in new_rows(keyed_batch(spark.createDataFrame(rows, BATCH)), spark.createDataFrame([(h,) for h in known], "dup_hash string")).select(*WAREHOUSE_COLUMNS).collect())
    assert Counter(tuple(r) for r in first.rows.collect()) == expected


def test_union_links_keeps_duplicates(spark):
    from ledgerline.operators.threads import union_links

    a = spark.createDataFrame([("u1",), ("u2",)], "url string")
    b = spark.createDataFrame([("u1",)], "url string")
    assert Counter(r["url"] for r in union_links(a, b, b).collect()) == Counter({"u1": 3, "u2": 1})
