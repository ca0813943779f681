"""Sketch error bounds, exact similarity against brute force, and restart-safe streams."""

from __future__ import annotations

import math
import os
import re
import shutil
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import sketches, similarity
from ledgerline.plans.loads import latest_batches
from ledgerline.plans.reports import current_posts
from ledgerline.session import work_folder
from ledgerline.streaming.activity import PostActivity
from ledgerline.streaming.recurring import RECURRING_LOAD_SQL, RecurringLoad
from tests.oracle import assert_same, duck

SUBS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sub", SUBS)
def test_approx_daily_authors_bound(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    exact = {
        (f, k): (n, a)
        for f, k, n, a in duck(d).sql(
            "WITH m AS (SELECT feed, batch_key, max(landed_at) AS l FROM daily_batches GROUP BY ALL) "
            "SELECT b.feed, b.batch_key, count(*), count(DISTINCT c_author) FROM daily_batches b JOIN m "
            "ON b.feed = m.feed AND b.batch_key = m.batch_key AND b.landed_at = m.l GROUP BY ALL"
        ).fetchall()
    }
    got = {(r["feed"], r["batch_key"]): (r["rows"], r["authors"]) for r in sketches.approx_daily_authors(spark, d).collect()}
    assert got.keys() == exact.keys()
    for key, (n, a) in exact.items():
        assert got[key][0] == n
        assert got[key][1] == a if a < 100 else abs(got[key][1] - a) <= 0.05 * a


@pytest.mark.parametrize("sub", SUBS)
def test_approx_quantiles_rank_bound(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    lengths = defaultdict(list)
    for f, k, n in duck(d).sql(
        "WITH m AS (SELECT feed, batch_key, max(landed_at) AS l FROM daily_batches GROUP BY ALL) "
        "SELECT b.feed, b.batch_key, length(c_content) FROM daily_batches b JOIN m "
        "ON b.feed = m.feed AND b.batch_key = m.batch_key AND b.landed_at = m.l WHERE c_content IS NOT NULL"
    ).fetchall():
        lengths[(f, k)].append(n)
    for r in sketches.approx_comment_length_quantiles(spark, d).collect():
        vals = sorted(lengths[(r["feed"], r["batch_key"])])
        n = len(vals)
        assert r["n"] == n
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[name]
            assert v in vals
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("sub", SUBS)
def test_heavy_hitters_bounds(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    counts = Counter()
    totals = Counter()
    for f, a, n in duck(d).sql("SELECT feed, c_author, count(*) FROM daily_batches WHERE c_author IS NOT NULL GROUP BY ALL").fetchall():
        counts[(f, a)] = n
        totals[f] += n
    got = {(r["feed"], r["c_author"]): r["rows"] for r in sketches.approx_top_authors(spark, d).collect()}
    for (f, a), n in counts.items():
        if n > 0.005 * totals[f]:
            assert (f, a) in got
    for key, est in got.items():
        true = counts[key]
        assert true >= 0.0025 * totals[key[0]]
        assert true - 0.0025 * totals[key[0]] <= est <= true


def test_heavy_hitters_small_counters_keep_bounds(spark):
    # A skewed made-up author column: one author holds a third of all rows.
    rows = [("forum", "hot")] * 3000 + [("forum", f"a{i % 700}") for i in range(6000)]
    df = spark.createDataFrame(rows, "feed string, c_author string").repartition(8)
    got = {r["c_author"]: r["rows"] for r in sketches.heavy_hitters(df, k=20).collect()}
    assert 3000 - 2 * 9000 / 21 <= got["hot"] <= 3000


def _tokens(text):
    text = unicodedata.normalize("NFC", text)
    return [t for t in re.split(r"[\s\x1c-\x1f" + "".join(map(re.escape, _PUNCT)) + r"]+", text) if t]


_PUNCT = sorted({chr(c) for c in range(0x10000) if unicodedata.category(chr(c)).startswith("P")})


def _brute_pairs(posts, threshold):
    sets = {}
    for feed, url, content in posts:
        toks = _tokens(content)
        if len(toks) >= 10:
            sets[(feed, url)] = {"\u0001".join(toks[i : i + 3]) for i in range(len(toks) - 2)}
    keys = sorted(sets)
    out = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= threshold:
                out[(a, b)] = j
    return keys, out


def _made_up_posts():
    # Made-up bodies: a base text, a near copy, an exact copy and an unrelated one.
    base = " ".join(f"w{i}" for i in range(60))
    near = base.replace("w30", "x30")
    other = " ".join(f"v{i}" for i in range(40))
    return [("forum", "u1", base), ("forum", "u2", near), ("news", "u3", base), ("news", "u4", other), ("forum", "u5", "short text")]


def test_near_duplicates_match_brute_force(spark, data_root):
    for posts in [_made_up_posts(), [tuple(r) for r in current_posts(latest_batches(spark, f"{data_root}/sf0.01")).select("feed", "url", "content").collect()]]:
        df = spark.createDataFrame(posts, "feed string, url string, content string")
        _, expected = _brute_pairs(posts, 0.9)
        got = {((r[0], r[1]), (r[2], r[3])): r[4] for r in similarity.near_duplicates(df).collect()}
        assert got.keys() == expected.keys()
        for k, v in expected.items():
            assert math.isclose(got[k], v, abs_tol=1e-9)


def test_clusters_match_brute_force(spark):
    posts = _made_up_posts()
    df = spark.createDataFrame(posts, "feed string, url string, content string")
    got = {(r["feed"], r["url"]): (r["cluster_feed"], r["cluster_url"], r["size"]) for r in similarity.copy_clusters(df).collect()}
    assert got == {
        ("forum", "u1"): ("forum", "u1", 3),
        ("forum", "u2"): ("forum", "u1", 3),
        ("news", "u3"): ("forum", "u1", 3),
    }


def test_co_comment_groups_transitive(spark):
    # Made-up comment rows: a-b share 3 posts, b-c share 3 posts, d shares only 2 with a.
    rows = []
    for u in ["p1", "p2", "p3"]:
        rows += [("forum", u, "a"), ("forum", u, "b")]
    for u in ["p4", "p5", "p6"]:
        rows += [("forum", u, "b"), ("forum", u, "c")]
    rows += [("forum", "p1", "d"), ("forum", "p2", "d")]
    df = spark.createDataFrame(rows, "feed string, url string, c_author string")
    got = {(r["c_author"], r["group_author"], r["size"]) for r in similarity.co_comment_groups(df).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3)}


def test_recurring_load_restart_and_new_landings(spark, data_root):
    src = f"{data_root}/sf0.01"
    folder = work_folder(spark, "landing-folder").removeprefix("file:")
    batches = spark.read.parquet(f"{src}/daily_batches.parquet")
    keys = sorted(r[0] for r in batches.select("landed_at").distinct().collect())
    cut = keys[len(keys) // 2]
    batches.filter(F.col("landed_at") < cut).coalesce(1).write.parquet(f"{folder}/landings")
    seeds = {f: f"{src}/{f}_history.parquet" for f in ("forum", "news")}
    root = work_folder(spark, "recurring")
    job = RecurringLoad(spark, root, seeds)
    job.run(f"{folder}/landings")
    first = job.appended().count()
    job.run(f"{folder}/landings")
    assert job.appended().count() == first
    batches.filter(F.col("landed_at") >= cut).coalesce(1).write.parquet(f"{folder}/later")
    for name in os.listdir(f"{folder}/later"):
        if name.endswith(".parquet"):
            shutil.copy(f"{folder}/later/{name}", f"{folder}/landings/later-{name}")
    RecurringLoad(spark, root, seeds).run(f"{folder}/landings")
    # Landings arrived in landed_at order over the two runs, so the result equals one pass.
    assert_same(job.appended(), duck(src), RECURRING_LOAD_SQL)


def test_post_activity_restart_does_not_double_count(spark, data_root):
    src = f"{data_root}/sf0.01"
    root = work_folder(spark, "activity")
    job = PostActivity(spark, root)
    job.run(src, "daily_batches.parquet")
    before = sorted(map(tuple, job.totals().collect()), key=str)
    job.run(src, "daily_batches.parquet")
    assert sorted(map(tuple, job.totals().collect()), key=str) == before


def test_recurring_load_one_file_per_micro_batch_and_replay(spark, data_root):
    src = f"{data_root}/sf0.01"
    folder = work_folder(spark, "landing-files").removeprefix("file:")
    batches = spark.read.parquet(f"{src}/daily_batches.parquet")
    times = sorted(r[0] for r in batches.select("landed_at").distinct().collect())
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], None]
    for i in range(3):
        part = batches.filter(F.col("landed_at") >= cuts[i])
        if cuts[i + 1] is not None:
            part = part.filter(F.col("landed_at") < cuts[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        for name in os.listdir(f"{folder}/tmp{i}"):
            if name.endswith(".parquet"):
                os.makedirs(f"{folder}/landings", exist_ok=True)
                shutil.copy(f"{folder}/tmp{i}/{name}", f"{folder}/landings/{i}-{name}")
    seeds = {f: f"{src}/{f}_history.parquet" for f in ("forum", "news")}
    job = RecurringLoad(spark, work_folder(spark, "recurring-files"), seeds)
    for i in range(3):
        job.run(f"{folder}/landings", f"{i}-*")
    assert_same(job.appended(), duck(src), RECURRING_LOAD_SQL)
    # Replaying the last micro-batch (as after a crash before its offset was committed) changes nothing.
    last = batches.filter(F.col("landed_at") >= cuts[2])
    job.load_micro_batch(last, 2)
    assert_same(job.appended(), duck(src), RECURRING_LOAD_SQL)


def test_post_activity_replay_is_idempotent(spark, data_root):
    src = f"{data_root}/sf0.01"
    batches = spark.read.parquet(f"{src}/daily_batches.parquet")
    job = PostActivity(spark, work_folder(spark, "activity-replay"), threshold=5)
    job.process(batches, 0)
    totals, alerts = sorted(map(tuple, job.totals().collect()), key=str), sorted(map(tuple, job.alerts().collect()), key=str)
    job.process(batches, 0)
    assert sorted(map(tuple, job.totals().collect()), key=str) == totals
    assert sorted(map(tuple, job.alerts().collect()), key=str) == alerts
    assert alerts
