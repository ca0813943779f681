"""Thread search and compared models against plain Python, on made-up threads and on the stored ones."""

from __future__ import annotations

import itertools
import math
import re
import unicodedata
from collections import Counter

import pytest

from ledgerline.plans import discussions
from ledgerline.plans.reports import thread_documents
from ledgerline.session import work_folder

THREADS = "feed string, url string, title string, content string, comments array<struct<c_author:string,c_datetime:string,c_content:string>>"


def made_up(spark):
    comment = lambda *texts: [("a", "t", text) for text in texts]
    rows = [
        ("forum", "1", "AB12 or CD3?", "the AB12는 quiet, XAB12 ab12 AB123 none", comment("CD3", "CD3 again", None)),
        ("forum", "2", None, "AB1", comment("2 AB12", unicodedata.normalize("NFD", "자동차 좋아요"))),
        ("news", "2", "EF99,CD3", "", []),
        ("news", "3", "자동차 quiet Quiet QUIET", "x", comment("")),
    ]
    return spark.createDataFrame(rows, THREADS)


def texts_of(row):
    return [t for t in [row.title, row.content, *(c.c_content for c in row.comments)] if t is not None]


def tokens_of(text):
    found = re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text).lower())
    return [word for word in found if len(word) > 1]


def search_in_python(threads, query):
    docs = {(r.feed, r.url): Counter(t for text in texts_of(r) for t in tokens_of(text)) for r in threads}
    average = sum(sum(d.values()) for d in docs.values()) / len(docs)
    scores = {}
    for token in set(tokens_of(query)):
        df = sum(token in d for d in docs.values())
        for key, d in docs.items():
            if token in d:
                part = math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * 2.2 * d[token] / (d[token] + 0.3 + 0.9 * sum(d.values()) / average)
                scores[key] = scores.get(key, 0) + part
    return sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))[:20]


@pytest.mark.parametrize("stored", [False, True])
def test_search_matches_plain_scores_and_reads_the_index_only(spark, data_root, stored):
    threads = thread_documents(spark, f"{data_root}/sf0.001") if stored else made_up(spark)
    rows = threads.collect()
    common = [w for w, _ in Counter(t for r in rows for text in texts_of(r) for t in tokens_of(text)).most_common(40)]
    queries = ["Quiet 자동차", "nothingness", "", f"{common[0]} {common[-1]} {common[0]}", common[5], common[5]]
    folder = work_folder(spark, "index-test")
    discussions.ThreadIndex(spark, folder).build(threads)
    found = {}
    for r in discussions.thread_search(spark, "/no/such/tables", queries, folder).collect():
        found.setdefault(r.query, {})[r.rank] = ((r.feed, r.url), round(r.score, 9))
    expected = {q: search_in_python(rows, q) for q in queries}
    assert set(found) == {q for q, hits in expected.items() if hits}
    for query, hits in found.items():
        assert [score for _, (_, score) in sorted(hits.items())] == pytest.approx([s for _, s in expected[query]])
        assert sorted(hits) == list(range(1, len(hits) + 1))
    assert discussions.thread_search(spark, "/no/such/tables", [], folder).count() == 0


@pytest.mark.parametrize("stored", [False, True])
def test_model_pairs_match_plain_counting(spark, data_root, stored):
    threads = thread_documents(spark, f"{data_root}/sf0.01") if stored else made_up(spark)
    code = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{1,2}(?![A-Za-z0-9])")
    mentions = [{m for text in texts_of(r) for m in code.findall(text)} for r in threads.collect()]
    each = Counter(m for models in mentions for m in models)
    pairs = Counter(pair for models in mentions for pair in itertools.combinations(sorted(models), 2))
    found = {(r.model_a, r.model_b): (r.threads, r.threads_a, r.threads_b, round(r.lift, 9)) for r in discussions.model_pairs(threads).collect()}
    assert found == {(a, b): (n, each[a], each[b], round(n * len(mentions) / (each[a] * each[b]), 9)) for (a, b), n in pairs.items()}
    if not stored:
        assert set(found) == {("AB12", "CD3"), ("AB1", "AB12"), ("CD3", "EF99")}
