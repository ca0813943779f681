"""Corpus operators against brute force, published libraries, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from urllib.parse import urljoin

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import byte_pairs, context_tree, language, mixing, nearest, quality, secret_scan, simhash, url_filter
from ledgerline.llm.common import read_corpus_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(n, words, seed=1):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(3000)]
    return [" ".join(pick.choice(vocabulary) for _ in range(words)) for _ in range(n)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")


# Near duplicates by fingerprint


def brute_fingerprint(text):
    words = WORDS.findall(text.lower())
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [0, 64])
def test_fingerprint_groups_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)  # 0 sends every pair through the bit neighbours
    texts = random_texts(40, 300)
    texts += [t.replace(" ", "  ", 3) + " tail" for t in texts[:20]] + ["", None]
    prints = [brute_fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    found = simhash.near_duplicate_groups(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(texts) - 2


# Text probability


def test_base_score_and_held_out_gain(spark, data_root):
    docs = read_corpus_table(spark, f"{data_root}/sf0.01", "documents").withColumn("held_out", F.col("doc_id") % 5 == 0)
    found = {r.doc_id: r for r in context_tree.score_texts(docs).collect()}
    tokens = {r.doc_id: WORDS.findall((r.text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))) + [None] for r in docs.collect()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws))
        assert (found[i].n_tokens, found[i].n_known) == (len(ws), sum(w in counts for w in ws))
    uniform = sum(len(r.text.encode()) + 1 for r in docs.filter("held_out and text is not null").collect()) * math.log10(1 / 256)
    assert sum(r.score for r in found.values() if r.held_out) > 0.4 * uniform


def test_equal_words_and_only_those_have_equal_keys():
    texts = [b"", b" a  b\ta", b"ab\x0b\x0cba a", b"\n\n", bytes(range(256)) * 2, b"x" * 5000 + b" " + b"x" * 4999, "é è".encode()] * 30
    keys, sizes = context_tree.token_keys(texts)
    words = [word for text in texts for word in text.split() + [b""]]
    assert sizes.tolist() == [len(text.split()) + 1 for text in texts]
    assert len(set(zip(words, keys.tolist()))) == len(set(words)) == len(set(keys.tolist()))


def test_context_tree_probabilities_sum_to_one():
    keys, _ = context_tree.context_keys([b"abracadabra", b"abba"] * 4)
    context = np.uint64(keys[5] >> np.uint64(8))
    asked = (context << np.uint64(8)) | np.arange(256, dtype=np.uint64)
    distinct, counts = np.unique(np.concatenate((keys, asked)), return_counts=True)
    counts -= np.isin(distinct, asked)
    stem = (distinct >> np.uint64(40) << np.uint64(8)) | (distinct & np.uint64(255))
    top, place = np.unique(stem, return_inverse=True)
    scores = context_tree.log_probabilities(distinct, counts, top, np.bincount(place, counts).astype(np.int64))
    assert (10 ** scores[np.isin(distinct, asked)]).sum() == pytest.approx(1)


# Byte pairs


def test_encoding_equals_library_and_decodes(spark, odd_docs):
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(2)
    noise = ["".join(pick.choice("etaoin ETA\n1!é東") for _ in range(5000)), "".join(pick.choice("abcde") for _ in range(20_000))]
    encoder = byte_pairs.PieceEncoder(ranks)
    for text in noise:
        cut = regex.findall(byte_pairs.SPLIT_PATTERN, text)
        encoder.add(set(cut))
        assert [i for p in cut for i in encoder[p]] == library.encode_ordinary(text)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in byte_pairs.token_digests(odd_docs, ranks).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


# Language


def test_languages_of_held_out_documents(spark, data_root):
    docs = read_corpus_table(spark, f"{data_root}/sf0.1", "documents")
    model = language.train_filter(docs.filter("doc_id % 3 != 1"))
    found = language.identify_languages(docs.filter("doc_id % 3 = 1"), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


# Nearest vectors


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 5)
    monkeypatch.setattr(nearest, "LEAF", 8)
    values = np.random.default_rng(3).integers(-4, 5, (300, 6))  # few values, so many ties
    values[100:160] = values[0]
    rows = [(i, [float(x) / 64 for x in v]) for i, v in enumerate(values)]
    bad = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")])]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>"))
    found = nearest.top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), 7).collect()
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(values[q] @ values[i]), i) for i in range(300) if i != q)[:7]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


# Source mix


def test_mix_meets_targets_and_repeats(spark, data_root):
    docs = read_corpus_table(spark, f"{data_root}/sf0.1", "documents")
    mixed = mixing.mix_sources(docs).cache()
    sources = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(s.taken / s.target - 1) < 0.05 for s in sources)
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    again = mixing.mix_sources(docs.repartition(5))
    assert mixed.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).isEmpty()


# Shared passages


# Quality


def test_quality_counts_and_junk(spark, data_root):
    assert quality.repeated_words(b"a b c d e f g h x a b c d e f g h".split()) == 16
    assert quality.text_counts("A b!\n\nA b!\nc #")[:5] == (6, 8, 1, 1, 0)
    folder = f"{data_root}/sf0.1"
    judged = quality.judge_quality(read_corpus_table(spark, folder, "documents")).join(read_corpus_table(spark, folder, "labels"), "doc_id")
    kept = {r.quality: r.kept for r in judged.filter("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_small_sources_are_measured_against_their_whole_language(spark):
    texts = [(t, "large") for t in random_texts(400, 60)]
    # Made-up junk: every word is shouted.
    texts += [(t.upper().replace(" ", "! ") + "!", "small") for t in random_texts(30, 60, seed=8)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judge_quality(docs).filter("kept").collect()}
    assert len(kept & set(range(400))) > 390 and not kept & set(range(400, 430))


# URLs


def test_blocks_spread_over_redirects(spark):
    rows = [
        (1, "HTTP://WWW.A.com/x#top", '<link rel="canonical" href="https://evil.net/x">'),
        (2, "https://b.example.net/en/1", '<meta http-equiv="refresh" content="0; url=http://www.a.com/x">'),
        (3, "http://c.org/de/q", "<link href=/fr/z rel=canonical>"),
        (4, None, None),
        (5, "nonsense", "<p>"),
        (6, "http://net?x", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()}
    assert found == {
        1: ("www.a.com", "/x", None, "block"),
        2: ("b.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("c.org", "/de/q", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("net", "", None, "allow"),
    }


def test_link_targets_resolve_as_browsers_do(spark):
    bases = ["http://a.org/b/c/d;p?q=1", "http://a.org", "https://a.org/b/"]
    targets = ["g", "./g", "g/", "/g", "//h.org/g", "?y=2", "g?y=/../x", "../g", "../../../g", "..", ".", "../", "https://h.org/x", "g;x=1/../y"]
    rows = spark.createDataFrame([(b, t) for b in bases for t in targets], "base string, target string")
    found = rows.select("base", "target", url_filter.resolve(F.col("base"), F.col("target")).alias("to")).collect()
    assert {(r.base, r.target): r.to for r in found} == {(b, t): urljoin(b, t) for b in bases for t in targets}
    odd = spark.createDataFrame([("http://a.org/", t) for t in ("mailto:a@b.org", "#top")], "base string, target string")
    assert [r[0] for r in odd.select(url_filter.resolve(F.col("base"), F.col("target"))).collect()] == [None, None]


def test_blocks_reach_relative_and_escaped_aliases(spark):
    rows = [
        (1, "http://a.com/dir/one", '<link rel="canonical" href="two?x=1&amp;y=2">'),
        (2, "http://a.com/dir/two?x=1&y=2", '<meta http-equiv="refresh" content="0; url=http://bad.net/">'),
        (3, "http://a.com/dir/two", '<link rel="canonical" href="">'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judge = lambda df: {r.page_id: r.verdict for r in url_filter.judge_urls(df, url_filter.page_links(df)).collect()}
    assert judge(pages) == {1: "block", 2: "block", 3: "allow"}
    assert judge(pages.limit(0)) == {}


# Secrets; every credential here is made up for the test


def test_random_strings_are_secrets_and_names_are_not(spark):
    pick = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [f"see {''.join(pick.choice(letters) for _ in range(32))} here" for _ in range(40)]
    texts += [f"see some-LongNormalName-WithNumber2and3and4 here {i}" for i in range(40)] + ["password: abcdefghijkl AKIA" + "Z" * 14, None]
    docs = docs_of(spark, texts)
    found = secret_scan.find_secrets(docs)
    n = {r.doc_id: len(r.found) for r in found.collect()}
    assert sum(n[i] for i in range(40)) >= 36 and not any(n[i] for i in range(40, 80))
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, found).collect()}
    assert clean[80] == "[secret] [secret]" and clean[81] is None and clean[40] == texts[40]


def made_up_key(seed, length=32):
    """A random string whose p-value is below one half."""
    pick = random.Random(seed)
    while True:
        key = "".join(pick.choice(secret_scan.ENCODINGS["base62"]) for _ in range(length))
        if 0.1 < secret_scan.randomness_p(key, "base62") < 0.4:
            return key


def test_a_single_key_in_a_large_corpus_is_found(spark):
    key = made_up_key(5)
    texts = [f"see someLongNormalNameWithNumber{i}and{i} here" for i in range(2000)] + [f"see {key} here"]
    found = {r.doc_id: r.found for r in secret_scan.find_secrets(docs_of(spark, texts)).collect()}
    assert [tuple(s) for s in found[2000]] == [(4, 3, 36)]
    assert not any(found[i] for i in range(2000))


def test_keys_stand_out_from_identifiers(spark):
    # Identifiers and keys are made up for the test.
    pick = random.Random(11)
    parts = "User Account Order Price Report Daily Search Query Token Config Window Stream Thread Comment Session".split()
    names = ["".join(pick.choice(parts) for _ in range(5)) + str(pick.randrange(10_000)) for _ in range(1500)]
    keys = ["".join(pick.choice(secret_scan.ENCODINGS["base62"]) for _ in range(length)) for length in (24, 32, 40) for _ in range(50)]
    found = secret_scan.find_secrets(docs_of(spark, [f"see {text} here" for text in names + keys])).collect()
    flagged = [r.doc_id for r in found if r.found]
    assert sum(i < 1500 for i in flagged) <= 0.05 * len(flagged)
    assert sum(i >= 1500 for i in flagged) >= 0.9 * len(keys)


def brute_spans(text):
    """Pattern spans by (start, kind order, end), found position by position."""
    patterns = [
        (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
         r"""["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        (r"(AKIA[A-Z0-9]+)", 1, 18),
        (r"([0-9a-f]+)", 1, 16),
    ]
    spans = []
    for kind, (pattern, group, least) in enumerate(patterns):
        at, rule = 0, re.compile(pattern)
        while at < len(text):
            match = rule.match(text, at)
            if match and len(match[group]) >= least:
                spans.append((at, kind, match.end()))
            at = match.end() if match else at + 1
    return sorted(spans)


def test_counts_and_digest_of_patterns_match_brute_force(spark, data_root):
    texts = {r.doc_id: r.text or "" for r in read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect()}
    found = secret_scan.secret_scan(spark, f"{data_root}/sf0.001").collect()
    assert len(found) == len(texts)
    for r in found:
        spans = brute_spans(texts[r.doc_id])
        listed = ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == kind for s in spans) for kind in range(3)]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


@pytest.mark.parametrize("path", ["api-v1/hooks/", "api/v1/services/hooks/incoming/"])
def test_a_key_behind_a_path_is_found(spark, path):
    found = secret_scan.find_secrets(docs_of(spark, [f"see {path}{made_up_key(6)} here"])).first().found
    assert [tuple(s) for s in found] == [(4 + len(path), 3, 36 + len(path))]


# Odd and empty tables


def operators(spark):
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))
    return {
        "simhash": simhash.near_duplicate_groups,
        "probability": lambda d: context_tree.score_texts(d.withColumn("held_out", F.col("doc_id") % 2 == 0)),
        "encode": lambda d: byte_pairs.token_digests(d, ranks),
        "language": lambda d: language.identify_languages(d, language.train_filter(d)),
        "mix": mixing.mix_sources,
        "quality": quality.judge_quality,
        "secrets": secret_scan.find_secrets,
    }


@pytest.mark.parametrize("name", ["simhash", "probability", "encode", "language", "mix", "quality", "secrets"])
def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs, name):
    operator = operators(spark)[name]
    ids = sorted(r.doc_id for r in operator(odd_docs).collect())
    # A repeated row is settled twice in the mix, which looks copies up by id.
    assert sorted(set(ids)) == list(range(10)) and (name == "mix" or len(ids) == 11)
    assert operator(no_docs).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs):
    docs = odd_docs.withColumns({"_id": F.lit(1), "_found": F.lit("clash"), "copies": F.lit(3)})
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, "")
        assert name == "token ids" or found.columns == docs.columns
        ids[name] = sorted(r.doc_id for r in found.select("doc_id").collect())
        assert stage(spark, no_docs, "").count() == 0
    everything = sorted(r.doc_id for r in docs.collect())
    assert ids["secrets"] == ids["token ids"] == everything
    assert ids["near duplicates"] == [0, 3, 4, 4, 7, 8, 9]
    assert 4 in ids["quality rules"] and set(ids["quality rules"]) <= {4, 5, 6}
    assert set(ids["source mix"]) <= set(range(3, 10))


def test_secret_counts_and_digest_match_plain_patterns(spark, data_root):
    """Counts per pattern and the digest of their spans, over all stored documents."""
    patterns = [
        (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    expected = {}
    for row in read_corpus_table(spark, f"{data_root}/odd", "documents").collect():
        spans = [(m.start(), kind, m.end()) for kind, (p, keep) in enumerate(patterns) for m in re.finditer(p, row.text or "", re.A) if keep(m)]
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        counts = Counter(kind for _, kind, _ in spans)
        expected.setdefault(row.doc_id, []).append((counts[0], counts[1], counts[2], hashlib.sha256(listed.encode()).hexdigest()))
    found = {}
    for row in secret_scan.secret_scan(spark, f"{data_root}/odd").collect():
        found.setdefault(row.doc_id, []).append((row.n_assign, row.n_access, row.n_hex, row.base_sha256))
    assert {i: sorted(rows) for i, rows in found.items()} == {i: sorted(rows) for i, rows in expected.items()}
    assert any(row[2] > 1 for rows in found.values() for row in rows)


def test_one_pass_decodes_as_two_do(spark, odd_docs):
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))
    once = byte_pairs.encode_and_decode(odd_docs, ranks).collect()
    twice = byte_pairs.decode(byte_pairs.encode(odd_docs, ranks), ranks).collect()
    assert sorted(once, key=str) == sorted(twice, key=str)
    assert [bytes(r.decoded).decode() for r in once] == [r.text or "" for r in odd_docs.collect()]
