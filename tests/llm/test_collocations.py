"""Collocation mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import collocations

DOCS = "doc_id long, text string, lang string"


def count_in_python(rows, max_words):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def mine_in_python(rows, max_words, minimum):
    counts, totals = count_in_python(rows, max_words)
    found = set()
    for lang, phrases in counts.items():
        candidates = {p: a for p, a in phrases.items() if len(p) > 1 and a >= minimum}
        inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
        for phrase, a in candidates.items():
            if any(len(p) > len(phrase) and f >= a and inside(phrase, p) for p, f in candidates.items()):
                continue
            cuts = [(phrases[phrase[:k]], phrases[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.add((lang, " ".join(phrase), a, l, r, totals[lang], score))
    return found


def made_up_rows():
    """Few words with very uneven use, odd gaps and breaks, and a phrase that always comes whole."""
    pick = random.Random(5)
    words = ["a", "of", "Été", "x-1", "東京", "Zoo", "the", "long" * 50]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \x0b"]
    rows = []
    for i in range(120):
        text = "".join(pick.choices(words, [9, 7, 3, 2, 2, 1, 8, 1])[0] + pick.choice(gaps) for _ in range(pick.randint(0, 60)))
        rows.append((i, text + " as soon as possible", pick.choice(["en", "fr", None])))
    return rows + rows[:5] + [(900, None, "en"), (901, "", "de"), (902, " \t\n", "en"), (903, "a " * 30_000, "fr"), (None, "a of the", None)]


def test_collocations_match_plain_counting(spark):
    rows = made_up_rows()
    found = collocations.mine_collocations(spark.createDataFrame(rows, DOCS), max_words=4, minimum=10)
    assert {tuple(r) for r in found.collect()} == mine_in_python(rows, 4, 10)


@pytest.mark.parametrize("bits", [64, 2, 0])
def test_colliding_fingerprints_change_no_count(monkeypatch, bits):
    exact = collocations.Polynomial.fingerprints
    monkeypatch.setattr(collocations.Polynomial, "fingerprints", lambda *args: exact(*args) & np.uint64((1 << bits) - 1))
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 5000)
    rows = made_up_rows()
    found = Counter()
    for block in collocations._blocks(iter([to_batch(rows)])):
        for size, starts, times in block.counted(range(1, 4), collocations.FrequentMap()):
            for start, n in zip(starts, times):
                found[block.names[block.lang[start]].decode(), tuple(block.written(start, size).decode().split(" "))] += n
    plain, _ = count_in_python(rows, 3)
    assert found == Counter({(lang, phrase): n for lang, phrases in plain.items() for phrase, n in phrases.items()})


def test_moved_letters_change_the_fingerprint():
    (block,) = collocations._blocks(iter([to_batch([(0, "the and\nthed an\nth eand", "en")])]))
    starts = np.array([0, 2, 4])
    assert len(set(block.phrases(2, starts).tolist())) == len(set(block.checks(2, starts).tolist())) == 3


def to_batch(rows):
    import pyarrow as pa

    return pa.record_batch({"text": pa.array([r[1] for r in rows], pa.string()), "lang": [r[2] or "und" for r in rows], "row": range(len(rows))})


def test_long_spans_have_the_fingerprint_of_short_ones(monkeypatch):
    letters = np.frombuffer(b"abcabc" * 50, np.uint8)
    starts = np.arange(0, 290, 3)
    monkeypatch.setattr(collocations, "STEP", 7)
    found = collocations.Polynomial(12345).fingerprints(letters, starts, starts + 9)
    assert len(set(found.tolist())) == 1
    assert found[0] == sum((letter + 1) * pow(12345, i) for i, letter in enumerate(b"abcabcabc")) % (1 << 64)


def test_no_texts_and_clashing_columns(spark, no_docs, odd_docs):
    assert collocations.mine_collocations(no_docs).count() == 0
    found = collocations.mine_collocations(odd_docs.withColumnsRenamed({"source": "phrase", "n_chars": "f"}), minimum=1000)
    # A run of one word holds each shorter phrase once more than the next longer one, so none covers another.
    assert {r.phrase: r.a for r in found.collect()} == {" ".join(["long"] * size): 60_001 - size for size in range(2, 6)}
