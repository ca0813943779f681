"""Language identification by n-gram filters with one bit per language.

Every language owns the n-grams that make up more than a small share of
its training text.  All sets live in one bit-sliced Bloom filter: a slot holds a
mask of languages, and the masks at an n-gram's slots, and-ed together, name every
language that has it.  A text's n-grams are counted per language this way, the counts are
corrected for the filter's false positives, and the language with the most wins.

An n-gram must reach a set share of its language's n-grams, so a language has at most
``1 / min_share`` of them however large the corpus, which bounds the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import id_remainder, read_corpus_table

N = 4
PROBES = 2
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# Text is read in pieces of so many bytes, which overlap by an n-gram.
PIECE = 1 << 22

# ASCII letters in lower case, bytes of other letters as they are, anything else a space.
_CLASS = np.full(256, 32, np.uint8)
_CLASS[97:123] = np.arange(97, 123)
_CLASS[128:] = np.arange(128, 256)


def ngrams(text: str) -> np.ndarray:
    """The n-grams of ``text`` as integers, in order: runs of bytes with at most one border between words."""
    data = _CLASS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    data = data[np.concatenate(([True], (data[1:] != 32) | (data[:-1] != 32)))].astype(np.uint64)
    if len(data) < N:
        return np.empty(0, np.uint64)
    grams = np.zeros(len(data) - N + 1, np.uint64)
    for at in range(N):
        grams = (grams << np.uint64(8)) | data[at : at + len(grams)]
    return grams


def pieces(text: str) -> Iterator[str]:
    """``text`` in overlapping pieces, so that a very long text needs little memory."""
    for at in range(0, max(len(text), 1), PIECE):
        yield text[max(at - N + 1, 0) : at + PIECE]


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams[:, None] * MULTIPLIERS[:PROBES]) >> np.uint64(64 - bits)


class LanguageFilter:
    """Bit-sliced Bloom filter over the n-grams of several languages."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        largest = max(map(len, grams.values()))
        self.bits = max(10, int(16 * largest).bit_length())
        self.words = np.zeros((-(-len(grams) // 64), 1 << self.bits), np.uint64)
        for i, language in enumerate(self.languages):
            self.words[i // 64][_slots(grams[language].astype(np.uint64), self.bits).ravel()] |= np.uint64(1 << i % 64)
        filled = [np.count_nonzero(self._has(self.words[i // 64], i)) for i in range(len(self.languages))]
        self.false_rate = (np.array(filled) / (1 << self.bits)) ** PROBES

    @staticmethod
    def _has(masks: np.ndarray, language: int) -> np.ndarray:
        return masks & np.uint64(1 << language % 64)

    def shares(self, text: str) -> np.ndarray:
        """For each language, the share of the text's n-grams that it has, corrected for false positives."""
        hits, total = np.zeros(len(self.languages)), 0
        for piece in pieces(text):
            slots = _slots(ngrams(piece), self.bits)
            total += len(slots)
            for at, word in enumerate(self.words):
                masks = np.bitwise_and.reduce(word[slots], axis=1)
                for i in range(64 * at, min(64 * at + 64, len(self.languages))):
                    hits[i] += np.count_nonzero(self._has(masks, i))
        return np.clip((hits / max(total, 1) - self.false_rate) / (1 - self.false_rate), 0, 1)


def train_filter(docs: DataFrame, min_share: float = 1e-5) -> LanguageFilter | None:
    """Learn from all rows of ``docs`` (``text``, ``lang``) that have both; None when there are none."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for piece in pieces(" ".join(texts)):
                    grams, counts = np.unique(ngrams(piece), return_counts=True)
                    yield pa.record_batch(
                        {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts}
                    )

    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    counts = texts.mapInArrow(count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(totals, "lang").filter(F.col("n") >= min_share * F.col("total")).select("lang", "gram").toPandas()
    counts.unpersist()
    return LanguageFilter({lang: rows.to_numpy() for lang, rows in kept.groupby("lang")["gram"]}) if len(kept) else None


def identify_languages(docs: DataFrame, model: LanguageFilter | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    ``score`` is the corrected share of the text's n-grams that the language has.  Texts that are null or have no
    letter are ``und`` with score 0, as is everything without a model.  On a tie the first language in
    code point order wins.  Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(None if model is None else vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ = object.__new__(LanguageFilter)
        filter_.__dict__.update(shared.value or {})
        for batch in batches:
            languages, scores = [], []
            for text, letters in zip(batch["text"].to_pylist(), batch["letters"].to_pylist()):
                if not letters or shared.value is None:
                    languages.append("und")
                    scores.append(0.0)
                    continue
                shares = filter_.shares(text)
                languages.append(filter_.languages[int(shares.argmax())])
                scores.append(float(shares.max()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": languages, "score": pa.array(scores, pa.float64())})

    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of the labelled ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_filter(docs.filter(id_remainder(F.col("doc_id"), 3) != 1))
    held_out = (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out")
    return identify_languages(docs, model).select("doc_id", held_out, "lang_pred", "score")
