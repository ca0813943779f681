"""Phrases whose words occur together more often than chance, mined from whole texts.

Texts are cut into pieces at punctuation and line ends, and every phrase of up to ``max_words`` words inside a
piece is counted, overlaps included.  Phrases travel as Rabin-Karp fingerprints: prefix sums of a polynomial
over the bytes give every word its fingerprint, prefix sums over those give every phrase its own, each in a few numpy
steps for a whole block of texts.

A phrase is at most as frequent as any phrase inside it.  So words are counted first, then pairs of frequent
words, then longer phrases made of frequent pairs; what cannot be frequent is never shuffled.  The frequent
fingerprints reach the tasks as a bitmap of fixed size.  A wrong hit there costs a row and changes no result.

Fingerprints may collide, so equal ones are checked.  Within a block all occurrences are compared with the text of the
first, word by word and byte by byte, and one that differs is counted apart.  Between blocks a second fingerprint, of
another polynomial, goes with the first: phrases count as one if all 80 bits agree.

With its count, a fingerprint carries a pointer to one of its occurrences.  The last pass over the texts writes out the phrase
at each pointer, so text is materialised for frequent phrases only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import UPPER, read_corpus_table, staged

# Bytes that end a piece: . , ; : ! ? and the line breaks 0x0A to 0x0D; space and tab part words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Lower-case letters, one byte for every break and one for every gap between words.
TABLE = bytes.maketrans(UPPER.encode() + BREAKS + b"\t", UPPER.lower().encode() + b"\n" * len(BREAKS) + b" ")

# Bytes of text that are counted together, and letters whose powers are kept.
BLOCK_BYTES = 8 << 20
STEP = 1 << 20
# Bits of the map of frequent fingerprints: 8 MB, whatever the input.
MAP_BITS = 26

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
WRAP = 1 << 64


class Polynomial:
    """Rabin-Karp fingerprints modulo 2^64: letters weigh ascending powers of an odd ``base``."""

    def __init__(self, base: int):
        self.base = base
        self.powers, self.inverse = (np.full(STEP, value, np.uint64) for value in (base, pow(base, -1, WRAP)))
        for powers in (self.powers, self.inverse):
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)

    def fingerprints(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of every ``letters[start:end]``; both bounds ascend.

        Prefix sums run over ``STEP`` letters at a time, so memory does not depend on how long the spans are.
        """
        first, last, shift = (np.zeros(len(starts), np.uint64) for _ in range(3))
        total = np.zeros(1, np.uint64)
        for at in range(0, len(letters) + 1, STEP):
            part = letters[at : at + STEP].astype(np.uint64) + np.uint64(1)
            scaled = np.cumsum(part * self.powers[: len(part)]) * np.uint64(pow(self.base, at, WRAP))
            sums = np.concatenate((total, total + scaled))
            begin, stop = np.searchsorted(starts, (at, at + STEP))
            inside = starts[begin:stop] - at
            first[begin:stop] = sums[inside]
            shift[begin:stop] = self.inverse[inside] * np.uint64(pow(self.base, -at, WRAP))
            begin, stop = np.searchsorted(ends, (at, at + STEP))
            last[begin:stop] = sums[ends[begin:stop] - at]
            total = sums[-1:]
        return (last - first) * shift


def _mixed(keys: np.ndarray) -> np.ndarray:
    """``keys`` with all bits spread: the low bits of a product depend on low bits only."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


class Block:
    """The words of some texts, each with its language, piece, place and fingerprints.

    ``rows`` holds a number for each text that another pass finds again.
    """

    def __init__(self, texts: list[bytes], langs: list[str], rows: list[int], polynomials: tuple[Polynomial, Polynomial]):
        self.text, self.polynomials = b"\n".join([b"", *texts, b""]).translate(TABLE), polynomials
        self.letters = np.frombuffer(self.text, np.uint8)
        word = (self.letters != 10) & (self.letters != 32)
        edges = np.flatnonzero(word[1:] != word[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(self.letters == 10), self.starts)
        self.names, codes = np.unique(np.array([lang.encode() for lang in langs], object), return_inverse=True)
        source = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), self.starts)
        self.lang = codes[source]
        self.place = np.array(rows, np.int64).view(np.uint64)[source] + np.arange(len(source), dtype=np.uint64)
        self.place -= np.searchsorted(source, source).astype(np.uint64)
        # Mixed, or a letter moved from one word to the next would leave a phrase's polynomial as it is.
        self.words, self.check = (_mixed(p.fingerprints(self.letters, self.starts, self.ends)) for p in polynomials)
        flat = np.frombuffer(b"\n".join([b"", *self.names]) + b"\n", np.uint8)
        bounds = np.cumsum([1] + [len(name) + 1 for name in self.names])
        self.seeds = polynomials[0].fingerprints(flat, bounds[:-1], bounds[1:] - 1)

    def phrases(self, size: int, at: np.ndarray) -> np.ndarray:
        """Keys of the phrases of ``size`` words that start at the words ``at``, which ascend; other languages have other keys."""
        own = self.polynomials[0].fingerprints(self.words, at, at + size)
        return _mixed(_mixed(own) + self.seeds[self.lang[at]] * np.uint64(2) + np.uint64(size)).view(np.int64)

    def checks(self, size: int, at: np.ndarray) -> np.ndarray:
        """Second fingerprints of the same phrases, 16 bits each."""
        own = _mixed(self.polynomials[1].fingerprints(self.check, at, at + size))
        return (own >> np.uint64(48)).astype(np.uint16).view(np.int16)

    def places(self, size: int, at: np.ndarray) -> np.ndarray:
        """Pointers to the phrases of ``size`` words at ``at``, the same in every pass: 32 bits, which few occurrences share."""
        return (_mixed(self.place[at] * np.uint64(BASES[1]) + np.uint64(size)) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def candidates(self, max_words: int, known: FrequentMap) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size: the words that start a phrase whose parts ``known`` calls frequent, and the phrases' keys."""
        fits = np.ones(len(self.starts), bool)
        for size in range(1, max_words + 1):
            if size > 1:
                fits = fits[:-1] & fits[1:] & (self.piece[size - 1 :] == self.piece[: 1 - size])
            at = np.flatnonzero(fits)
            keys = self.phrases(size, at)
            if size <= known.sizes:
                held = known.holds(keys)
                fits[at], at, keys = held, at[held], keys[held]
            yield size, at, keys

    def same_words(self) -> np.ndarray:
        """Whether each word is written like the first one with its fingerprint."""
        _, first, group = np.unique(self.words, return_index=True, return_inverse=True)
        first, length = first[group], self.ends - self.starts
        same = length == length[first]
        for begin in range(0, len(same), STEP):
            rows = np.flatnonzero(same[begin : begin + STEP]) + begin
            sizes = length[rows]
            offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            here = self.letters[np.repeat(self.starts[rows], sizes) + offsets]
            there = self.letters[np.repeat(self.starts[first[rows]], sizes) + offsets]
            same[np.repeat(rows, sizes)[here != there]] = False
        return same

    def counted(self, sizes: range, known: FrequentMap) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each of ``sizes``: starts of the phrases whose parts ``known`` holds, and how often each occurs.

        A start stands for the occurrences that have its fingerprint and its text.  An occurrence with
        another text has its own start, so a phrase may have several.
        """
        same = self.same_words()
        for size, at, keys in self.candidates(sizes[-1], known):
            if size not in sizes:
                continue
            _, first, group = np.unique(keys, return_index=True, return_inverse=True)
            pointer = at[first][group]
            alike = self.lang[at] == self.lang[pointer]
            for k in range(size):
                alike &= (self.words[at + k] == self.words[pointer + k]) & same[at + k] & same[pointer + k]
            times = np.bincount(group[alike], minlength=len(first))
            alone = at[~alike]
            starts = np.concatenate((at[first][times > 0], alone))
            times = np.concatenate((times[times > 0], np.ones(len(alone), np.int64)))
            order = np.argsort(starts)
            yield size, starts[order], times[order]

    def written(self, start: int, size: int) -> bytes:
        """The phrase of ``size`` words from word ``start``, with single spaces."""
        return b" ".join(self.text[a:b] for a, b in zip(self.starts[start : start + size], self.ends[start : start + size]))


class FrequentMap:
    """A bitmap of the keys of frequent phrases of up to ``sizes`` words; holds every one of them and few others."""

    def __init__(self):
        self.sizes, self.bits = 0, np.zeros(1 << (MAP_BITS - 6), np.int64)

    def add(self, keys: DataFrame, sizes: int) -> None:
        """Add the column ``key`` of ``keys``.  Collects the map's own words, at most 2^(MAP_BITS - 6) of them."""
        bit = F.explode(F.array(F.shiftrightunsigned("key", 64 - MAP_BITS), F.col("key").bitwiseAND((1 << MAP_BITS) - 1)))
        words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
        found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
        self.bits[found["word"]] |= found["bits"]
        self.sizes = sizes

    def holds(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        places = (keys >> np.uint64(64 - MAP_BITS), keys & np.uint64((1 << MAP_BITS) - 1))
        hits = [self.bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)).astype(np.int64) & 1 for at in places]
        return (hits[0] & hits[1]).astype(bool)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The texts of a task in blocks of about ``BLOCK_BYTES`` or one longer text."""
    polynomials = tuple(Polynomial(base) for base in BASES)
    texts, langs, rows, held = [], [], [], 0
    for batch in batches:
        for text, lang, row in zip(batch["text"], batch["lang"].to_pylist(), batch["row"].to_pylist()):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            if texts and held + len(text) > BLOCK_BYTES:
                yield Block(texts, langs, rows, polynomials)
                texts, langs, rows, held = [], [], [], 0
            texts.append(text)
            langs.append(lang)
            rows.append(row)
            held += len(text)
    if texts:
        yield Block(texts, langs, rows, polynomials)


def _frequent(texts: DataFrame, sizes: range, known: FrequentMap, minimum: int) -> DataFrame:
    """Fingerprints, count and pointer of the phrases of ``sizes`` words that occur ``minimum`` times.

    ``known`` must hold the frequent phrases of one word less than the first of ``sizes``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for size, starts, times in block.counted(sizes, shared.value):
                columns = [block.phrases(size, starts), block.checks(size, starts), times.astype(np.int64), block.places(size, starts)]
                yield pa.record_batch(columns, ["key", "check", "times", "place"])

    counts = texts.mapInArrow(count, "key long, check short, times long, place int").groupBy("key", "check")
    return counts.agg(F.sum("times").alias("f"), F.min("place").alias("place")).filter(F.col("f") >= minimum)


def count_phrases(docs: DataFrame, max_words: int = 5, minimum: int = 100) -> DataFrame:
    """Counts per language of all phrases of 1 to ``max_words`` words that occur at least ``minimum`` times.

    Returns ``lang``, ``phrase`` (lower-cased A-Z, words joined by one space), ``size`` (words) and ``f``.  A row of
    ``size`` 0 and null ``phrase`` holds the number of all words of its language.  Null texts are empty, a null
    language is ``und``, and repeated rows count again.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64(*[docs[name] for name in docs.columns]).alias("row"),
    )
    known, pointers, levels = FrequentMap(), FrequentMap(), []
    for sizes in (range(1, 2), range(2, 3), range(3, max_words + 1)):
        if sizes and sizes[-1] <= max_words:
            levels.append(staged(_frequent(texts, sizes, known, minimum), "phrase-counts"))
            known.add(levels[-1].select("key"), sizes[-1])
            # A pointer's bits twice, since the map looks at the highest and the lowest ones.
            low = F.col("place").cast("long").bitwiseAND(0xFFFFFFFF)
            pointers.add(levels[-1].select(F.shiftleft(low, 32).bitwiseOR(low).alias("key")), 0)
    shared = texts.sparkSession.sparkContext.broadcast((known, pointers))

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys, checks, langs, phrases, size, times):
            names, written = (pa.array(strings, pa.binary()).cast(pa.string()) for strings in (langs, phrases))
            columns = [keys, checks, names, written, np.full(len(langs), size, np.int32), times]
            return pa.record_batch(columns, ["key", "check", "lang", "phrase", "size", "words"])

        known, pointers = shared.value
        for block in _blocks(batches):
            n = len(block.names)
            totals = np.bincount(block.lang, minlength=n).astype(np.int64)
            yield rows(np.zeros(n, np.int64), np.zeros(n, np.int16), list(block.names), [None] * n, 0, totals)
            for size, at, keys in block.candidates(max_words, known):
                low = block.places(size, at).view(np.uint32).astype(np.uint64)
                chosen = pointers.holds(low << np.uint64(32) | low)
                at, first = at[chosen], np.unique(keys[chosen], return_index=True)[1]
                at = at[np.sort(first)]
                langs = [block.names[code] for code in block.lang[at]]
                phrases = [block.written(start, size) for start in at]
                yield rows(block.phrases(size, at), block.checks(size, at), langs, phrases, size, np.zeros(len(at), np.int64))

    columns = "key long, check short, lang string, phrase string, size int, words long"
    written = staged(texts.mapInArrow(write_out, columns), "phrase-texts")
    totals = written.filter("size = 0").groupBy("lang").agg(F.sum("words").alias("f"))
    found = written.filter("size > 0").dropDuplicates(["key", "check"]).join(reduce(DataFrame.unionByName, levels), ["key", "check"])
    return found.select("lang", "phrase", "size", "f").unionByName(
        totals.select("lang", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("size"), "f")
    )


def _exact(count: str, digits: int) -> Column:
    return F.col(count).cast(f"decimal({digits},0)")


def mine_collocations(docs: DataFrame, max_words: int = 5, minimum: int = 100, covered: int = 100) -> DataFrame:
    """Phrases of 2 to ``max_words`` words with the score of their weakest cut.

    A cut parts a phrase of frequency ``a`` into a first part (``l``) and a rest (``r``); among ``n`` words it scores
    ``floor(1000 * a * n / (l * r))``.  The lowest score counts, the shortest first part on a tie.  A phrase is left out when
    a longer one that contains it has at least ``covered`` percent of its frequency.  Returns ``lang``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; texts without frequent phrases give no rows.
    """
    counted = staged(count_phrases(docs, max_words, minimum), "phrases")
    candidates = counted.filter("size > 1")
    words = F.split("phrase", " ")
    # One word less at either end is enough: whatever lies deeper inside is at least as frequent.
    inner = F.explode(F.array(*[F.array_join(F.slice(words, F.lit(start), F.col("size") - 1), " ") for start in (1, 2)]))
    longer = candidates.filter("size > 2").select("lang", inner.alias("phrase"), "f")
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("f") * covered)
    )
    k = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = kept.select("lang", "phrase", "size", F.col("f").alias("a"), k.alias("k"))
    cuts = cuts.withColumns({
        "first": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " "),
    })
    parts = counted.filter("size > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    cuts = cuts.join(counted.filter("size = 0").select("lang", F.col("f").alias("n")), "lang")
    above = _exact("a", 16) * 1000 * _exact("n", 16)
    scored = cuts.withColumns({"_above": above, "_below": _exact("l", 19) * _exact("r", 19)})
    scored = scored.withColumn("score", F.expr("_above div _below"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, data_dir: str, k: int = 2000) -> DataFrame:
    """The ``k`` strongest collocations of each language of ``documents``, by score, frequency and phrase."""
    found = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
