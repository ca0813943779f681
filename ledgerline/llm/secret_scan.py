"""Secrets in texts: fixed patterns, and random-looking strings found by a battery of statistical tests.

Three patterns catch named credentials, access keys and hexadecimal runs.
Other strings count as secrets when their characters look drawn at random.
For each candidate the encoding is inferred (hexadecimal, base32, base36,
base62, base64), and three tests run on its symbols: a chi-squared test of
uniform use of the alphabet, a runs test around the alphabet's middle, and a test of
serial correlation.  Their p-values combine into one (Fisher's method).  Random strings have
p-values spread evenly from 0 to 1, ordinary strings have them near 0.

Short strings show each symbol too rarely to compare symbols one by one, so the chi-squared test compares
groups: digits, signs, and the letters that are common or rare in writing, by case.  Words
use common letters far more often than chance does.

A string must reach a p-value of 0.02, which about one random string in thirty misses.
How well the tests separate beyond that depends on length, so each class of encoding and length has
its own cut, set from the p-values of the corpus's distinct strings: those above one half tell how many
random ones there are in all, and the cut is the lowest at which
at most ``false_share`` of the accepted strings are expected to be ordinary, give or take one standard deviation.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus_table, small_side, staged

# Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
PART = re.compile(r"[A-Za-z0-9]{20,}")

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the narrowest alphabet to the widest.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "BASE36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_SYMBOLS = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
# The twelve commonest letters of English text.
COMMON_LETTERS = "etaoinshrdlu"
P_STEPS = 50
# Strings with a smaller p-value are never accepted.
LEAST_P = 1 / P_STEPS

SPAN = "struct<start:int,kind_order:int,end:int>"
GUESS = "struct<start:int,end:int,class:string,p:double,code:long>"


def infer_encoding(text: str) -> str | None:
    """Narrowest encoding whose alphabet holds ``text``; None without both letters and digits."""
    used = set(text)
    if used.isdisjoint(_DIGITS) or used <= set(_DIGITS + "+/_-"):
        return None
    return next((name for name, symbols in _SYMBOLS.items() if used <= symbols.keys()), None)


def _letter_group(symbol: str) -> str:
    if not symbol.isalpha():
        return "digit" if symbol.isdigit() else "sign"
    return ("upper" if symbol.isupper() else "lower") + (" common" if symbol.lower() in COMMON_LETTERS else " rare")


_GROUP_SIZES = {name: Counter(map(_letter_group, alphabet)) for name, alphabet in ENCODINGS.items()}


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness_p(text: str, encoding: str) -> float:
    """Combined p-value of the three tests under the hypothesis that ``text`` is random in ``encoding``."""
    symbols = _SYMBOLS[encoding]
    values, size, n = [symbols[c] for c in text], len(symbols), len(text)
    # Uniform use of the alphabet; Wilson and Hilferty's normal form of the chi-squared tail.
    groups, seen = _GROUP_SIZES[encoding], Counter(map(_letter_group, text))
    chi = sum(seen[group] ** 2 * size / (n * k) for group, k in groups.items()) - n
    freedom = len(groups) - 1
    spread = 2 / (9 * freedom)
    uniform = _normal_tail(((max(chi, 0) / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
    # Runs of symbols in the lower and the upper half of the alphabet: each next symbol changes sides half the time.
    high = [2 * v >= size for v in values]
    changes = sum(x != y for x, y in zip(high, high[1:]))
    turns = math.erfc(abs(2 * changes - (n - 1)) / math.sqrt(2 * (n - 1)))
    # Correlation of each symbol with the next, around the alphabet's own mean and variance.
    centre, variance = (size - 1) / 2, (size * size - 1) / 12
    lagged = sum((x - centre) * (y - centre) for x, y in zip(values, values[1:]))
    serial = math.erfc(abs(lagged) / variance / math.sqrt(2 * (n - 1)))
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, turns, serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def _guess(text: str, start: int) -> tuple[int, int, str, float, int] | None:
    """Start, end, class, p-value and digest of a string that begins at ``start``; None if it fits no encoding."""
    encoding = infer_encoding(text)
    if not encoding:
        return None
    code = int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True)
    return start, start + len(text), f"{encoding}:{len(text).bit_length()}", randomness_p(text, encoding), code


def _test_run(text: str, start: int) -> list[tuple[int, int, str, float, int]]:
    """The guess for a whole run, or those for its parts between separators.

    Parts count when the run as a whole fits no encoding, or does not look random while a part does.
    """
    whole = _guess(text, start)
    if whole and whole[3] >= LEAST_P:
        return [whole]
    parts = [_guess(m[0], start + m.start()) for m in PART.finditer(text)] if not text.isalnum() else []
    parts = [part for part in parts if part]
    return [whole] if whole and not any(part[3] >= LEAST_P for part in parts) else parts


def scan_text(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str, float, int]]]:
    """Pattern spans (start, kind order, end) and tested strings (start, end, class, p-value, digest) of one text.

    Offsets count code points; ends are exclusive.  Strings inside a pattern span are not tested.
    """
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    guesses = []
    for run in CANDIDATE.finditer(text):
        guesses += _test_run(run[0], run.start())
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    guesses = [g for g in guesses if not any(start < g[1] and g[0] < end for start, _, end in spans)]
    return sorted(spans), guesses


def _cuts(scanned: DataFrame, false_share: float) -> dict[str, float]:
    """Lowest accepted p-value of every class of encoding and length.

    Collects counts only: at most 50 per encoding and power of two in length.
    """
    step = F.least(F.floor(F.col("g.p") * P_STEPS), F.lit(P_STEPS - 1)).cast("int")
    strings = scanned.select(F.explode("guesses").alias("g")).select("g.class", step.alias("at"), "g.code").distinct()
    counts: dict[str, list[int]] = {}
    for name, at, n in strings.groupBy("class", "at").count().collect():
        counts.setdefault(name, [0] * P_STEPS)[at] = n
    cuts = {}
    for name, found in counts.items():
        random_per_step = sum(found[P_STEPS // 2 :]) / (P_STEPS / 2)
        # At one half, accepted and expected are equal, so every class gets a cut.
        for at in range(1, P_STEPS // 2 + 1):
            accepted, expected = sum(found[at:]), random_per_step * (P_STEPS - at)
            if accepted - expected <= false_share * accepted + math.sqrt(accepted):
                cuts[name] = at / P_STEPS
                break
    return cuts


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Secret spans of every text: ``doc_id``, ``base`` (pattern spans) and ``found`` (all spans).

    Both are arrays of (start, kind_order, end) in order, where ``kind_order`` is the place in ``KINDS``.
    Null and empty texts have none.  Repeated rows stay; other columns are ignored.
    """

    def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind_order", pa.int32()), ("end", pa.int32())]))
        guess = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("class", pa.string()), ("p", pa.float64()), ("code", pa.int64())]))
        for batch in batches:
            scans = [scan_text(text or "") for text in batch["text"].to_pylist()]
            base = [[dict(zip(("start", "kind_order", "end"), s)) for s in spans] for spans, _ in scans]
            tested = [[dict(zip(("start", "end", "class", "p", "code"), g)) for g in guesses] for _, guesses in scans]
            yield pa.record_batch({"doc_id": batch["doc_id"], "base": pa.array(base, span), "guesses": pa.array(tested, guess)})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = staged(texts.mapInArrow(scan_texts, f"doc_id long, base array<{SPAN}>, guesses array<{GUESS}>"), "secret-spans")
    cuts = _cuts(scanned, false_share)
    cut = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]) if cuts else F.create_map().cast("map<string,double>")
    accepted = F.filter("guesses", lambda g: g["p"] >= F.coalesce(F.try_element_at(cut, g["class"]), F.lit(2.0)))
    random = F.transform(
        accepted, lambda g: F.struct(g["start"].alias("start"), F.lit(3).alias("kind_order"), g["end"].alias("end"))
    )
    return scanned.select("doc_id", "base", F.array_sort(F.concat("base", random)).alias("found"))


def redact_secrets(docs: DataFrame, spans: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``spans`` (as ``find_secrets`` returns them) replaced by ``mask``.

    Overlapping spans are replaced once.  Columns and rows of ``docs`` stay as they are otherwise.
    """
    hit = spans.filter(F.size("found") > 0).select(F.col("doc_id").alias("_id"), F.col("found").alias("_found"))
    hit = small_side(staged(hit.dropDuplicates(["_id"]), "secret-hits"), 200_000)
    piece = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    whole = docs["text"]
    joined = F.aggregate(
        hit["_found"],
        piece,
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(
                F.when(s["start"] < done["at"], done["text"])
                .otherwise(F.concat(done["text"], F.substring(whole, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)))
                .alias("text"),
                s["end"].alias("at"),
            )
        ),
        lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.length(whole))),
    )
    text = F.when(hit["_found"].isNull(), whole).otherwise(joined).alias("text")
    marked = docs.join(hit, docs["doc_id"] == hit["_id"], "left")
    return marked.select(*[text if name == "text" else docs[name] for name in docs.columns])


def _listed(spans: str) -> Column:
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_order"]), s["start"], s["end"])), ","
    )


def _count_of(kind: int) -> Column:
    # The lambda takes the span alone: a second parameter would be its position.
    return F.size(F.filter("base", lambda span: span["kind_order"] == kind)).cast("long")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    counts = [_count_of(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])]
    digest = F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed("found").alias("spans"))
