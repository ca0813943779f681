"""Probability of texts under a byte model learned by context-tree weighting.

A byte is predicted as eight binary decisions.  Each decision has an estimate
(Krichevsky and Trofimov's) at every context length from none to ``depth`` bytes, and the
tree weighs the lengths against each other by how well they coded the whole
training text: a node's weight is half its own estimate against half the product of its
children's.  A context that training never met is predicted by the longest one it did meet.

The model grows with the corpus, so no task holds all of it.  Documents are dealt
into blocks of bounded size, and each block lists its distinct contexts with their
training counts.  The lists are regrouped by context: a shard gets the contexts that end in the same
bytes from all blocks, builds that part of the tree and answers every block with the
log-probabilities of exactly the entries that it listed.  Blocks then add them up
per document.  Word counts for the baseline take the same way.
The shallowest part of the tree (two bytes) goes to all shards; it has at most 2^24 entries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import id_remainder, lower_ascii, read_corpus_table, staged

DEPTH = 6
TOP = 2
BLOCK_BYTES = 8 << 20
# Texts whose bytes are hashed at a time, which takes many times their size.
TEXTS_AT_ONCE = 64
# Contexts whose part of the tree is held at a time, as far as those with the same last two bytes allow.
CONTEXTS_AT_ONCE = 1 << 16
# Log-probabilities travel as whole numbers of this fraction.
FINENESS = 2000.0

LISTS = "kind string, shard int, block int, keys binary, counts binary"
ANSWERS = "kind string, shard int, block int, values binary, known long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, token_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Compress an array of 8-byte numbers, bytes of equal weight together."""
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(dtype).ravel()


def context_keys(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """One key for every byte of every text and for its end, and the number of keys of each text.

    A key holds the preceding bytes, nearest first, and the byte itself in its lowest 8 bits.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    keys, ends = np.empty(sizes.sum(), np.uint64), np.cumsum(sizes)
    # A few texts at a time, since a block's keys are the largest thing a task holds.
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        own = sizes[at : at + TEXTS_AT_ONCE]
        gap = bytes(7)
        stream = gap + b"".join(t + b"\0" + gap for t in texts[at : at + TEXTS_AT_ONCE])
        # The eight bytes that end at each place, the last one highest.
        windows = np.ndarray(len(stream) - len(gap), "<u8", stream, strides=(1,))
        scored = np.repeat(np.tile([True, False], len(own)), np.column_stack((own, np.full(len(own), len(gap)))).ravel())
        windows = windows[scored]
        contexts = (windows << np.uint64(8)) >> np.uint64(8 * (8 - depth))
        start = ends[at] - sizes[at]
        keys[start : start + len(windows)] = (contexts << np.uint64(8)) | (windows >> np.uint64(56))
    return keys, sizes


def _place_weights(length: int) -> np.ndarray:
    """An unrelated 64-bit number for each place in a word."""
    weights = np.arange(1, length + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        weights = (weights ^ (weights >> np.uint64(shift))) * np.uint64(factor)
    return weights ^ (weights >> np.uint64(31))


# What a byte adds to its word's hash; bytes between words add nothing.
LETTERS = np.arange(1, 257, dtype=np.uint64)
LETTERS[[0x20, *range(0x09, 0x0E)]] = 0


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One 56-bit hash for every word of every text and for its end, and the number of keys of each text."""
    parts = [_word_hashes(texts[at : at + TEXTS_AT_ONCE]) for at in range(0, len(texts), TEXTS_AT_ONCE)]
    keys, sizes = zip(*parts)
    return np.concatenate(keys), np.concatenate(sizes)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A word's hash is the sum of its bytes, each times the number of its place; an end has 0."""
    stream = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
    letters = LETTERS[stream]
    inside = letters > 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    sizes = np.diff(np.searchsorted(starts, text_ends), prepend=0) + 1
    keys = np.zeros(len(starts) + len(texts), np.uint64)
    if len(starts):
        spans = np.diff(starts, append=len(stream))
        letters = letters[starts[0] :]
        letters *= _place_weights(int(spans.max()))[np.arange(len(letters)) - np.repeat(starts - starts[0], spans)]
        is_word = np.ones(len(keys), bool)
        is_word[np.cumsum(sizes) - 1] = False
        keys[is_word] = np.add.reduceat(letters, starts - starts[0]) >> np.uint64(8)
    return keys, sizes


def _distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; sorting is several times faster here than the hash table behind ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))]


def _shards(kind: str, keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each key: by the last two bytes of context, or by the hash of a word."""
    stem = keys >> np.uint64(8 * (DEPTH - TOP + 1)) if kind == "context" else keys
    shards = ((stem * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(n_shards)
    # Short numbers are sorted without comparisons.
    return shards.astype(np.min_scalar_type(n_shards))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps further up where it is exact to about twelve digits."""
    steps = np.ones_like(x)
    for k in range(8):
        steps *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps)


def tree_levels(keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> list[list[tuple[np.ndarray, ...]]]:
    """Per context length from ``top`` to ``depth`` and per bit: whether training met the node, its estimate of the key's bit, and its weight.

    ``keys`` are distinct, with contexts of ``depth`` bytes; keys with count 0 are only asked for.
    """
    byte = keys & np.uint64(255)
    levels: list[list[tuple[np.ndarray, ...]]] = []
    below: list[tuple[np.ndarray, np.ndarray]] = []  # per bit: a key of each node one level deeper, and its log weight
    for length in range(depth, top - 1, -1):
        context = keys >> np.uint64(8 * (depth - length + 1)) if length else np.zeros_like(keys)
        joint = (context << np.uint64(8)) | byte
        order = np.argsort(joint, kind="stable")
        joint, sorted_counts = joint[order], counts[order].astype(np.float64)
        nodes = []  # per number of known bits: node of each key, first key and count of each node
        for bits in range(9):
            stem = joint >> np.uint64(8 - bits)
            first = np.flatnonzero(np.concatenate(([True], stem[1:] != stem[:-1])))
            node = np.empty(len(keys), np.int64)
            node[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
            nodes.append((node, order[first], np.add.reduceat(sorted_counts, first)))
        level, deeper = [], []
        for bit in range(8):
            (node, first, total), (child, child_first, child_total) = nodes[bit], nodes[bit + 1]
            is_one = ((byte[child_first] >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.float64)
            ones = np.bincount(node[child_first], child_total * is_one, len(first))
            own = _log_gamma(total - ones + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1) - np.log(np.pi)
            if below:
                example, weight = below[bit]
                split = np.bincount(node[example], weight, len(first))
                mixed = np.logaddexp(own, split) - np.log(2)
                share = np.exp(own - np.log(2) - mixed)
            else:
                mixed, share = own, np.ones(len(first))
            deeper.append((first, mixed))
            level.append((total[node] > 0, (child_total[child] + 0.5) / (total[node] + 1), share[node]))
        levels.insert(0, level)
        below = deeper
    return levels


def log_probabilities(keys: np.ndarray, counts: np.ndarray, top_keys: np.ndarray, top_counts: np.ndarray) -> np.ndarray:
    """Log10 probability of each key's byte in its context.

    ``keys`` hold every context that ends in the same two bytes as one of them; ``top_keys`` are all two-byte
    contexts.
    """
    top = tree_levels(top_keys, top_counts, TOP, 0)[:TOP]
    stems = keys >> np.uint64(8 * (DEPTH - TOP + 1))
    first = np.flatnonzero(np.concatenate(([True], stems[1:] != stems[:-1])))
    begin = first[np.unique(first // CONTEXTS_AT_ONCE, return_index=True)[1]]
    parts = zip(np.split(keys, begin[1:]), np.split(counts, begin[1:]))
    return np.concatenate([_subtree_log_probabilities(*part, top, top_keys) for part in parts])


def _subtree_log_probabilities(keys: np.ndarray, counts: np.ndarray, top: list, top_keys: np.ndarray) -> np.ndarray:
    """The same, given the shallow levels ``top`` of the tree."""
    place = np.searchsorted(top_keys, ((keys >> np.uint64(8 * (DEPTH - TOP + 1))) << np.uint64(8)) | (keys & np.uint64(255)))
    levels = [[tuple(values[place] for values in bit) for bit in level] for level in top] + tree_levels(keys, counts, DEPTH, TOP)
    result = np.zeros(len(keys))
    for bit in range(8):
        chance, found = np.full(len(keys), 0.5), np.zeros(len(keys), bool)
        for level in reversed(levels):
            met, estimate, share = level[bit]
            share = np.where(found, share, 1.0)
            chance = np.where(met, share * estimate + (1 - share) * chance, chance)
            found |= met
        result += np.log10(chance)
    return result


def _listed(texts: pd.Series) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Keys of the texts' contexts, then of their words, with the number of keys of each text."""
    data = [text.encode() for text in texts]
    yield "context", *context_keys(data)
    yield "token", *token_keys(data)


def _list_block(n_shards: int):
    def list_block(docs: pd.DataFrame) -> pd.DataFrame:
        rows, block = [], docs["block"].iloc[0]
        for kind, keys, sizes in _listed(docs["text"]):
            # The lowest bit tells training entries apart, so that one sort counts both kinds.
            keys <<= np.uint64(1)
            keys |= np.repeat(~docs["held_out"].to_numpy(bool), sizes)
            keys.sort()
            runs = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            flagged, counts = keys[runs], np.diff(runs, append=len(keys))
            del keys
            training = (flagged & np.uint64(1)).astype(np.int64)
            flagged >>= np.uint64(1)
            first = np.flatnonzero(np.concatenate(([True], flagged[1:] != flagged[:-1])))
            distinct, totals = flagged[first], np.add.reduceat(counts * training, first)
            shards = _shards(kind, distinct, n_shards)
            order = np.argsort(shards, kind="stable")
            present, begin = np.unique(shards[order], return_index=True)
            for shard, own in zip(present, np.split(order, begin[1:])):
                rows.append((kind, int(shard), block, _pack(np.diff(distinct[own], prepend=np.uint64(0))), _pack(totals[own])))
            if kind == "context":
                stems = ((distinct >> np.uint64(8 * (DEPTH - TOP + 1))) << np.uint64(8)) | (distinct & np.uint64(255))
                top, place = np.unique(stems, return_inverse=True)
                rows.append(("top", 0, block, _pack(top), _pack(np.bincount(place, totals).astype(np.int64))))
        return pd.DataFrame(rows, columns=["kind", "shard", "block", "keys", "counts"])

    return list_block


def _top_counts(lists: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two-byte contexts of the whole corpus with the byte that follows: at most 2^24 rows."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for keys, counts in zip(rows["keys"], rows["counts"]):
                yield pd.DataFrame({"key": _unpack(keys, np.int64), "n": _unpack(counts, np.int64)})

    rows = lists.filter("kind = 'top'").select("keys", "counts").mapInPandas(unpack, "key long, n long")
    rows = rows.groupBy("key").agg(F.sum("n").alias("n")).toPandas().sort_values("key")
    return rows["key"].to_numpy(np.uint64), rows["n"].to_numpy(np.int64)


def _answer_shard(top):
    def answer_shard(lists: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in lists["keys"]]
        distinct = _distinct(np.concatenate(keys))
        totals = np.zeros(len(distinct), np.int64)
        for own, counts in zip(keys, lists["counts"]):
            totals[np.searchsorted(distinct, own)] += _unpack(counts, np.int64)
        kind = lists["kind"].iloc[0]
        values = totals
        if kind == "context":
            values = np.rint(-FINENESS * log_probabilities(distinct, totals, *top.value)).astype(np.int64)
        packed = [_pack(values[np.searchsorted(distinct, own)]) for own in keys]
        known = [int((totals > 0).sum())] + [0] * (len(lists) - 1)
        return pd.DataFrame({"kind": kind, "shard": lists["shard"], "block": lists["block"], "values": packed, "known": known})

    return answer_shard


def _sums(keys: np.ndarray, sizes: np.ndarray, distinct: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """For each of ``values``, which belong to ``distinct`` keys, its sum over the keys of each text.

    Takes 256 texts at a time: a text's number fits beside the 56 bits of a key, so the keys can be looked up in order.
    """
    ends, sums = np.cumsum(sizes), []
    for at in range(0, len(sizes), 256):
        own = sizes[at : at + 256]
        part = keys[ends[at] - sizes[at] : ends[min(at + 256, len(sizes)) - 1]]
        part = np.sort((part << np.uint64(8)) | np.repeat(np.arange(len(own), dtype=np.uint64), own))
        texts = (part & np.uint64(255)).astype(np.int64)
        part >>= np.uint64(8)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        place, times = np.searchsorted(distinct, part[first]), np.diff(first, append=len(part))
        sums.append([np.bincount(texts, np.repeat(value[place], times), len(own)) for value in values])
    return [np.concatenate(parts) for parts in zip(*sums)]


def _score_block(n_shards: int):
    def score_block(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        result = docs[["doc_id", "held_out"]].copy()
        answers = answers.sort_values("shard")
        for kind, keys, sizes in _listed(docs["text"]):
            distinct = _distinct(keys)
            values = np.empty(len(distinct), np.int64)
            values[np.argsort(_shards(kind, distinct, n_shards), kind="stable")] = np.concatenate(
                [_unpack(data, np.int64) for data in answers["values"][answers["kind"] == kind]]
            )
            if kind == "context":
                (result["score"],) = _sums(keys, sizes, distinct, values / -FINENESS)
            else:
                result["n_tokens"] = sizes
                result["token_score"], known = _sums(keys, sizes, distinct, np.log10(values + 1.0), values > 0)
                result["n_known"] = known.astype(np.int64)
        return result[["doc_id", "held_out", "n_tokens", "n_known", "token_score", "score"]]

    return score_block


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``, ``held_out``) by a model of those not held out.

    A-Z count as lower case.  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those met in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word frequencies) and ``score``
    (log10 probability of the text's bytes and its end under the context tree).  Null and empty texts
    consist of the end alone.  With nothing to learn from, every bit has probability one half.
    Repeated rows stay; other columns are ignored.
    """
    text = F.coalesce(lower_ascii(F.col("text").cast("string")), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("held_out").cast("boolean"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    if size is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    blocks = -(-size // BLOCK_BYTES)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    lists = staged(texts.groupBy("block").applyInPandas(_list_block(blocks), LISTS), "context-lists")
    top = docs.sparkSession.sparkContext.broadcast(_top_counts(lists))
    answers = lists.filter("kind != 'top'").groupBy("kind", "shard").applyInPandas(_answer_shard(top), ANSWERS)
    answers = staged(answers, "context-answers")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_score_block(blocks), SCORES)
    scored = staged(scored, "context-scores")
    vocabulary = answers.filter("kind = 'token'").agg(F.sum("known")).first()[0]
    tokens = scored.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens")).otherwise(0))).first()[0]
    base = F.col("token_score") - F.col("n_tokens") * F.log10(F.lit(float(tokens + vocabulary + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learning from six sevenths of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_texts(docs.withColumn("held_out", id_remainder(F.col("doc_id"), 7) == 2))
