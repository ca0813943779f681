"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut by the vocabulary's split pattern, and each piece is merged on
its own: the adjacent pair whose joined bytes have the lowest rank goes first,
the leftmost one on a tie.  Pending pairs wait in a bucket per rank.  A
hierarchical bitmap marks the filled buckets, so the next rank is found by a
few find-first-set steps whatever the length of the piece; entries made stale by
an earlier merge are skipped when they come up.  A piece of a million
characters therefore takes time in proportion to its length, and the pieces
that a worker has not met before go through one queue together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus_table

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pieces remembered by one worker, and the longest of them in characters.
CACHED_PIECES = 400_000
CACHED_LENGTH = 64
# Characters of text that are cut and merged together; a merge takes about 150 bytes for each.
GROUP_LENGTH = 400_000
# Rows of a batch whose results are held at once.
ROWS_HELD = 500
SEPARATOR = b"\xff"


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank (which is also the token id) from a rank file of base64 tokens."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder(dict):
    """Token ids of pieces of text: ``add`` computes those of new pieces, ``forget`` bounds what is kept."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # Byte 255 never occurs in UTF-8, so it separates pieces: no token spans it.
        self.ranks = {token: rank for token, rank in ranks.items() if SEPARATOR not in token}
        self.byte_ids = [self.ranks.get(bytes([byte]), -1) for byte in range(256)]
        self.byte_pairs = np.full((256, 256), -1, np.int32)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0], token[1]] = rank
        # Lower level of the bitmap: 256 ranks a word.  All zero between calls.
        self.words = [0] * ((max(ranks.values()) >> 8) + 1)

    def add(self, pieces: Iterable[str]) -> None:
        """Compute the ids of ``pieces``: whole tokens by a look-up, the others together in one queue."""
        split = []
        for piece in pieces:
            whole = self.ranks.get(piece.encode())
            if whole is None:
                split.append(piece)
            else:
                self[piece] = (whole,)
        if split:
            self.update(zip(split, self.merge([piece.encode() for piece in split])))

    def forget(self, pieces: Iterable[str]) -> None:
        """Drop those of the newly added ``pieces`` that are long, or all of them once enough are kept."""
        full = len(self) > CACHED_PIECES
        for piece in pieces:
            if full or len(piece) > CACHED_LENGTH:
                del self[piece]

    def merge(self, pieces: list[bytes]) -> Iterator[tuple[int, ...]]:
        """Merge every piece by rank; pieces do not affect each other, so one queue serves all.

        ``after`` and ``before`` link the parts, each named by its first byte's position.
        ``buckets`` holds the waiting positions of each rank; a set bit in ``words`` marks a filled
        bucket, and one in ``filled`` a word that is not zero.
        """
        find, words = self.ranks.get, self.words
        joined = SEPARATOR + SEPARATOR.join(pieces) + SEPARATOR
        size = len(joined)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        ids = list(map(self.byte_ids.__getitem__, joined))
        letters = np.frombuffer(joined, np.uint8)
        first_pairs = np.append(self.byte_pairs[letters[:-1], letters[1:]], -1)
        pair = first_pairs.tolist()
        order = np.argsort(first_pairs, kind="stable")[np.count_nonzero(first_pairs < 0) :]
        present, starts = np.unique(first_pairs[order], return_index=True)
        buckets = {rank: at.tolist() for rank, at in zip(present.tolist(), np.split(order, starts[1:]))}
        filled = 0
        for rank in buckets:
            words[rank >> 8] |= 1 << (rank & 255)
            filled |= 1 << (rank >> 8)
        while filled:
            index = (filled & -filled).bit_length() - 1
            bits = words[index]
            rank = (index << 8) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            bucket.sort(reverse=True)  # leftmost last, to be taken first
            lower = False
            while bucket and not lower:
                at = bucket.pop()
                if pair[at] != rank:  # stale: one of its parts has merged with another
                    continue
                second = after[at]
                pair[second] = -1
                after[at] = end = after[second]
                before[end] = at
                ids[at] = rank
                left = before[at]
                for start, stop in ((left, end), (at, after[end])):
                    pair[start] = found = find(joined[start:stop], -1)
                    if found < 0:
                        continue
                    if found in buckets:
                        buckets[found].append(start)
                    else:
                        buckets[found] = [start]
                        words[found >> 8] |= 1 << (found & 255)
                        filled |= 1 << (found >> 8)
                    lower |= found < rank  # goes before the rest of this bucket
            if not bucket:
                del buckets[rank]
                words[index] ^= 1 << (rank & 255)
                if not words[index]:
                    filled ^= 1 << index
        at = 1
        for piece in pieces:
            end, found = at + len(piece), []
            while at < end:
                found.append(ids[at])
                at = after[at]
            yield tuple(found)
            at += 1


def _in_groups(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``size`` characters or one longer text."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def _encoder(kept: dict, pattern: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """A function from texts to their token ids.  ``kept`` holds the encoder, with the pieces it remembers, for later tasks."""
    encoder = kept.setdefault("encoder", None) or PieceEncoder(kept["ranks"])
    kept["encoder"] = encoder
    pieces = regex.compile(pattern)

    def encode_texts(texts: pa.Array) -> list[np.ndarray]:
        found = []
        for group in _in_groups((text.as_py() or "" for text in texts), GROUP_LENGTH):
            cut = [pieces.findall(text) for text in group]
            new = set().union(*cut).difference(encoder)
            encoder.add(new)
            found += [np.fromiter(chain.from_iterable(map(encoder.__getitem__, text)), np.int32) for text in cut]
            encoder.forget(new)
        return found

    return encode_texts


def _id_lists(found: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in found]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(found) if found else np.empty(0, np.int32))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every whole text.

    Null and empty texts give an empty array; repeated rows stay; other columns
    are ignored.  Special tokens are not recognised: their strings are text.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})  # as large as the vocabulary file

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = _encoder(shared.value, pattern)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": _id_lists(encode_texts(batch["text"]))})

    return _texts(docs).mapInArrow(encode_batches, "doc_id long, ids array<int>")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """As ``encode`` followed by ``decode``, in one pass with one worker and one vocabulary a task."""
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = _encoder(shared.value, pattern)
        tokens = {rank: token for token, rank in shared.value["ranks"].items()}
        for batch in batches:
            for start in range(0, len(batch), ROWS_HELD):
                part = batch.slice(start, ROWS_HELD)
                found = encode_texts(part["text"])
                decoded = [b"".join(map(tokens.__getitem__, ids.tolist())) for ids in found]
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": _id_lists(found), "decoded": pa.array(decoded, pa.binary())})

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) for ids in batch["ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(decode_ids, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count of every text, with SHA-256 digests of its ids and of the bytes decoded from them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary.

    The vocabulary folder is the one that the environment variable TOKENIZER_DIR names
    unless given.
    """
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return token_digests(read_corpus_table(spark, data_dir, "documents"), ranks)
