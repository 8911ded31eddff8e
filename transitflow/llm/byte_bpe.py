"""Byte-level BPE: texts to token ids and back.

A text is cut into words, each distinct word becomes an array of bytes, and adjacent parts
are merged in order of rank until none is left; the rank table is the tokenizer's vocabulary
and travels with the task. Equal words share one result. Decoding concatenates the byte
strings of the ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from transitflow.llm.batches import PieceIds, int_lists, list_bytes, text_slices

# Unicode white space; \s of Python's expressions also takes four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern that belongs to the vocabulary.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
# No match of PATTERN crosses these coarser pieces, so equal pieces have equal tokens.
COARSE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


NO_RANK = 1 << 40
LONG_WORD = 256


class Codec:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        # Every way to put two tokens together that gives a token, as (left, right) -> rank.
        merges = {(self.ranks[t[:i]] << 32 | self.ranks[t[i:]]): rank for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = np.array(sorted(merges), np.int64)
        self.pair_ranks = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pattern = regex.compile(PATTERN)
        self.pieces = PieceIds(self._encode_pieces)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[place] == wanted, self.pair_ranks[place], NO_RANK)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words at once, and how many each word has.

        Every round merges, in each word, the adjacent pair of lowest rank, the leftmost of
        equals; words without a ranked pair are done.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        inside = word[:-1] == word[1:]
        ranks = np.append(np.where(inside, self._rank_of(ids[:-1], ids[1:]), NO_RANK), NO_RANK)[: len(ids)]
        done_ids, done_words = [], []
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(first, append=len(ids))
            least = np.repeat(np.minimum.reduceat(ranks, first), lengths)
            over = least == NO_RANK
            if over.any():
                done_ids.append(ids[over])
                done_words.append(word[over])
                ids, word, ranks, least = ids[~over], word[~over], ranks[~over], least[~over]
                if not len(ids):
                    break
            hit = np.flatnonzero(ranks == least)
            hit = hit[np.diff(word[hit], prepend=-1) != 0]
            ids[hit] = ranks[hit]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            hit -= np.arange(len(hit))  # each earlier merge took one place away
            for left in (hit, hit - 1):
                left = left[left >= 0]
                right = np.minimum(left + 1, len(ids) - 1)
                joined = (word[left] == word[right]) & (left != right)
                ranks[left] = np.where(joined, self._rank_of(ids[left], ids[right]), NO_RANK)
        if not done_ids:
            return ids, np.zeros(len(words), np.int64)
        word = np.concatenate(done_words)
        return np.concatenate(done_ids)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for one very long word, with the pairs in a heap."""
        n, ranks = len(word), self.ranks
        end = list(range(1, n + 1))  # of the part that starts here; 0 once merged into the one before
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(word[i:end[stop]])) is not None:
                    heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(word[before[i]:stop])) is not None:
                heappush(heap, (r, before[i], stop))
        return [ranks[word[i:e]] for i, e in enumerate(end) if e]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        cut = [self.pattern.findall(piece) for piece in pieces]
        words = [word.encode() for found in cut for word in found]
        ids, sizes = self.merge_words([b"" if len(w) > LONG_WORD or w in self.ranks else w for w in words])
        packed, ends, k, at = ids.astype("<i4").tobytes(), (4 * np.cumsum(sizes)).tolist(), 0, 0
        for found in cut:
            out = []
            for word in words[k:k + len(found)]:
                if word in self.ranks:
                    out.append(self.ranks[word].to_bytes(4, "little"))
                elif len(word) > LONG_WORD:
                    out.append(np.array(self.merge_long(word), "<i4").tobytes())
                else:
                    out.append(packed[at:ends[k]])
                at, k = ends[k], k + 1
            yield b"".join(out)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.pieces.of([COARSE.findall((t or b"").decode()) for t in texts])

    def decode(self, rows: Iterable[bytes | memoryview]) -> list[bytes]:
        return [b"".join(map(self.tokens.__getitem__, memoryview(row).cast("B").cast("i"))) for row in rows]


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of each whole text as array<int>; a null or empty text has none.

    ``rank_file`` is the content of a ``.tiktoken`` file. It is read where the job starts and
    travels with the tasks (under 1 MB), so executors need no access to the file. Special
    tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_slices(texts):
                yield int_lists(codec(rank_file).encode(part))

    return token_ids(text)


def round_trip(text: Column, rank_file: bytes) -> Column:
    """A struct of ``ids``, the same ids ``packed`` as little-endian 32-bit integers, and the bytes ``decoded`` from them.

    One step in Python does what ``encode``, ``id_bytes`` and ``decode`` do in three.
    """

    @F.arrow_udf("struct<ids: array<int>, packed: binary, decoded: binary>")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_slices(texts):
                rows = codec(rank_file).encode(part)
                yield pa.StructArray.from_arrays([int_lists(rows), pa.array(rows, pa.binary()), pa.array(codec(rank_file).decode(rows), pa.binary())],
                                                 ["ids", "packed", "decoded"])

    return both_ways(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; for ids from ``encode``, the UTF-8 text. Null gives no bytes."""

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array(codec(rank_file).decode(list_bytes(rows)), pa.binary())

    return token_bytes(ids)


def id_bytes(ids: Column) -> Column:
    """Token ids as little-endian 32-bit integers."""

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array(map(bytes, list_bytes(rows)), pa.binary())

    return packed(ids)
