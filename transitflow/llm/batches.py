"""Helpers for functions that work on Arrow batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20


# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def gram_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of n ids."""
    size = max(0, len(ids) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = (out ^ ids[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def text_slices(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts as UTF-8 bytes, in lists of about ``SLICE_BYTES``; a longer text is a list of its own."""
    held: list[bytes | None] = []
    size = 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py()
        if held and size + len(value or b"") > SLICE_BYTES:
            yield held
            held, size = [], 0
        held.append(value)
        size += len(value or b"")
    if held:
        yield held


def int_lists(rows: Iterable[bytes]) -> pa.Array:
    """An Arrow array<int> from the little-endian bytes of each row's numbers."""
    rows = list(rows)
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def list_bytes(lists: pa.Array) -> Iterator[memoryview]:
    """The numbers of each row of an array<int> as little-endian bytes; a null row has none."""
    starts, sizes = lists.offsets.to_numpy(), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
    for start, size in zip(starts.tolist(), sizes.tolist()):
        yield values[4 * start: 4 * (start + size)]


class PieceIds(dict):
    """Token ids (as bytes) of the distinct pieces of text seen so far.

    Texts repeat their words, so a task encodes each distinct piece once and then looks it
    up. The table is emptied when it passes ``limit`` bytes, which bounds its memory and
    costs only repeated work.
    """

    ENTRY = 180  # bytes that an entry takes beside its piece and ids

    def __init__(self, encode: Callable[[list], Iterable[bytes]], limit: int = 48 << 20):
        self.encode, self.limit, self.held = encode, limit, 0

    def of(self, texts: list[list]) -> list[bytes]:
        if self.held > self.limit:
            self.clear()
            self.held = 0
        new = list({p for pieces in texts for p in pieces if p not in self})
        self.update(zip(new, self.encode(new)))
        self.held += sum(self.ENTRY + len(p) + len(self[p]) for p in new)
        return [b"".join(map(self.__getitem__, pieces)) for pieces in texts]
