"""Find benchmark passages in documents by winnowed fingerprints.

Both sides are lower-cased and cut into words. A passage counts as shared from ``SPAN`` = 10
consecutive words on. Hashing every run of ``GRAM`` = 5 words and keeping the least hash of
each six neighbouring runs leaves about two fingerprints in seven words, yet any
shared span of 10 words has six whole runs in common, so both sides keep the same one of
them: no shared span is missed. Documents look their fingerprints up among the benchmark's
and extend each hit word by word in both directions; what reaches 10 words is a passage. Benchmark items of fewer than 10
words are one span as a whole and have one fingerprint.

The benchmark goes to the executors in blocks of bounded size, each compared with all
documents; a usual benchmark is one block, and the documents are then read once and never
shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import gram_hashes, split_words, text_slices
from transitflow.llm.columns import free_name, put
from transitflow.session import checkpoint_dir

SPAN, GRAM = 10, 5
BLOCK_BYTES = 8 << 20
HITS = "struct<n_words:bigint,runs:array<struct<start:int,end:int>>,items:array<string>>"

def _winnow(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the fingerprints of the spans at ``starts``: the least hash in each, the first of equals."""
    if not len(starts):
        return starts
    hashes = gram_hashes(ids, GRAM)
    places = np.arange(SPAN - GRAM + 1)
    found = np.empty_like(starts)
    for i in range(0, len(starts), 1 << 16):
        part = starts[i:i + (1 << 16)]
        found[i:i + (1 << 16)] = part + hashes[part[:, None] + places].argmin(1)
    return np.unique(found)


class Passages:
    """One block of the benchmark: its words, and where each fingerprint occurs."""

    def __init__(self, items: tuple[tuple[str, bytes], ...]):
        self.names = [name for name, _ in items]
        words = [split_words(text) for _, text in items]
        self.vocabulary = {w: i + 1 for i, w in enumerate({w for ws in words for w in ws})}
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.places: dict[int, list[int]] = defaultdict(list)
        flat, owner = [], []
        for item, ws in enumerate(words):
            ids = np.array([self.vocabulary[w] for w in ws], np.uint64)
            if 0 < len(ids) < SPAN:
                self.short[len(ids)][int(gram_hashes(ids, len(ids))[0])].append(item)
            elif len(ids):
                for place in _winnow(ids, np.arange(len(ids) - SPAN + 1)).tolist():
                    self.places[int(gram_hashes(ids[place:place + GRAM], GRAM)[0])].append(len(flat) + place)
                flat += [*ids.tolist(), -1]
                owner += [item] * (len(ids) + 1)
        self.flat, self.owner = [*flat, -1], [*owner, -1]
        self.known = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))

    def find(self, texts: list[bytes | None]) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text: its number of words, the word runs inside passages, the items they come from."""
        counts, ids = [], []
        for text in texts:
            words = split_words(text)
            counts.append(len(words))
            ids += [*map(self.vocabulary.get, words, repeat(0)), 0]
        flat = np.array(ids, np.uint64)
        begins = np.cumsum([0, *(n + 1 for n in counts)])
        unknown = np.concatenate([[0], np.cumsum(flat == 0)])
        spans: list[tuple[int, int]] = []
        items: dict[int, set[int]] = defaultdict(set)
        complete = lambda n: np.flatnonzero(unknown[n:] == unknown[:-n]) if len(flat) >= n else np.array([], np.int64)

        places = _winnow(flat, complete(SPAN))
        hashes = gram_hashes(flat, GRAM)[places] if len(places) else np.array([], np.uint64)
        shared = np.isin(hashes, self.known)
        reached: dict[int, int] = {}  # by offset between text and benchmark: where the last extension ended
        for place, gram in zip(places[shared].tolist(), hashes[shared].tolist()):
            for there in self.places[gram]:
                if reached.get(place - there, -1) > place:
                    continue
                low, high, shift = place, place, there - place
                while low and ids[low - 1] and ids[low - 1] == self.flat[low - 1 + shift]:
                    low -= 1
                while ids[high] and ids[high] == self.flat[high + shift]:
                    high += 1
                reached[place - there] = high
                if high - low >= SPAN:
                    spans.append((low, high))
                    items[int(np.searchsorted(begins, low, "right")) - 1].add(self.owner[there])
        for n, grams in self.short.items():
            starts = complete(n)
            hashes = gram_hashes(flat, n)[starts]
            for gram, owners in grams.items():
                for low in starts[hashes == gram].tolist():
                    spans.append((low, low + n))
                    items[int(np.searchsorted(begins, low, "right")) - 1].update(owners)

        runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        last = -1
        for low, high in sorted(spans):
            text = int(np.searchsorted(begins, low, "right")) - 1
            start = int(begins[text])
            if low <= last and runs[text]:
                runs[text][-1] = (runs[text][-1][0], max(last, high) - start)
            else:
                runs[text].append((low - start, high - start))
            last = max(last, high)
        for text, n in enumerate(counts):
            yield n, runs.get(text, []), sorted({self.names[i] for i in items.get(text, ()) if self.names[i] is not None})


@lru_cache(maxsize=2)
def _passages(block: tuple[tuple[str, bytes], ...]) -> Passages:
    return Passages(block)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """The benchmark's items in blocks of about BLOCK_BYTES; one empty block if there are none."""
    held, size, any_block = [], 0, False
    for name, text in benchmark.select(F.col("item_id").cast("string"), F.encode("text", "utf-8")).toLocalIterator():
        if held and size + len(text or b"") > BLOCK_BYTES:
            yield tuple(held)
            held, size, any_block = [], 0, True
        held.append((name, bytes(text or b"")))
        size += len(text or b"")
    if held or not any_block:
        yield tuple(held)


def _finder(block: tuple[tuple[str, bytes], ...]) -> Callable[[str], Column]:
    @F.arrow_udf(HITS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [x for part in text_slices(texts) for x in _passages(block).find(part)]
            run = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.StructArray.from_arrays([
                pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in runs] for _, runs, _ in found], pa.list_(run)),
                pa.array([items for _, _, items in found], pa.list_(pa.string()))], ["n_words", "runs", "items"])

    return find


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``items`` to ``docs`` (with ``text``), given ``benchmark`` (item_id, text).

    ``runs`` are the stretches of words [start, end) that lie in shared passages, in order;
    ``items`` the distinct item_ids they come from, as strings. Null and empty texts have no
    words and match nothing, on either side; an item with a null id marks runs only.
    Repeated rows are judged each on its own. Input columns with the added names are
    replaced.
    """
    hits = free_name(docs, "_hits")
    out = docs
    for k, block in enumerate(_blocks(benchmark)):
        find = _finder(block)
        if not k:
            out = out.withColumn(hits, find("text"))
            continue
        # More blocks: store what is found so far, then add the next block's runs and items.
        checkpoint_dir(docs.sparkSession)
        more = free_name(out, "_more")
        out = out.checkpoint().withColumn(more, find("text"))
        out = out.withColumn(hits, F.struct(
            F.col(f"{hits}.n_words"), _joined_runs(F.array_sort(F.concat(f"{hits}.runs", f"{more}.runs"))).alias("runs"),
            F.array_sort(F.array_union(f"{hits}.items", f"{more}.items")).alias("items"))).drop(more)
    return put(out, **{c: F.col(f"{hits}.{c}") for c in ("n_words", "runs", "items")}).drop(hits)


def _joined_runs(runs: Column) -> Column:
    """Sorted runs with overlapping and touching ones made one."""

    def step(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(run["start"] <= last["end"], F.array_append(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.array_append(done, run))

    return F.aggregate(runs, F.array().cast("array<struct<start:int,end:int>>"), step)


def words_in_runs(runs: Column) -> Column:
    return F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
