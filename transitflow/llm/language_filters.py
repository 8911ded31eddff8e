"""Language identification with one bit-sliced Bloom filter for all languages.

An n-gram is four neighbouring bytes of lower-cased text. Training counts n-grams by
language and keeps those that make up at least ``MIN_SHARE`` of a language's text, so a
filter has at most 1 / MIN_SHARE entries per language whatever the corpus size. Slot i of
the filter is a bitmask with bit k set if language k's own Bloom filter has bit i set
(more than 63 languages take several masks a slot):
ANDing an n-gram's slots gives all languages that contain it at once. A text is given the
language whose bit is set most often, after taking away the hits that its filter's fill
would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import SLICE_BYTES

MIN_SHARE = 2e-5
SLOT_BITS = 20
HASHES = 3
MASK_BITS = 63
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageFilters:
    """``slots`` has rows of language bitmasks, one mask per slot; bit k of row r stands for ``languages[63 * r + k]``."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def chance(self) -> np.ndarray:
        """Each filter's rate of false positives: its fill to the power of the number of hashes."""
        return np.array([_bit(self.slots, k).mean() for k in range(len(self.languages))]) ** HASHES


def _bit(masks: np.ndarray, k: int) -> np.ndarray:
    """Language k's bit of every column of ``masks``."""
    return masks[k // MASK_BITS] >> k % MASK_BITS & 1


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: all n-grams as 32-bit integers, and which text each is from."""
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    ends = np.frombuffer(texts.buffers()[1] or bytes(8), np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        part = data[ends[first]:ends[last]].astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24 if len(part) > 3 else part[:0]
        owner = np.repeat(np.arange(first, last), np.diff(ends[first:last + 1]))
        whole = owner[: len(grams)] == owner[3:] if len(part) > 3 else np.zeros(0, bool)
        yield grams[whole], owner[: len(grams)][whole]
        first = last


def _slots_of(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [(mixed >> np.uint64(64 - SLOT_BITS - 7 * k)) & np.uint64((1 << SLOT_BITS) - 1) for k in range(HASHES)]


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Learn from all rows of ``labelled`` (text, lang); rows without a language teach nothing.

    No labelled text gives a filter without languages, which answers ``und``. Repeated rows count
    each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            codes = names.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            for grams, owner in _grams(batch["text"]):
                found, counts = np.unique(codes[owner] << np.uint64(32) | grams, return_counts=True)
                langs = names.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([langs.cast(pa.string()), pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    known = labelled.filter(F.col("lang").isNotNull()).select("text", F.col("lang").cast("string"))
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).cache()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals))
    slots = np.zeros((-(-len(languages) // MASK_BITS), 1 << SLOT_BITS), np.int64)
    for k, name in enumerate(languages):
        # At most 1 / MIN_SHARE rows.
        common = counts.filter((F.col("lang") == name) & (F.col("n") >= MIN_SHARE * totals[name])).select("gram").toArrow()["gram"].to_numpy()
        for slot in _slots_of(common):
            slots[k // MASK_BITS, slot] |= 1 << k % MASK_BITS
    counts.unpersist()
    return LanguageFilters(languages, slots)


def predict_language(text: Column, filters: LanguageFilters) -> Column:
    """(lang, score) of each whole text.

    ``score`` (0 to 1) is the share of the text's n-grams that are the language's, beyond
    chance. A null text or one without a letter is ``und`` with score 0. Equal counts go to
    the first language by name, so a text too short for an n-gram does too.
    """
    languages, slots, chance = filters.languages, filters.slots, filters.chance()

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hits, total = np.zeros((len(texts), len(languages))), np.zeros(len(texts))
            for grams, owner in _grams(texts):
                a, b, c = (slots[:, s] for s in _slots_of(grams))
                masks = a & b & c
                total += np.bincount(owner, minlength=len(texts))
                for k in range(len(languages)):
                    hits[:, k] += np.bincount(owner, _bit(masks, k), len(texts))
            shares = np.clip((hits / np.maximum(total, 1)[:, None] - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
            best = shares.argmax(1)
            yield pa.StructArray.from_arrays([pa.array(languages).take(pa.array(best)), pa.array(shares[np.arange(len(best)), best])], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(none) if languages else none
