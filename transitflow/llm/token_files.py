"""Token ids of a corpus as ORC files in document order.

ORC keeps the ids of each stripe run-length encoded, with row indexes and a Bloom filter on
doc_id: a reader can take stripes in parallel, and a lookup of some documents skips every
stripe that cannot hold them. Rows are range-partitioned and sorted by doc_id before the
texts are tokenized, so files follow one another in document order. Each file also says
how many ids come before a document within it, so positions in the whole stream need
only one sum per file.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm.batches import PieceIds, text_slices

# Unicode normalisation leaves words of these characters as they are, and they become lower-case one by one.
LATIN = "!-~\xa1-\u017f"
ORC_OPTIONS = {"orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20),
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "compression": "zstd"}

# The model's letters for bytes: printable Latin-1 characters stand for themselves, all others for letters from U+0100 on.
_OTHERS = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_OTHERS)}
# Stands after the ids of each word while they are looked up.
WORD_END = array("i", [-1]).tobytes()


class WordIds:
    """Token ids of words by a tokenizer file, with a table of the parts that words are cut into."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        pattern = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind in "LN":
            pattern = pattern.replace(f"\\p{{{kind}}}", "".join(c for c in map(chr, range(0x180)) if category(c)[0] == kind))
        self.cut, self.latin = re.compile(f"\n|{pattern}").findall, re.compile(f"[{LATIN}]*").fullmatch
        self.parts = PieceIds(self._encode_parts, 96 << 20)

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        tokenize = self.tokenizer.model.tokenize
        for part in parts:
            if part == "\n":
                yield WORD_END
            elif self.latin(part):
                letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
                yield array("i", [t.id for t in tokenize(letters)]).tobytes()
            else:
                yield array("i", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def of(self, words: list[str]) -> pa.Array:
        """An array<int> of each word's ids.

        Latin words are cut together, one a line, and go part by part straight to the model. The library
        takes all other words whole; a null character keeps their lines.
        """
        lines = [word if self.latin(word) else "\0" for word in words]
        parts = self.cut("\n".join([*lines, ""]).lower())
        if "\0" in parts:
            others = (word for word, line in zip(words, lines) if line == "\0")
            parts = [next(others) if part == "\0" else part for part in parts]
        ids = np.frombuffer(self.parts.of([parts])[0], "<i4")
        ends = np.flatnonzero(ids < 0)
        offsets = np.append(0, ends - np.arange(len(ends)))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids[ids >= 0]))

    def of_texts(self, texts: list[bytes | None], end_id: int) -> pa.Array:
        """An array<int> of every text's ids and ``end_id``; each distinct word is encoded once."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()).fill_null(""))
        coded = split.values.dictionary_encode()
        found = self.of(coded.dictionary.to_numpy(zero_copy_only=False).tolist()).take(coded.indices)
        # How many ids there are up to the end of each text, without end ids.
        ends = found.offsets.to_numpy()[split.offsets.to_numpy()]
        ids = np.insert(found.values.to_numpy(), ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(ids))


@lru_cache(maxsize=2)
def _words(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Tokenize ``text`` and write ``path`` with doc_id, ids, part and start_in_part.

    ``tokenizer_json`` is the content of a tokenizer file that lower-cases texts, cuts them
    by a pattern and has no tokens across white space; a text is then encoded word by word,
    and each distinct word once. Each document
    ends with ``end_id``; a null or empty text has just that. Repeated doc_ids stay
    together, in the order of their texts. An existing path is an error.
    """

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = _words(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                ids = words.of_texts(texts, end_id)
                sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                starts = before + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(texts)), ids, pa.array(np.full(len(texts), part, np.int32)), pa.array(starts)],
                    ["doc_id", "ids", "part", "start_in_part"])
                done += len(texts)
                before += int(sizes.sum())

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(tokenized, "doc_id long, ids array<int>, part int, start_in_part long").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ids and ``start``: how many ids all earlier documents have."""
    rows = spark.read.schema("doc_id long, ids array<int>, part int, start_in_part long").orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("start_in_part") + F.size("ids")).alias("n"))
    # One row per file written.
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", "ids", (F.col("before") + F.col("start_in_part")).alias("start"))
