"""Near-duplicate documents by DartMinHash signatures.

Two texts are near-duplicates if their sets of five-word shingles have a Jaccard similarity
of 0.8 or more. The signature throws darts: every shingle of weight w owns a region of width
w and unlimited height, in which hashing places about w darts per unit of height, the same for
every text that has the shingle. Each dart also names one of 144 coordinates; a coordinate
keeps its lowest dart. Two texts agree on a coordinate with a chance equal to their
weighted Jaccard similarity. Only darts below a height that gives each text about a thousand
are looked at, so the cost of a signature hardly depends on its length; the height doubles
for texts with a coordinate left empty.

Texts that agree on all six coordinates of one of 24 bands share a bucket (a pair of
similarity 0.8 does so with a chance of 99.9 %). First every text is checked with the most
central document of its buckets, the one that meets most others: copies of one original may differ too
much from each other, but all match the original. This settles most groups. Then every two
members of a bucket that are still in different classes are compared: small buckets give
their pairs, larger ones are cut into blocks, and a task compares two blocks at once.
Every comparison uses the real shingles, and linked documents form classes. Equal texts are
one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import PieceIds, gram_hashes, split_words, text_slices
from transitflow.llm.joins import join_groups
from transitflow.operators.graph import connected_components
from transitflow.session import checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS
DARTS = int(COORDINATES * (np.log(COORDINATES) + 2))
SMALL_BUCKET = 8
# Two blocks of at most about this many texts and bytes of shingles are compared in one task.
BLOCK_TEXTS, BLOCK_BYTES = 512, 1 << 20

_hashed = PieceIds(lambda words: map(xxhash.xxh64_digest, words))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[bytes | None]) -> list[np.ndarray]:
    """Hashes of all runs of five words of each text; a shorter text is one shingle, none without words."""
    words = [np.frombuffer(x, np.uint64) for x in _hashed.of([split_words(t) for t in texts])]
    return [gram_hashes(w, min(SHINGLE, len(w))) if len(w) else w for w in words]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int) -> np.ndarray:
    """Signatures (n_sets x COORDINATES) of weighted sets; element i belongs to set ``sets[i]``.

    Repeated elements of one set count once. An empty set has all zeros.
    """
    signature = np.zeros((n_sets, COORDINATES), np.uint64)
    totals = np.bincount(sets, weights, n_sets)
    height = DARTS / np.maximum(totals, 1e-300)
    todo = totals > 0
    while todo.any():
        inside = todo[sets]
        owner, left = sets[inside], weights[inside]
        key = elements[inside]
        lowest = np.full(n_sets * COORDINATES, np.inf)
        found = []
        while len(key):
            # The next strip of width 1 of each region that is wide enough.
            strip, at, strip_key, width = owner, np.zeros(len(key)), _mix(key), np.minimum(left, 1.0)
            while len(strip):
                # The next dart upwards in each strip, at exponential distances.
                strip_key = _mix(strip_key + np.uint64(0x9E3779B97F4A7C15))
                at = at - np.log1p(-(strip_key >> np.uint64(11)).astype(np.float64) / 2.0**53)
                below = at <= height[strip]
                strip, at, strip_key, width = strip[below], at[below], strip_key[below], width[below]
                dart = _mix(strip_key ^ np.uint64(0xD1B54A32D192ED03))
                hit = (dart >> np.uint64(40)).astype(np.float64) / 2.0**24 < width
                cell = strip[hit] * COORDINATES + (dart[hit] % np.uint64(COORDINATES)).astype(np.int64)
                np.minimum.at(lowest, cell, at[hit])
                found.append((cell, at[hit], dart[hit]))
            wide = left > 1
            key, owner, left = key[wide] + np.uint64(1), owner[wide], left[wide] - 1
        for cell, at, dart in found:
            best = at == lowest[cell]
            signature.reshape(-1)[cell[best]] = dart[best]
        todo = todo & ~np.isfinite(lowest.reshape(n_sets, COORDINATES)).all(1)
        height = height * 2
    return signature


def band_keys(text: Column) -> Column:
    """The 24 bucket keys of each text as array<long>; none for a text without words."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for part in text_slices(texts):
                found = shingles(part)
                owner = np.repeat(np.arange(len(part)), [len(x) for x in found])
                signature = dart_signatures(np.concatenate(found), np.ones(len(owner)), owner, len(part)).reshape(len(part), BANDS, ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS))
                for r in range(ROWS):
                    key = _mix(key * np.uint64(31) + signature[:, :, r])
                rows += [k if len(x) else None for k, x in zip(key.astype(np.int64), found)]
            yield pa.array(rows, pa.list_(pa.int64()))

    return keys(text)


def shingle_set(text: Column) -> Column:
    """The distinct shingles of each text, as sorted 32-bit hashes."""

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([np.unique((x >> np.uint64(32)).astype(np.uint32)).tobytes() for part in text_slices(texts) for x in shingles(part)], pa.binary())

    return packed(text)


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two ``shingle_set`` values."""

    @F.arrow_udf("double")
    def jaccard(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                out.append(shared / max(1, len(both) - shared))
            yield pa.array(out, pa.float64())

    return jaccard(a, b)


def _shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (node, key) of buckets with two or more, each with the bucket's size ``n``, its most central node ``first`` and that node's ``weight``."""
    shared = members.join(members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "key").checkpoint()
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    best = shared.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", (-F.col("node")).alias("node"))).alias("best"))
    return shared.join(best.select("key", (-F.col("best.node")).alias("first"), "best.weight"), "key")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity; ``sets`` has node and ``set``, the shingles of its text."""
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b").join(
        sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
    return both.filter(similarity(F.col("set_a"), F.col("set_b")) >= SIMILARITY).select("a", "b").checkpoint()


def _small_pairs(known: DataFrame) -> DataFrame:
    """All pairs (a, b) of different classes in the small buckets of ``known`` (key, n, node, class)."""
    small = known.filter(F.col("n") <= SMALL_BUCKET).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("node", "class"))).alias("m"))
    others = lambda a, i: F.transform(
        F.filter(F.slice("m", i + 2, F.size("m")), lambda b: b["class"] != a["class"]),
        lambda b: F.struct(a["node"].alias("a"), b["node"].alias("b")))
    return small.select(F.explode(F.flatten(F.transform("m", others))).alias("p")).select("p.a", "p.b").distinct()


def _shared_counts(sets: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each of the ``left`` sets shares with each of the ``right`` ones (both are row numbers)."""
    owner = np.repeat(np.arange(len(sets)), [len(x) // 4 for x in sets])
    _, column, count = np.unique(np.frombuffer(b"".join(sets), np.uint32), return_inverse=True, return_counts=True)
    common = count > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, step = np.zeros((len(left), len(right))), 4096
    for begin in range(0, int(common.sum()), step):
        part = slice(*np.searchsorted(column, [begin, begin + step]))
        has = np.zeros((len(sets), step), np.float32)
        has[owner[part], column[part] - begin] = 1
        shared += has[left] @ has[right].T
    return shared


def _compare_blocks(members: pa.Table) -> pa.Table:
    """Links (a, b) that join all members of different classes that reach the similarity, across two blocks."""
    node, kind, on_left = (members[c].to_numpy() for c in ("node", "class", "on_left"))
    sets = members["set"].to_pylist()
    left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
    shared, size = _shared_counts(sets, left, right), np.array([len(x) // 4 for x in sets])
    near = shared / np.maximum(1, size[left][:, None] + size[right] - shared) >= SIMILARITY
    near &= kind[left][:, None] != kind[right]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while near.any():
        # All that hangs together gets one link per text, not one per pair.
        rows = np.arange(len(left)) == near.any(1).argmax()
        start = node[left[rows]]
        while True:
            columns = near[rows].any(0)
            more = near[:, columns].any(1)
            if (more == rows).all():
                break
            rows = more
        b += [node[left[rows]], node[right[columns]]]
        a += [np.repeat(start, len(x)) for x in b[-2:]]
        near[rows] = False
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _large_links(known: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between all near-duplicates of different classes in the large buckets of ``known`` (key, n, node, class).

    One side of such a pair is always outside the bucket's largest class, so only those members are compared with all.
    """
    large = known.filter(F.col("n") > SMALL_BUCKET)
    top = large.groupBy("key", "class").count().groupBy("key").agg(
        F.max(F.struct("count", "class"))["class"].alias("top"), F.count("*").alias("classes")).filter("classes > 1")
    mixed = large.join(top.select("key", "top"), "key").select("key", "node", "class", (F.col("class") != F.col("top")).alias("odd")).checkpoint()
    blocks = lambda of: F.ceil(F.greatest(F.count(F.when(of, 1)) / BLOCK_TEXTS, F.sum(F.when(of, F.col("bytes"))) / BLOCK_BYTES, F.lit(1))).cast("int")
    cuts = mixed.join(sets.select("node", F.octet_length("set").alias("bytes")), "node").groupBy("key").agg(
        blocks(F.col("odd")).alias("n_left"), blocks(F.lit(True)).alias("n_right"))
    cut = mixed.join(cuts, "key")
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = cut.filter("odd").select("key", "node", "class", F.lit(True).alias("on_left"), block("n_left").alias("i"), every("n_right").alias("j")).unionByName(
        cut.select("key", "node", "class", F.lit(False).alias("on_left"), every("n_left").alias("i"), block("n_right").alias("j")))
    return sides.join(sets, "node").groupBy("key", "i", "j").applyInArrow(_compare_blocks, "a long, b long").filter("a != b").distinct().checkpoint()


def text_digest(text: Column) -> Column:
    """16 bytes that stand for a text; null for a null text."""
    return F.unhex(F.md5(text.cast("binary")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, ``class_id``, ``kept`` and ``digest`` (of the text) for every row of ``docs`` (doc_id, text).

    A class holds rows with equal texts and those linked by near-duplicate pairs, also
    through others; class_id is its least doc_id, and one row with that doc_id is kept. Null texts
    stand alone and are kept; texts without words match only equal ones. Rows are told apart by their texts: a
    doc_id may be null or stand for several texts. A class without any doc_id has a null class_id.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text", text_digest(F.col("text")).alias("digest"))
    known = rows.filter(F.col("text").isNotNull())
    signed = known.select("doc_id", "digest", band_keys(F.col("text")).alias("keys"), F.monotonically_increasing_id().alias("row")).checkpoint()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    copied = signed.groupBy("digest").agg(least["row"].alias("node"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    equal = join_groups(signed, copied, ["digest"], F.col("row"), "left").withColumn("node", F.coalesce("node", "row")).checkpoint()
    nodes = equal.filter("row = node")

    shared = _shared_buckets(nodes.select("node", F.explode("keys").alias("key"))).checkpoint()
    # The digest alone names a text; the doc_id spreads the rows of a text with many copies.
    spread = F.coalesce("doc_id", F.lit(0)).alias("spread")
    wanted = nodes.join(shared.select("node"), "node", "left_semi").select(spread, "digest", "node")
    texts = known.select(spread, "digest", "text").join(wanted, ["spread", "digest"]).dropDuplicates(["spread", "digest"])
    sets = texts.select("node", shingle_set(F.col("text")).alias("set")).checkpoint()
    central = F.max(F.struct("weight", (-F.col("first")).alias("first")))["first"]
    pairs = shared.filter("node != first").groupBy("node").agg((-central).alias("a")).select("a", F.col("node").alias("b"))
    links = _links(pairs, sets)
    merged = lambda found: connected_components(found.select(F.col("a").alias("node1"), F.col("b").alias("node2")))
    classes = merged(links)
    known_class = shared.join(classes, "node", "left").select("key", "n", "node", F.coalesce("cluster", "node").alias("class")).checkpoint()
    new = _links(_small_pairs(known_class), sets).unionByName(_large_links(known_class, sets))
    if new.limit(1).count():
        classes = merged(links.unionByName(new))
    found = equal.join(classes, "node", "left").select("doc_id", "digest", "row", F.coalesce("cluster", "node").alias("class")).checkpoint()
    joint = found.groupBy("class").agg(least.alias("first"), F.count("*").alias("members")).filter("members > 1").drop("members")
    out = join_groups(found, joint, ["class"], F.col("row"), "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"), "digest")
    return out.unionByName(rows.filter(F.col("text").isNull()).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"), "digest"))
