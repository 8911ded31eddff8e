"""Vector compression: each part of a vector becomes the number of the nearest entry of a codebook.

Vectors become integers and are cut into equal parts; every part position has a codebook of its
own, improved by Lloyd rounds (assign all parts, then move each entry to the mean of its parts).
Assignments are saved by cover trees: each task sorts the parts of a block of vectors into
balls within balls, once. In a round the triangle inequality shows for most balls that one
entry is the nearest for everything inside, and the ball's sum comes from running totals;
only where that is open are smaller balls, and in the end single parts, compared. All sums
and distances are exact integers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.joins import join_groups
from transitflow.session import checkpoint_dir

SCALE = 4096
LARGEST = 1 << 15  # a component of this size or more counts as not finite
BLOCK = 2048  # vectors of one tree
CROWD = 16  # a ball with no more parts than this is not divided


@dataclass
class CoverTree:
    """Balls of points; the points of a ball are a range of ``order``, and its children are a range of balls."""

    order: np.ndarray
    balls: np.ndarray  # per ball: first and end of its points, first and end of its children, squared radius

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        """Divide each ball into balls of half its radius whose centres, its own first, lie further apart than that."""
        order = np.arange(len(points))
        balls = [[0, len(points), 0, 0, 0]]
        at = 0
        while at < len(balls):
            first, end = balls[at][:2]
            inside = order[first:end]
            far = _squares(points[inside], points[inside[0]])
            balls[at][2:] = len(balls), len(balls), int(far.max())
            if end - first > CROWD and balls[at][4]:
                while len(inside):
                    near = 4 * far <= balls[at][4]
                    ball, inside = inside[near], inside[~near]
                    order[first:first + len(ball)] = ball
                    balls.append([first, first + len(ball), 0, 0, 0])
                    first += len(ball)
                    if len(inside):
                        far = _squares(points[inside], points[inside[0]])
                balls[at][3] = len(balls)
            at += 1
        return cls(order, np.array(balls, np.int64))

    def nearest(self, points: np.ndarray, entries: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """Whole balls as (first, end, entry) rows, then single places in ``order`` and their entries; ties go to the lower entry."""
        whole, single = [], []
        balls = self.balls[:1]
        while len(balls):
            away = np.sqrt(_squares(points[self.order[balls[:, 0]], None], entries))
            best = away.argmin(1)
            rows = np.arange(len(balls))
            closest = away[rows, best]
            away[rows, best] = np.inf
            # The margin covers the rounding of the roots.
            sure = closest + 2 * np.sqrt(balls[:, 4]) < away.min(1) * (1 - 1e-12)
            whole.append(np.column_stack([balls[sure, :2], best[sure]]))
            open_ = balls[~sure]
            last = open_[:, 2] == open_[:, 3]
            single.append(_ranges(open_[last, 0], open_[last, 1]))
            balls = self.balls[_ranges(open_[~last, 2], open_[~last, 3])]
        places = np.concatenate(single)
        return np.concatenate(whole), places, _squares(points[self.order[places], None], entries).argmin(1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    sizes = end - first
    return np.repeat(end - sizes.cumsum(), sizes) + np.arange(sizes.sum())


def _parts(block: dict, parts: int) -> Iterator[tuple[np.ndarray, CoverTree]]:
    """Per part position the points and tree of a stored block."""
    points = np.frombuffer(block["points"], np.int32).astype(np.int64).reshape(len(block["keys"]), parts, -1)
    orders = np.frombuffer(block["orders"], np.int32).reshape(parts, -1)
    for i, balls in enumerate(block["balls"]):
        yield points[:, i], CoverTree(orders[i], np.frombuffer(balls, np.int64).reshape(-1, 5))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _integers(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int32).reshape(len(vectors), -1)


def build_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """One row per block of vectors (key, vector): its keys, points and a tree per part position."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            points = _integers(rows["vector"].combine_chunks())
            trees = [CoverTree.of(p) for p in np.split(points.astype(np.int64), parts, axis=1)]
            keys = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows["key"].combine_chunks())
            return pa.RecordBatch.from_arrays(
                [keys, pa.array([points.tobytes()]), pa.array([np.array([t.order for t in trees], np.int32).tobytes()]),
                 pa.array([[t.balls.tobytes() for t in trees]])], ["keys", "points", "orders", "balls"])

        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                piece = batch.slice(first, BLOCK)
                if held and sum(map(len, held)) + len(piece) > BLOCK:
                    yield block()
                    held = []
                held.append(piece)
        if held:
            yield block()

    key = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInArrow(build, f"keys array<{key}>, points binary, orders binary, balls array<binary>")


def improved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one Lloyd round over all vectors; unused entries stay."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column of a point is 1, so that sums also count.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for block in _blocks(batches):
            for i, (points, tree) in enumerate(_parts(block, parts)):
                counted = np.column_stack([points, np.ones(len(points), np.int64)])[tree.order]
                running = np.vstack([np.zeros(width + 1, np.int64), counted.cumsum(0)])
                whole, places, best = tree.nearest(points, codebooks[i])
                np.add.at(sums[i], whole[:, 2], running[whole[:, 1]] - running[whole[:, 0]])
                np.add.at(sums[i], best, counted[places])
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["cell", "value"])

    # One row per number of the codebooks.
    found = trees.mapInArrow(totals, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros((parts, entries, width + 1), np.int64)
    for row in found:
        sums.flat[row.cell] = row.value
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)


def assign_codes(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``key``, ``code`` (two hex digits per part) and ``error``, the squared distance to what the code stands for."""
    parts = len(codebooks)
    key = trees.schema["keys"].dataType.elementType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                (block,) = _blocks([one])
                codes = np.zeros((len(block["keys"]), parts), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for i, (points, tree) in enumerate(_parts(block, parts)):
                    whole, places, best = tree.nearest(points, codebooks[i])
                    codes[tree.order[_ranges(whole[:, 0], whole[:, 1])], i] = np.repeat(whole[:, 2], whole[:, 1] - whole[:, 0])
                    codes[tree.order[places], i] = best
                    error += _squares(points, codebooks[i][codes[:, i]])
                yield pa.RecordBatch.from_arrays([one["keys"].flatten(), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["key", "code", "error"])

    return trees.mapInArrow(assign, f"key {key}, code string, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 in hex over all numbers of the codebooks, comma-joined, by part, entry and component."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(df: DataFrame, vector: str, order: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``df`` with ``code`` and ``error`` instead of their vector, and the codebooks.

    Components are scaled by 4096 and floored. Codebooks start as the vectors that come first by
    ``order`` (nulls last, then by vector) and hold at most 256 entries; with fewer vectors they are smaller. Rows without a
    vector, or with a null, non-finite or over-large component, are left out, and so are vectors
    of another length than the first. Repeated rows count as often as they occur. Input columns
    with the added names are replaced.
    """
    spark = df.sparkSession
    values = F.col(f"`{vector}`").cast("array<double>")
    sound = F.forall(values, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    others = [F.col(f"`{c}`") for c in df.columns if c != vector]
    kept = df.filter(values.isNotNull() & (F.size(values) > 0) & sound).select(F.struct(*others).alias("key"), values.alias("vector"))
    first = [r.vector for r in kept.orderBy(F.col(f"key.`{order}`").asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = [v for v in first if len(v) == length]
    codebooks = np.floor(SCALE * np.array(first).reshape(-1, parts, length // parts)).astype(np.int64).transpose(1, 0, 2)
    path = f"{checkpoint_dir(spark)}/cover-trees-{uuid4().hex}"
    build_trees(kept.filter(F.size("vector") == length), parts).write.parquet(path)
    trees = spark.read.parquet(path)
    for _ in range(rounds if first else 0):
        codebooks = improved(trees, codebooks)
    coded = assign_codes(trees, codebooks)
    return coded.select(*[F.col(f"key.`{c}`") for c in df.columns if c != vector and c.lower() not in ("code", "error")], "code", "error"), codebooks


def with_label_error(coded: DataFrame, label: str, spread: str) -> DataFrame:
    """Add ``label_error``: the summed error of all rows with the same label; null labels belong together."""
    totals = coded.groupBy(label).agg(F.sum("error").alias("label_error"))
    return join_groups(coded, totals, [label], F.col(spread))
