"""Vector codes against plain Lloyd rounds over all parts."""

import math
from collections import defaultdict

import numpy as np
import pytest

from transitflow.llm import joins, vector_codes


def plain_codes(rows, entries=16, rounds=6, parts=8):
    kept = sorted((i, np.array([math.floor(4096 * x) for x in v], object)) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = {i: np.split(v, parts) for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    near = lambda x, book: min((int(((x - e) ** 2).sum()), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = defaultdict(list)
            for v in cut.values():
                held[near(v[p], book)[1]].append(v[p])
            for k, found in held.items():
                book[k] = sum(found) // len(found)
    return {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}, books


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_codes_equal_plain_lloyd(spark, monkeypatch, broadcast):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.02, 16)).astype("f4").tolist(), i % 5 or None) for i in range(700)]
    rows[3:9] = [(i, rows[2][1], 1) for i in range(3, 9)]  # equal starting entries
    rows += [(1000 + i, rows[20][1], 2) for i in range(300)] + [(2000, [0.0] * 16, 9), (2001, [-0.0001] * 16, 9)]
    bad = [(-1, None, 1), (-2, [None] + [0.1] * 15, 1), (-3, [math.nan] * 16, 2), (-4, [math.inf] * 16, 2), (-5, [], 3)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int").repartition(6)
    coded, books = vector_codes.compress(df, "embedding", "vec_id")
    got = vector_codes.with_label_error(coded, "label", "vec_id").collect()
    want, plain = plain_codes(rows)
    assert books.tolist() == [[e.tolist() for e in book] for book in plain]
    assert {r.vec_id: (r.code, r.error) for r in got} == {
        i: ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)) for i, found in want.items()}
    totals = defaultdict(int)
    for i, _, label in rows:
        totals[label] += sum(d for d, _ in want[i])
    assert len(got) == len(rows) and all(r.label_error == totals[r.label] for r in got)


def test_few_vectors_none_and_other_lengths(spark):
    df = spark.createDataFrame([(None, [2.0] * 8, "x"), (1, [1.0] * 8, "y"), (1, [1.0] * 8, "y"), (2, [1.0] * 16, "z")], "id long, v array<double>, Code string")
    coded, books = vector_codes.compress(df, "v", "id")
    assert [(r.id, r.code, r.error) for r in coded.orderBy("id").collect()] == [(None, "02" * 8, 0), (1, "00" * 8, 0), (1, "00" * 8, 0)]
    assert books.shape == (8, 3, 1)
    none, books = vector_codes.compress(df.limit(0), "v", "id")
    assert none.count() == 0 and books.shape == (8, 0, 1)
    with pytest.raises(ValueError):
        vector_codes.compress(df, "v", "id", parts=3)
