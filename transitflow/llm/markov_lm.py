"""A hidden Markov language model: train on one part of a corpus, score all of it.

Tokens are lower-cased words and one end per text. The most frequent words are symbols of
their own; every other word is first the symbol of its ending. Baum-Welch runs over whole
training texts with these symbols: each task adds up expected counts, Spark sums them by
symbol, and the driver turns one bounded table of sums into the next model.

A last pass gives every other word of the training texts its own expected count in each
state. These counts are a distributed table that grows with the vocabulary and reaches the
texts by a join. With them, each word has emissions of its own, and a text's probability
is exactly what the scaled forward recursion over the whole text gives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import text_slices
from transitflow.session import checkpoint_dir

STATES = 6
ROUNDS = 3
LISTED = 1 << 16  # words that every executor holds as symbols; all others are joined
ENDINGS = 256
FIRST_WORD = 1 + ENDINGS  # symbols: the end, the endings, then the listed words
STRETCH = 32
FLUSH = 300_000
LOG10 = np.log(10)
STEPS = 1023
STATE_NAMES = [f"s{i}" for i in range(STATES)]
ONES = np.ones((STATES, 1))  # a product with it sums short rows faster than a sum does


def _ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


def _ending_of(word: Column) -> Column:
    """The same as ``_ending``, in Spark."""
    return (F.crc32(F.substring(word, -2, 2)) % ENDINGS).cast("int")


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or b"").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, its ``ending`` class and its count ``n`` over all rows of ``texts`` (text); the end token is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            words = list(seen)
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for part in text_slices(batch["text"]):
                for text in part:
                    seen.update(tokens(text))
                seen[b""] += len(part)
                if len(seen) > FLUSH:
                    yield flushed()
        yield flushed()

    found = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.withColumn("ending", _ending_of(F.col("word")))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the most frequent words, and sums that hold for all words."""

    words: tuple[bytes, ...]  # most frequent first
    counts: np.ndarray
    end_count: int
    total: int  # tokens in training
    distinct: int
    ending_sizes: np.ndarray  # smoothed number of tokens of each ending's words that are not listed

    @property
    def base_log(self) -> float:
        return float(np.log10(self.total + self.distinct + 1))


def vocabulary(counts: DataFrame, most: int = LISTED) -> Vocabulary:
    """Read the bounded tables that tasks need from ``count_words``, with at most ``most`` words.

    Words are listed by levels of their count, so that no task has to rank them.
    """
    words = counts.filter(F.length("word") > 0).withColumn("level", F.floor(F.log("n") * 64))
    levels = sorted(words.groupBy("level").count().collect(), reverse=True)
    listed_levels = [r["level"] for r, held in zip(levels, np.cumsum([r["count"] for r in levels])) if held <= most]
    listed = words.filter(F.col("level") >= min(listed_levels)) if listed_levels else words.limit(0)
    listed = listed.select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    totals = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.length("word") == 0, F.col("n")))).first()
    sizes = np.ones(ENDINGS)
    for ending, n, distinct in words.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        sizes[ending] += n + distinct
    top, n = tuple(listed["word"].to_pylist()), listed["n"].to_numpy().astype(np.int64)
    np.subtract.at(sizes, np.fromiter(map(_ending, top), np.int64, len(top)), n + 1)
    return Vocabulary(top, n, totals[2] or 0, totals[0] or 0, totals[1], sizes)


class _Reader:
    """Texts to symbols, with the sums that need no join."""

    def __init__(self, v: Vocabulary):
        self.v, self.places, self.logs = v, {w: i for i, w in enumerate(v.words)}, np.log10(v.counts + 1.0)

    def read(self, text: bytes | None) -> dict:
        words = tokens(text)
        at = np.fromiter(map(self.places.get, words, repeat(-1)), np.int32, len(words))
        others: dict[bytes, int] = {}
        codes = np.zeros(len(words) + 1, np.int32)
        codes[:-1] = at + FIRST_WORD
        missing = np.flatnonzero(at < 0)
        codes[missing] = [-1 - others.setdefault(words[i], len(others)) for i in missing.tolist()]
        listed = at[at >= 0]
        return {
            "codes": codes.tobytes(), "endings": bytes(map(_ending, others)), "others": list(others),
            "n_tokens": len(codes), "n_known": len(listed) + (self.v.end_count > 0),
            "base": float(self.logs[listed].sum() + np.log10(self.v.end_count + 1.0) - len(codes) * self.v.base_log),
        }


READ = pa.struct([("codes", pa.binary()), ("endings", pa.binary()), ("others", pa.list_(pa.binary())),
                  ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64())])


def _read(text: Column, shared) -> Column:
    """Each text's ``codes``: symbols, or -1 - k for the k-th of its ``others``, the distinct words that are not listed."""

    @F.arrow_udf("struct<codes:binary,endings:binary,others:array<binary>,n_tokens:long,n_known:long,base:double>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = _Reader(shared.value)
        for texts in batches:
            yield pa.concat_arrays([pa.array(map(reader.read, part), READ) for part in text_slices(texts)] or [pa.array([], READ)])

    return read(text)


def _codes(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.int32) for x in column]


def _symbols(codes: pa.Array, endings: pa.Array) -> list[np.ndarray]:
    """The texts with every word that is not listed as the symbol of its ending."""
    found = []
    for text, ends in zip(_codes(codes), endings):
        own = np.frombuffer(ends.as_py(), np.uint8)
        found.append(np.where(text < 0, 1 + own[np.maximum(-1 - text, 0)].astype(np.int32), text) if len(own) else text)
    return found


@dataclass(frozen=True)
class Model:
    start: np.ndarray  # STATES
    moves: np.ndarray  # STATES x STATES
    emits: np.ndarray  # symbols x STATES, each column sums to 1


def first_model(v: Vocabulary) -> Model:
    """Every state near the overall symbol frequencies, moved apart by fixed noise, and likely to stay for a while.

    States that last pick up what neighbouring words have in common, such as their language.
    """
    noise = np.random.default_rng(7)
    share = np.concatenate([[v.end_count + 1.0], v.ending_sizes, v.counts + 1.0])
    emits = share[:, None] * noise.uniform(0.2, 1.8, (len(share), STATES))
    moves = noise.uniform(0.5, 1.5, (STATES, STATES)) + 50 * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


class _Lined:
    """Texts side by side, longest first, so that one step takes the next token of all that are left."""

    def __init__(self, texts: list[np.ndarray]):
        self.order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in self.order])
        self.flat, self.first = np.concatenate([texts[i] for i in self.order]), np.cumsum(sizes) - sizes
        self.live = (len(texts) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")).tolist()

    def places(self, t: int) -> np.ndarray:
        return self.first[: self.live[t]] + t


def _forward(model: Model, state: np.ndarray | None, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next scaled forward state, and its scale."""
    state = (model.start if state is None else state[: len(seen)] @ model.moves) * seen
    scale = state @ ONES
    return state / scale, scale


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each whole symbol sequence, by the scaled forward recursion."""
    lined, total, state = _Lined(texts), np.zeros(len(texts)), None
    for t, n in enumerate(lined.live):
        state, scale = _forward(model, state, model.emits.take(lined.flat[lined.places(t)], 0))
        total[:n] += np.log(scale[:, 0])
    out = np.empty(len(texts))
    out[lined.order] = total
    return out


def state_shares(model: Model, lined: _Lined, starts: np.ndarray, moves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of ``lined.flat`` and the probability of each state there, given the whole text; every place comes once.

    Adds expected starts and moves to ``starts`` and ``moves``. Forward states are held at the
    start of each stretch only and worked out again on the way back, which bounds the memory
    that long texts need.
    """
    held, state, back_moves = [], None, np.ascontiguousarray(model.moves.T)
    for t in range(len(lined.live)):
        if t % STRETCH == 0:
            held.append(state)
        state, _ = _forward(model, state, model.emits.take(lined.flat[lined.places(t)], 0))
    back = np.ones((0, STATES))
    for k in reversed(range(len(held))):
        state, steps = held[k], []
        for t in range(k * STRETCH, min((k + 1) * STRETCH, len(lined.live))):
            before, seen = state, model.emits.take(lined.flat[lined.places(t)], 0)
            state, scale = _forward(model, before, seen)
            steps.append((t, before, state, seen, scale))
        places, shares = [], []
        for t, before, state, seen, scale in reversed(steps):
            if len(back) < len(state):
                back = np.concatenate([back, np.ones((len(state) - len(back), STATES))])
            places.append(lined.places(t))
            shares.append(state * back)
            if before is None:
                starts += shares[-1].sum(0)
            else:
                ahead = seen * back / scale
                moves += before[: len(state)].T @ ahead * model.moves
                back = ahead @ back_moves
        yield np.concatenate(places), np.concatenate(shares)


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over whole texts."""
    starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emits)
    if texts:
        lined = _Lined(texts)
        for places, shares in state_shares(model, lined, starts, moves):
            for s in range(STATES):
                emits[:, s] += np.bincount(lined.flat[places], shares[:, s], len(emits))
    return starts, moves, emits


def _rounded(counts: np.ndarray) -> np.ndarray:
    """Expected counts in steps of 1/256: sums don't depend on the order of tasks, and mostly zeros are shuffled."""
    return (np.rint(counts * 256) / 256).astype(np.float32)


def train(read: DataFrame, v: Vocabulary, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all rows of ``read`` (codes, endings)."""
    model, spark = first_model(v), read.sparkSession
    size = len(model.emits)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((size + STATES + 1, STATES))
            for batch in batches:
                starts, moves, emits = expected_counts(shared.value, _symbols(batch["codes"], batch["endings"]))
                sums[:size] += emits
                sums[size:-1] += moves
                sums[-1] += starts
            sums = _rounded(sums)
            rows = np.flatnonzero(sums.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *[pa.array(sums[rows, i]) for i in range(STATES)]], ["row", *STATE_NAMES])

        found = read.select("codes", "endings").mapInArrow(expect, "row long, " + ", ".join(f"{n} float" for n in STATE_NAMES))
        table = found.groupBy("row").agg(*[F.sum(n).alias(n) for n in STATE_NAMES]).toArrow()
        sums = np.zeros((size + STATES + 1, STATES))
        sums[table["row"].to_numpy()] = np.stack([table[n].to_numpy() for n in STATE_NAMES], 1)
        emits, moves, starts = sums[:size] + 0.01, sums[size:-1] + 0.01, sums[-1] + 0.01
        model = Model(starts / starts.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))
        shared.unpersist()
    return model


def count_states(read: DataFrame, shared) -> DataFrame:
    """``word``, ``ending``, count ``n`` and ``states`` of all words of ``read`` that are not listed.

    ``states`` holds the share of each state in the word's count, in steps of 1/1023 and 10 bits each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["others"].flatten().dictionary_encode()
            if not len(words):
                continue
            ids, begin = words.indices.to_numpy(), np.cumsum([0, *batch["others"].value_lengths().to_pylist()])
            lined = _Lined(_symbols(batch["codes"], batch["endings"]))
            codes = _codes(batch["codes"])
            # The word at each place, or -1 where it is listed.
            at = np.concatenate([np.where(codes[i] < 0, ids[np.clip(begin[i] - 1 - codes[i], 0, len(ids) - 1)], -1) for i in lined.order])
            found = [(at[places][own], shares[own].astype(np.float32)) for places, shares in state_shares(shared.value, lined, np.zeros(STATES), np.zeros((STATES, STATES)))
                     if (own := at[places] >= 0).any()]
            keys, shares = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
            sums = [pa.array(_rounded(np.bincount(keys, shares[:, s]))) for s in range(STATES)]
            names = words.dictionary
            yield pa.RecordBatch.from_arrays([names, pa.array(np.bincount(keys)), *sums], ["word", "n", *STATE_NAMES])

    found = read.select("codes", "endings", "others").mapInArrow(count, "word binary, n long, " + ", ".join(f"{n} float" for n in STATE_NAMES))
    summed = found.groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(n).alias(n) for n in STATE_NAMES])
    total = sum(F.col(n) for n in STATE_NAMES)
    return summed.select("word", _ending_of(F.col("word")).alias("ending"), "n", sum(F.rint(F.col(n) * STEPS / total).cast("long") * (1 << 10 * i) for i, n in enumerate(STATE_NAMES)).alias("states"))


def ending_shares(words: DataFrame) -> np.ndarray:
    """The share of each state in the count of each ending's words, from ``count_states``."""
    shares = np.zeros((ENDINGS, STATES))
    sums = [F.sum(F.col("n") * F.shiftright("states", 10 * i).bitwiseAND(F.lit(STEPS))) / F.sum("n") / STEPS for i in range(STATES)]
    for ending, *found in words.groupBy("ending").agg(*sums).collect():
        shares[ending] = found
    return shares


def word_emissions(model: Model, v: Vocabulary, shares: np.ndarray, endings: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Emissions of words that are not listed, from their endings and expected counts in each state.

    ``shares`` are those of ``ending_shares``. One more token is added to each word, spread
    over the states as its ending is; an unseen word has only that one.
    """
    own = np.divide(expected, shares[endings], out=np.zeros(expected.shape), where=shares[endings] > 0)
    return model.emits[1 + endings] * (own + 1) / v.ending_sizes[endings][:, None]


def _score(codes: Column, endings: Column, found: Column, shared) -> Column:
    """The number of known words among those not listed, what they add to the base score, and the model's score."""

    @F.arrow_udf("struct<known:long,base:double,score:double>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model, v, shares = shared.value
        for codes, endings, found in batches:
            texts, ends = _codes(codes), [x.as_py() for x in endings]
            sizes = np.fromiter(map(len, ends), np.int64, len(ends))
            begin, ends = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ends), np.uint8).astype(np.int64)
            joined, rows = found.flatten(), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            at = np.repeat(begin, rows) + pc.struct_field(joined, "place").to_numpy(zero_copy_only=False)
            n, states = np.zeros(len(ends)), np.zeros(len(ends), np.int64)
            n[at] = pc.struct_field(joined, "n").to_numpy(zero_copy_only=False)
            states[at] = pc.struct_field(joined, "states").to_numpy(zero_copy_only=False)
            expected = n[:, None] * (states[:, None] >> 10 * np.arange(STATES) & STEPS) / STEPS
            size = len(model.emits)
            texts = [np.where(t < 0, size + b - 1 - t, t) for t, b in zip(texts, begin)]
            times = np.zeros(len(ends))
            for t in texts:
                np.add.at(times, t[t >= size] - size, 1)
            own = Model(model.start, model.moves, np.concatenate([model.emits, word_emissions(model, v, shares, ends, expected)]))
            owner = np.repeat(np.arange(len(texts)), sizes)
            sums = lambda values: np.bincount(owner, values, len(texts))
            yield pa.StructArray.from_arrays([
                pa.array(sums(times * (n > 0)).astype(np.int64)), pa.array(sums(times * np.log10(n + 1))),
                pa.array(log_likelihoods(own, texts) / LOG10 if texts else np.zeros(0))], ["known", "base", "score"])

    return score(codes, endings, found)


def score_texts(docs: DataFrame, held_out: Column, most: int = LISTED) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that are not ``held_out`` and score every row.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed single-word model) and score (the hidden Markov model), both
    log10 probabilities of the whole text. A null or empty text is one end token. Repeated
    rows each get a row. Without training texts every word is unseen and all scores stay
    finite. ``most`` bounds the words that every executor holds, not those that are learned.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder = f"{checkpoint_dir(spark)}/markov-lm-{uuid4().hex}"
    count_words(rows.filter("not held_out")).write.parquet(f"{folder}/counts")
    v = vocabulary(spark.read.parquet(f"{folder}/counts"), most)
    shared = spark.sparkContext.broadcast(v)
    rows.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), _read(F.col("text"), shared).alias("r")).select(
        "doc_id", "held_out", "row", "r.*").write.parquet(f"{folder}/texts")
    read = spark.read.parquet(f"{folder}/texts")
    model = train(read.filter("not held_out"), v)
    count_states(read.filter("not held_out"), spark.sparkContext.broadcast(model)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    others = read.select("row", F.posexplode("others").alias("place", "word"))
    found = others.join(words.drop("ending"), "word").groupBy("row").agg(F.collect_list(F.struct("place", "n", "states")).alias("found"))
    final = spark.sparkContext.broadcast((model, Vocabulary((), v.counts[:0], v.end_count, v.total, v.distinct, v.ending_sizes), ending_shares(words)))
    scored = read.drop("others").join(found, "row", "left").withColumn("s", _score(F.col("codes"), F.col("endings"), F.col("found"), final))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("s.known")).alias("n_known"), F.lit(v.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("s.base")).alias("base_score"), F.col("s.score").alias("score"))
