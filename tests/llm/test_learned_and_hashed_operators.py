"""Tokenizers, duplicates, passages, languages and the language model against plain Python."""

import math
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from transitflow.llm import byte_bpe, decontamination, language_filters, markov_lm, near_duplicates, token_files

FOLDER = Path(os.environ["TOKENIZER_DIR"])
ODD = [None, "", " ", "a", "Hello  world's\n\n end ", "naïve 日本語 ١٢٣ 🙂", "x" * 5000, "ab" * 3000 + " !", "\x1c  z", "<|endoftext|> it", "Hello  world's\n\n end "]


def table(spark, texts, **more):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumns(more)


def test_byte_bpe_equals_reference_and_round_trips(spark):
    raw = (FOLDER / "byte_bpe_multi_50k.tiktoken").read_bytes()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=byte_bpe.codec(raw).ranks, special_tokens={})
    docs = table(spark, ODD).select("doc_id", byte_bpe.encode(F.col("text"), raw).alias("ids"))
    for r in docs.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), raw).alias("back")).collect():
        assert r.ids == plain.encode_ordinary(ODD[r.doc_id] or "")
        assert bytes(r.back) == (ODD[r.doc_id] or "").encode()


def test_token_files_keep_document_order(spark, tmp_path):
    text = (FOLDER / "word_bpe_49k.json").read_text()
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = True
    token_files.write_token_files(table(spark, ODD).repartition(4), text, 1, f"{tmp_path}/t")
    read, before = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("doc_id").collect(), 0
    assert len(read) == len(ODD)
    for r, text in zip(read, ODD):
        assert r.ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1] and r.start == before
        before += len(r.ids)


def test_token_files_encode_parts_of_words_once():
    text = (FOLDER / "word_bpe_49k.json").read_text()
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = True
    words = token_files.WordIds(text)
    words.of(["Été", "été.", "ÉTÉ,", "(l'été)"])
    assert set(words.parts) == {"été", ".", ",", "(", "l", "'", ")", "\n"}
    odd = [f"{a}{chr(c)}{b}" for c in range(0x21, 0x250) for a, b in (("", ""), ("x", "1"), ("'", "S"))] + ["\0", "e\u0301t", "ΟΔΟΣ", "", "日本a", "a\xa0b"]
    assert words.of(odd).to_pylist() == [plain.encode(w, add_special_tokens=False).ids for w in odd]


def test_passages_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    draw = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 30, n))
    items = [draw(n) for n in (5, 9, 10, 11, 40, 40, 3)] + [None, "", "Same, text here"]
    docs = [draw(60) + ". " + items[i % 7].upper() + ", " + draw(20) for i in range(40)] + [" ".join(items[4].split()[5:14]), " ".join(items[4].split()[5:15]), *ODD]
    benchmark = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)] + [("i4", items[4])], "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for i, t in enumerate(items):
        w = split(t)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + min(10, len(w))]), set()).add(f"i{i}")
    for block in (decontamination.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.find_passages(table(spark, docs, items=F.lit(1)), benchmark)
        for r in found.select("*", decontamination.words_in_runs(F.col("runs")).alias("hit")).collect():
            w, hit, named = split(docs[r.doc_id]), set(), set()
            for n in {len(k) for k in windows}:
                for k in range(len(w) - n + 1):
                    if tuple(w[k:k + n]) in windows:
                        hit.update(range(k, k + n))
                        named |= windows[tuple(w[k:k + n])]
            assert (r.n_words, r.hit, r.items) == (len(w), len(hit), sorted(named))
    assert decontamination.find_passages(table(spark, docs), benchmark.limit(0)).filter(F.size("runs") > 0).count() == 0


def test_signatures_estimate_weighted_similarity():
    a, b = {i: 1 + i % 3 / 2 for i in range(300)}, {i: 1 + i % 2 for i in range(60, 360)}
    parts = [(k, w, s) for s, x in enumerate((a, b)) for k, w in x.items()]
    keys = np.array([p[0] for p in parts], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    same = 0
    for k in range(40):
        s = near_duplicates.dart_signatures(keys ^ np.uint64(k * 7919 + 1), np.array([p[1] for p in parts]), np.array([p[2] for p in parts]), 3)
        assert s[:2].all() and not s[2].any()
        same += (s[0] == s[1]).mean() / 40
    true = sum(min(a.get(i, 0), b.get(i, 0)) for i in range(360)) / sum(max(a.get(i, 0), b.get(i, 0)) for i in range(360))
    assert abs(same - true) < 0.04


def test_near_duplicates_by_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [[f"v{i}" for i in rng.integers(0, 5000, 120)] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for k, b in enumerate(base[:6]):
        for _ in range(1 + 15 * (k == 0)):
            copy = list(b)
            copy[int(rng.integers(5, 110))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[3], texts[3], None, None, "", "", "one two", "one two", "***"]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if texts[i] is not None and (texts[i] == texts[j] or both and both >= 0.8 * len(sets[i] | sets[j])):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == group
    assert [r.kept for r in got] == [g == i for i, g in enumerate(group)]
    assert near_duplicates.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_copies_are_linked_through_an_original_of_any_id(spark):
    rng = np.random.default_rng(8)
    original = [f"v{i}" for i in range(400)]

    def copy(changes):
        # Each change removes five shingles from the original's.
        words = list(original)
        for at in rng.choice(np.arange(1, 79), changes, replace=False):
            words[5 * at] = f"new{rng.integers(1 << 40)}"
        return " ".join(words)

    # 0.85 to the original, about 0.75 to each other.
    copies = [copy(6) for _ in range(150)]
    got = near_duplicates.near_duplicates(table(spark, [*copies[:70], " ".join(original), *copies[70:]])).collect()
    assert {r.class_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_documents_without_or_with_repeated_ids_are_kept(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (1, texts[3]), (2, texts[3] + " end"), (3, texts[4]), (None, texts[4]), (4, texts[5]), (None, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([rows[0], rows[1], rows[3], rows[4], rows[7], rows[9], rows[10], rows[11]])


def test_large_buckets_give_all_links(spark, monkeypatch):
    rng = np.random.default_rng(9)
    sets = [np.unique(np.where(rng.random(200) < 0.1, rng.integers(1000, 1 << 31, 200), np.arange(200))).astype(np.uint32) for _ in range(90)]
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    known = spark.createDataFrame([(1, 90, i, i % 60) for i in range(90)], "key long, n long, node long, class long")
    packed = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(sets)], "node long, set binary")
    found = [(r.a, r.b) for r in near_duplicates._large_links(known, packed).collect()]

    def groups(links):
        group = list(range(90))
        for i, j in [*links, *[(i, i + 60) for i in range(30)]]:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
        return group

    near = [(i, j) for i in range(90) for j in range(i) if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))]
    assert 1 < len(set(groups(near))) < 60 and groups(found) == groups(near)


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    filters = language_filters.learn_languages(docs.filter("doc_id % 3 != 0"))
    found = docs.filter("doc_id % 3 = 0").select("lang", language_filters.predict_language(F.col("text"), filters).alias("p"))
    assert found.filter("lang = p.lang").count() >= 0.97 * found.count()
    odd = table(spark, ODD).select("doc_id", language_filters.predict_language(F.col("text"), filters).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang == "und" for r in odd[:4]] == [True, True, True, False] and all(0 <= r.p.score <= 1 for r in odd)
    none = language_filters.learn_languages(docs.limit(0))
    assert table(spark, ODD).select(language_filters.predict_language(F.col("text"), none).alias("p")).filter("p.lang != 'und'").count() == 0


def test_a_hundred_languages(spark):
    # Made-up languages: each writes all its words with three letters of its own.
    letters = [chr(0x4E00 + i) for i in range(300)]
    say = lambda k, seed: "".join(np.random.default_rng(seed).choice(letters[3 * k:3 * k + 3], 60))
    rows = spark.createDataFrame([(f"l{k:02}", say(k, s)) for k in range(100) for s in range(3)], "lang string, text string")
    filters = language_filters.learn_languages(rows)
    assert len(filters.languages) == 100 and filters.slots.shape[0] == 2
    new = spark.createDataFrame([(f"l{k:02}", say(k, 9)) for k in range(100)], "lang string, text string")
    found = new.select("lang", language_filters.predict_language(F.col("text"), filters).alias("p"))
    assert found.filter("lang != p.lang").count() == 0


def test_word_counts_and_endings_equal_plain_ones(spark):
    texts = [*ODD, "a ab Abc abc é", "ß A"]
    plain = Counter(w for t in texts for w in [*(t or "").encode().lower().split(), b""])
    got = markov_lm.count_words(table(spark, texts)).collect()
    assert {bytes(r.word): (r.n, r.ending) for r in got} == {w: (n, markov_lm._ending(w)) for w, n in plain.items()} and len(got) == len(plain)


def test_recursions_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(markov_lm, "STRETCH", 2)
    rng, n = np.random.default_rng(2), markov_lm.STATES
    model = markov_lm.Model(rng.dirichlet(np.ones(n)), rng.dirichlet(np.ones(n), n), rng.dirichlet(np.ones(7), n).T)
    texts = [np.array(t) for t in ([3, 1, 0], [0], [5, 5, 2, 6, 0])]
    starts, moves, emits, logs = np.zeros(n), np.zeros((n, n)), np.zeros((7, n)), []
    for t in texts:
        paths = {p: np.prod([model.start[p[0]], *(model.moves[a, b] for a, b in zip(p, p[1:])), *(model.emits[x, s] for x, s in zip(t, p))])
                 for p in np.ndindex(*[n] * len(t))}
        logs.append(math.log(sum(paths.values())))
        for p, chance in paths.items():
            share = chance / math.exp(logs[-1])
            starts[p[0]] += share
            for a, b in zip(p, p[1:]):
                moves[a, b] += share
            for x, s in zip(t, p):
                emits[x, s] += share
    assert np.allclose(markov_lm.log_likelihoods(model, texts), logs)
    for got, true in zip(markov_lm.expected_counts(model, texts), (starts, moves, emits)):
        assert np.allclose(got, true)


def test_language_model_learns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").unionByName(table(spark, ODD).withColumn("doc_id", -1 - F.col("doc_id")))
    texts = {r.doc_id: [*markov_lm.tokens((r.text or "").encode()), b""] for r in docs.collect()}
    seen = Counter(w for i, words in texts.items() if i % 5 for w in words)
    total, distinct = sum(seen.values()), len(seen)
    scores = []
    for most in (2000, markov_lm.LISTED):
        rows = markov_lm.score_texts(docs, F.col("doc_id") % 5 == 0, most).collect()
        assert len(rows) == len(texts) and all(math.isfinite(r.score) and r.score < 0 for r in rows)
        for r in rows:
            words = texts[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
            assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
        held = [r for r in rows if r.held_out]
        scores.append(sum(r.score for r in held))
        assert scores[-1] > sum(r.base_score for r in held)
    assert abs(scores[0] / scores[1] - 1) < 0.05
    assert markov_lm.score_texts(table(spark, ODD), F.lit(True)).count() == len(ODD)


def test_word_emissions_of_an_ending_sum_to_its_own():
    rng, n = np.random.default_rng(3), markov_lm.STATES
    expected = rng.dirichlet(np.ones(n), 9) * np.arange(1, 10)[:, None]
    shares, sizes = np.zeros((markov_lm.ENDINGS, n)), np.ones(markov_lm.ENDINGS)
    shares[4], sizes[4] = expected.sum(0) / 45, 1 + 45 + 9
    model = markov_lm.Model(np.full(n, 1 / n), np.eye(n), rng.dirichlet(np.ones(markov_lm.FIRST_WORD), n).T)
    v = markov_lm.Vocabulary((), np.zeros(0), 1, 46, 10, sizes)
    unseen = np.zeros((1, n))
    all_words = markov_lm.word_emissions(model, v, shares, np.full(10, 4), np.concatenate([expected, unseen]))
    assert np.allclose(all_words.sum(0), model.emits[5])
