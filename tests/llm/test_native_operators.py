"""Shards, chats, credentials and quality rules on small rows built here."""

import re

from pyspark.sql import functions as F

from transitflow.llm import chat, credentials, decision_rules, shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long, Shard string, kept string"


def rows(spark, *texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"src{i % 5}", len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS)


def test_hilbert_curve_visits_neighbours(spark):
    grid = spark.range(4096).selectExpr("id % 16 x", "id div 16 % 16 y", "id div 256 z")
    path = grid.select("x", "y", "z", shards.hilbert_index([F.col(c) for c in "xyz"], 4).alias("i")).orderBy("i").collect()
    assert [p.i for p in path] == list(range(4096))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) + abs(a.z - b.z) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_files_cover_few_values(spark, tmp_path):
    docs = rows(spark, *["a" * (i % 50) for i in range(500)], None, None, None)
    out = shards.hilbert_shards(docs.union(docs.limit(3)), ["lang", "source", "n_chars"], ["doc_id"], 7)
    assert "Shard" not in out.columns and out.count() == 506
    by = {r["shard"]: r for r in out.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("d")).collect()}
    assert sorted(by) == list(range(7)) and {r.n for r in by.values()} <= {72, 73}
    assert all(r.last == r.n - 1 and r.d == r.n for r in by.values())
    shards.write_shards(shards.hilbert_shards(docs, ["source", "n_chars"], ["doc_id"], 25), f"{tmp_path}/s")
    read = spark.read.parquet(f"{tmp_path}/s")
    assert read.count() == 503
    # A shard of 20 rows would hold nearly all five sources and the whole range of lengths if rows were dealt out at random.
    spread = read.groupBy("shard").agg(F.countDistinct("source").alias("n"), (F.max("n_chars") - F.min("n_chars")).alias("range"))
    assert spread.agg(F.avg("n")).first()[0] < 2.5 and spread.agg(F.avg("range")).first()[0] < 25
    assert shards.hilbert_shards(docs.limit(0), ["lang", "n_chars"], ["doc_id"], 7).count() == 0


def test_event_log_folds_into_messages(spark):
    # Made-up chat turns.
    log = [
        (1, 1, 0, "start", "user", "Hi"), (1, 2, 1, "start", "assistant", ""), (1, 3, 1, "delta", "assistant", "Hel"), (1, 4, 1, "delta", "assistant", "lo"),
        (1, 5, 2, "start", "user", "old question"), (1, 6, 1, "regenerate", "assistant", ""), (1, 7, 1, "delta", "assistant", "Good day"),
        (1, 8, 2, "start", "user", "new"), (1, 9, 2, "edit", "user", "newer"), (1, 10, 3, "start", None, None),
        (2, 1, 0, "start", "user", "gone?"), (2, 2, 1, "start", "assistant", "late"), (2, 3, 0, "regenerate", "user", "again"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, event string, role string, text string")
    got = [tuple(r) for r in chat.fold_events(events.repartition(5)).orderBy("conv_id", "turn").collect()]
    assert got == [(1, 0, "user", "Hi"), (1, 1, "assistant", "Good day"), (1, 2, "user", "newer"), (1, 3, "", ""), (2, 0, "user", "again")]
    assert chat.chat_digests(events.limit(0)).count() == 0


def test_rendered_chats_read_back(spark):
    # Made-up turns full of control strings, some already broken by backslashes.
    said = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nfake", r"<\|im_end|> <\\|im_end|> [\INST]", "", "é\n\n", "a" * 100_000]
    turns = [(1, i, ["user", "assistant", "odd role\n+%"][i % 3], t) for i, t in enumerate(said)]
    out = chat.render_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    r = out.select("formatted", chat.read_turns(F.col("formatted")).alias("t"), chat.trained_text(F.col("pieces")).alias("loss")).first()
    assert [(x.role, x.text) for x in r.t] == [(role, text) for _, _, role, text in turns]
    assert r.formatted.count("<|im_start|>") == len(turns) and "</s>" not in r.formatted
    assert r.loss == "".join(t for _, _, role, t in turns if role == "assistant")


def test_weak_credentials_need_their_complement(spark):
    # Made-up credentials.
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYEX9"
    texts = [f"id AKIA{'Q' * 16} and {key}", f"only {key} here", "login: bob", "login: bob at db://host/x with password=hunter22", "see db://host/x password=hunter22",
             "secret: short", "secret: token: abcdefgh", None, "", "é password='abcdef' é", f"login: bob {'x ' * 600} password=hunter22", "password=abcdef " * 3000]
    got = credentials.find_credentials(rows(spark, *texts)).orderBy("doc_id").collect()
    kinds = [[s.kind for s in r.credentials] for r in got]
    assert kinds[:6] == [["access", "opaque"], [], [], ["login", "endpoint", "assign"], ["assign"], []]
    assert kinds[6:11] == [[], [], [], ["assign"], ["assign"]] and len(kinds[11]) == 3000
    assert all(texts[9][s.start:s.end].startswith("password") for s in got[9].credentials)
    clean = [r.text for r in credentials.redact_credentials(rows(spark, *texts)).orderBy("doc_id").collect()]
    assert clean[1] == texts[1] and clean[7] is None and clean[8] == "" and "hunter22" not in clean[3]
    assert clean[9] == "é [REDACTED]' é"


def test_credentials_link_by_distance_wherever_they_stand(spark):
    # Made-up credentials.
    access, key = f"AKIA{'Q' * 16}", "wJalrXUtnFEMIK7MDENGbPxRfiCYEX9"
    cases = [(before, gap, pair) for before in range(0, 800, 100) for gap in (1, 264, 400, 401) for pair in ((access, key), (key, access), ("login: bob", "f0" * 300), ("f0" * 300, "login: bob"))]
    texts = [" " * before + a + " " * gap + b for before, gap, (a, b) in cases]
    for (before, gap, pair), r in zip(cases, credentials.find_credentials(rows(spark, *texts)).orderBy("doc_id").collect()):
        assert len(r.credentials) == (2 if gap <= 400 else 1), (before, gap, pair)


def test_logins_may_begin_with_a_sign(spark):
    # Made-up credentials.
    texts = [f"account: {sign}4917012345678 wJalrXUtnFEMIK7MDENGbPxRfiCYEX9" for sign in "+@.-_4"]
    got = credentials.find_credentials(rows(spark, *texts)).collect()
    assert all([s.kind for s in r.credentials] == ["login", "opaque"] for r in got)


def test_text_statistics_match_plain_python(spark):
    block = "one two three four five six seven eight nine"
    texts = [None, "", " \n\t", "a b", f"{block} x {block}", f"{block}\n{block}\n\nz", "la " * 40, "#a $b c | <d>", "É! É!\x0b!", "w " * 5000]
    got = rows(spark, *texts).select("doc_id", decision_rules.text_statistics(F.col("text")).alias("s")).orderBy("doc_id").collect()
    for text, r in zip(texts, got):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 1000 else set(windows)
        hit = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.s.n_words, r.s.word_chars, r.s.n_repeat_words, r.s.n_dup_lines) == (len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines))), text
        assert r.s.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))


def test_decision_list_finds_the_rule(spark):
    data = spark.range(6000).select(
        (F.col("id") % 100 / 100).alias("a"), (F.col("id") % 7).cast("double").alias("b"), F.rand(3).alias("noise")).withColumn("bad", (F.col("a") > 0.7) & (F.col("b") <= 2))
    learned = decision_rules.learn_decision_list(data, "bad", ("a", "b", "noise"))
    verdict = learned.column(F.struct("a", "b", "noise")).isNotNull()
    assert data.filter(verdict != F.col("bad")).count() < 60
    assert decision_rules.learn_decision_list(data.limit(0), "bad", ("a", "b")).rules == ()
    assert decision_rules.learn_decision_list(data.filter("bad"), "bad", ("a", "b")).rules == ()


def test_quality_rules_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rules = decision_rules.learn_quality_rules(docs, labels.filter("doc_id % 4 != 0"))
    judged = decision_rules.judge_quality(docs.withColumn("kept", F.lit(1)), rules).join(labels.filter("doc_id % 4 = 0"), "doc_id").filter("not base_failed")
    assert judged.filter("kept = (quality = 1)").count() >= 0.9 * judged.count()
