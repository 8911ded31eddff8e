"""Quality rules learned from labelled documents.

``text_statistics`` measures every whole text with built-in functions.
``learn_decision_list`` grows an ordered list of threshold conjunctions ("if more than 0.8
symbols a word and fewer than 30 % distinct words, reject") by sequential covering: grow a
rule condition by condition on two thirds of the labelled rows, prune it on the others, put
the rows it covers aside, go on with the rest. Every count the search needs is a Spark
aggregate over the labelled rows; the driver sees one small table of counts per step. The
result is plain data that ``DecisionList.column`` turns into one conditional expression, so
applying it to any number of documents is a projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.columns import free_name, let, place_among, put, words
from transitflow.session import checkpoint_dir

WINDOW = 8
SYMBOLS = r"[^#*$%&|<>]+"

FEATURES = ("mean_word_chars", "symbols_per_word", "capitals_share", "exclamations_per_word", "distinct_words_share",
            "repeated_lines_share", "repeated_words_share")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, features: Column | None = None) -> Column:
        """The test on the column of the feature's name, or on that field of the struct ``features``."""
        value = F.col(self.feature) if features is None else features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a row is rejected by the first whose conditions all hold, else kept."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def column(self, features: Column) -> Column:
        """The text of the first rule that rejects the struct ``features``, or null."""
        verdict = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            test = F.lit(True)
            for condition in rule:
                test = test & condition.column(features)
            verdict = F.when(test, F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
        return verdict


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more; ``hashes`` has one per window start."""

    def covered(ranked: Column) -> Column:
        same = lambda x, k: F.get(ranked, k)["h"] == x["h"]
        repeated = F.filter(ranked, lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
        # Each start adds the words up to the next start, at most one window.
        return let(F.sort_array(F.transform(repeated, lambda x: x["i"])), lambda starts: F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(ranked, covered))


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    ``n_words``; ``word_chars``, code points inside words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside 8-word windows that occur twice or more in the text;
    ``n_distinct_words``; ``n_capitals``; ``n_exclamations``.
    """
    whole = F.coalesce(text, F.lit(""))
    kept = lambda pattern: F.length(F.regexp_replace(whole, pattern, "")).cast("long")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of(found: Column) -> Column:
        n = F.size(found)
        hashes = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1))),
                                                 lambda i: F.xxhash64(F.slice(found, i, WINDOW))))
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(found)).cast("long").alias("n_distinct_words"),
            F.coalesce(let(hashes, _repeated_words), F.lit(0).cast("long")).alias("n_repeat_words"),
        )

    counts = let(words(text), of)
    return let(F.struct(
        counts.alias("words"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"),
        F.size(lines).cast("long").alias("lines"),
    ), lambda s: F.struct(
        s["words"]["n_words"].alias("n_words"),
        s["words"]["word_chars"].alias("word_chars"),
        kept(SYMBOLS).alias("n_symbols"),
        s["dup"].alias("n_dup_lines"),
        s["words"]["n_repeat_words"].alias("n_repeat_words"),
        s["words"]["n_distinct_words"].alias("n_distinct_words"),
        kept(r"\P{Lu}+").alias("n_capitals"),
        (F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        s["lines"].alias("n_lines"),
    ))


def quality_features(s: Column) -> dict[str, Column]:
    """The ratios that rules are learned on, from a ``text_statistics`` struct; 0 for a text without words."""
    per = lambda a, b: F.when(s[b] > 0, s[a] / s[b]).otherwise(F.lit(0.0))
    return {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "capitals_share": per("n_capitals", "word_chars"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
        "distinct_words_share": per("n_distinct_words", "n_words"),
        "repeated_lines_share": per("n_dup_lines", "n_lines"),
        "repeated_words_share": per("n_repeat_words", "n_words"),
    }


def base_failed(s: Column) -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated 8-word windows."""
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """Bits won on the covered bad rows by narrowing (p0 bad, n0 good) to (p, n)."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def learn_decision_list(rows: DataFrame, bad: str, features: tuple[str, ...] = FEATURES, cuts: int = 64,
                        max_conditions: int = 4, min_precision: float = 0.95, min_covered: int = 10) -> DecisionList:
    """Learn when a row is bad from ``rows`` with number columns ``features`` and boolean ``bad``.

    A rule joins the list only if at least ``min_precision`` of the pruning rows it covers
    are bad, and it covers ``min_covered`` growing rows; when the next rule fails this, the
    search ends. Rows with a null label or feature teach nothing. No rows, or rows of one
    class only, give an empty list that rejects nothing.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    known = rows.select(F.col(bad).cast("int").alias("bad"), *[F.col(f).cast("double").alias(f) for f in features]).na.drop()
    known = known.withColumn("grow", F.pmod(F.xxhash64(*features), F.lit(3)) != 0)
    known = known.repartition(max(2, spark.sparkContext.defaultParallelism // 2)).checkpoint()
    shares = [k / cuts for k in range(1, cuts)]
    quantiles = known.agg(*[F.percentile_approx(f, [0.0, *shares, 1.0], 10_000).alias(f) for f in features]).first()
    if quantiles[0] is None:
        return DecisionList()
    # Cut half-way between neighbouring quantiles, so that a rule keeps its distance from both.
    thresholds = [[(a + b) / 2 for a, b in zip(q, q[1:])] for q in (sorted(set(x)) for x in quantiles)]
    places = F.array(*[place_among(F.col(f), t) for f, t in zip(features, thresholds)])
    binned = known.withColumn("places", places).checkpoint()

    rules: list[tuple[Condition, ...]] = []
    left = F.lit(True)
    while True:
        rule: list[Condition] = []
        inside = left & F.col("grow")
        while len(rule) < max_conditions:
            counts = (binned.filter(inside).select("bad", F.posexplode("places").alias("f", "place"))
                      .groupBy("f", "place").agg(F.sum("bad").alias("p"), F.count("*").alias("all")).collect())
            all_p, all_n = (sum(f(c) for c in counts if c["f"] == 0) for f in (lambda c: c["p"], lambda c: c["all"] - c["p"]))
            if not all_p or not all_n:
                break
            found = []
            for f, cut in enumerate(thresholds):
                p = n = 0
                by_place = {c["place"]: c for c in counts if c["f"] == f}
                # Rows at place k lie above exactly the first k thresholds.
                for k, threshold in enumerate(cut):
                    if k in by_place:
                        p, n = p + by_place[k]["p"], n + by_place[k]["all"] - by_place[k]["p"]
                    found += [(_gain(p, n, all_p, all_n), p, f, False, threshold),
                              (_gain(all_p - p, all_n - n, all_p, all_n), all_p - p, f, True, threshold)]
            gain, covered, f, above, threshold = max(found, default=(0, 0, 0, False, 0.0))
            if gain <= 1e-9 or covered < min_covered:
                break
            rule.append(Condition(features[f], above, threshold))
            inside = inside & rule[-1].column()
        if not rule:
            return DecisionList(tuple(rules))
        # Prune: keep the shortest beginning of the rule that is purest on unseen rows.
        test, sums = left & ~F.col("grow"), []
        for condition in rule:
            test = test & condition.column()
            sums += [F.coalesce(F.sum(F.when(test, F.col("bad"))), F.lit(0)), F.count(F.when(test, 1))]
        seen = binned.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums)]).first()
        purity, k = max((seen[2 * i] / seen[2 * i + 1] if seen[2 * i + 1] else 0.0, -i) for i in range(len(rule)))
        if purity < min_precision:
            return DecisionList(tuple(rules))
        rule = rule[: 1 - k]
        rules.append(tuple(rule))
        covered = F.lit(True)
        for condition in rule:
            covered = covered & condition.column()
        left = left & ~covered


def learn_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DecisionList:
    """Rules for bad quality, from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    The search runs on at most about ``max_rows`` labelled documents, chosen by a hash of
    doc_id; the corpus itself is not needed. Texts that fail the fixed rules are left out,
    so that the learned ones describe what those miss.
    """
    known = labels.filter(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).alias("bad"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The chosen labels are bounded by max_rows. What is measured is stored before it is filtered, or
    # the filter would move below the join and measure all texts.
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("bad", text_statistics(F.col("text")).alias("s")).checkpoint()
    rows = rows.filter(~base_failed(F.col("s")))
    return learn_decision_list(rows.select("bad", *[c.alias(f) for f, c in quality_features(F.col("s")).items()]), "bad")


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``statistics`` (struct), ``base_failed``, ``rejected_by`` (text of the learned rule, or null) and ``kept``.

    Each row is judged alone: repeated rows and ids stay, and a null or empty text has too
    few words to be kept. Input columns with these names are replaced.
    """
    s, f = free_name(docs, "_s"), free_name(docs, "_f")
    measured = docs.withColumn(s, text_statistics(F.col("text")))
    measured = measured.withColumn(f, F.struct(*[c.alias(name) for name, c in quality_features(F.col(s)).items()]))
    failed, verdict = base_failed(F.col(s)), rules.column(F.col(f))
    return put(measured, statistics=F.col(s), base_failed=failed, rejected_by=verdict, kept=~failed & verdict.isNull()).drop(s, f)
