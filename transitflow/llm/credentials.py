"""Find credentials in texts, linking parts that only matter together.

Three kinds of span are secrets by their form alone: ``assign`` (a password, secret, token
or API key given a value of 6 or more characters), ``access`` (an access-key identifier of
20 or more) and ``hex`` (24 or more hexadecimal digits). Three weaker kinds are ordinary
text on their own: ``login`` (a user or client name given a value), ``opaque`` (a mixed-case
token with digits, 20 or more characters) and ``endpoint`` (a service address). A weak span is reported
only where its complement co-occurs: a login beside a secret, an opaque token beside an
identifier, an endpoint beside both.

"Beside" means that at most ``SCOPE`` characters lie between the two. With the parts in order, one
pass from the left knows where the identifiers and secrets so far have ended, and one from the right
where the next ones begin. The search therefore stays inside the row and makes no pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.columns import free_name, let, put

SCOPE = 400

GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
# kind: pattern, the group whose length counts, its least length.
BASE = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key){GIVEN}([A-Za-z0-9+/_.=-]+)", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "login": (rf"\b(?i:user(?:name)?|login|account|client_?id){GIVEN}([A-Za-z0-9_.@+-]+)", 1, 3),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 20),
    "endpoint": (r"\b[a-z][a-z0-9+:]{1,20}://[^\s\"'<>]+", 0, 8),
}
KINDS = (*BASE, *WEAK)
# Something every text with a span contains; most texts stop here.
ANY = rf"(?i:password|passwd|secret|token|api_?key|(?:user(?:name)?|login|account|client_?id){GIVEN}[A-Za-z0-9_.@+-])|AKIA|[0-9a-f]{{24}}"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern from left to right, as (start, rank, end, kind), end exclusive, in code points."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    sizes = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(found, F.length).alias("size"),
                         F.transform(counted, F.length).alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>").alias("spans"))

    def step(seen: Column, m: Column) -> Column:
        begin = seen["at"] + m["gap"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (begin + m["size"]).alias("end"), F.lit(kind).alias("kind"))
        return F.struct((begin + F.coalesce(m["size"], F.lit(0))).alias("at"),
                        F.when(m["counted"] >= least, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(sizes, start, step, lambda seen: seen["spans"])).otherwise(start["spans"])


def _near(parts: Column, near: Column, far: Column) -> Column:
    """For each of ``parts``, whether an ``identifier`` and a ``secret`` come before it within ``SCOPE``.

    Every part has the edges ``near``, which faces the parts before it, and ``far``, as distances along ``parts``.
    """
    edges = F.arrays_zip(F.transform(parts, lambda p: p["kind"]).alias("kind"), near.alias("near"), far.alias("far"))
    nowhere = F.lit(-(1 << 31)).cast("long")
    start = F.struct(nowhere.alias("identifier"), nowhere.alias("secret"), F.array().cast("array<struct<identifier:boolean,secret:boolean>>").alias("found"))

    def step(seen: Column, p: Column) -> Column:
        reach = lambda name, *kinds: F.when(p["kind"].isin(*kinds), F.greatest(seen[name], p["far"])).otherwise(seen[name]).alias(name)
        beside = lambda name: (p["near"] - seen[name] <= SCOPE).alias(name)
        return F.struct(reach("identifier", "access", "login"), reach("secret", "assign", "hex", "opaque"),
                        F.array_append(seen["found"], F.struct(beside("identifier"), beside("secret"))).alias("found"))

    return F.aggregate(edges, start, step, lambda seen: seen["found"])


def _linked(parts: Column) -> Column:
    """For each of the ordered ``parts``, whether what it needs stands beside it."""
    edge = lambda of, name, sign: F.transform(of, lambda p: p[name].cast("long") * sign)
    back = F.reverse(parts)
    before = _near(parts, edge(parts, "start", 1), edge(parts, "end", 1))
    after = F.reverse(_near(back, edge(back, "end", -1), edge(back, "start", -1)))
    beside = F.zip_with(before, after, lambda a, b: F.struct(*[(a[c] | b[c]).alias(c) for c in ("identifier", "secret")]))
    return F.zip_with(parts, beside, lambda p, by: (
        F.when(p["kind"] == "login", by["secret"]).when(p["kind"] == "opaque", by["identifier"])
        .when(p["kind"] == "endpoint", by["identifier"] & by["secret"]).otherwise(True)))


def credential_spans(text: Column) -> Column:
    """All reported spans of the whole text: array of (start, rank, end, kind) by start, then kind.

    Spans of different kinds may overlap. A null or empty text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    parts = F.array_sort(reduce(lambda a, b: F.concat(a, b), [_spans(whole, k, *p) for k, p in {**BASE, **WEAK}.items()]))

    def reported(parts: Column) -> Column:
        return let(_linked(parts), lambda f: F.filter(parts, lambda p, i: F.get(f, i)))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.when(whole.rlike(ANY), let(parts, lambda p: F.when(F.size(p) > 0, reported(p)).otherwise(none))).otherwise(none)


def find_credentials(docs: DataFrame) -> DataFrame:
    """Add ``credentials``, the ``credential_spans`` of ``text``; an input column of that name is replaced.

    Rows are independent: repeated rows and ids each get their own spans, and no rows give none.
    """
    return put(docs, credentials=credential_spans(F.col("text")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_credentials(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """Replace every reported span of ``text`` by ``mark``; overlapping spans become one mark. Null texts stay null."""
    spans, text = free_name(docs, "_spans"), F.col("text")

    def cut(spans: Column) -> Column:
        seen = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
        plain = lambda s, end: F.substring(text, s["at"] + 1, end - s["at"])
        return F.aggregate(spans, seen, lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when((x["start"] >= s["at"]), F.concat(s["pieces"], F.array(plain(s, x["start"]), F.lit(mark)))).otherwise(s["pieces"]).alias("pieces"),
        ), lambda s: F.concat(F.array_join(s["pieces"], ""), plain(s, F.length(text))))

    found = docs.withColumn(spans, credential_spans(text))
    return found.withColumn("text", F.when(F.size(spans) > 0, cut(F.col(spans))).otherwise(text)).drop(spans)
