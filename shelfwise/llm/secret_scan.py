"""Secret scanning with format rules and a character model of random strings.

Three format rules find assigned values, access keys and long hexadecimal runs.
Long tokens that no rule covers are judged by two first-order Markov models of
characters, one of random strings and one of ordinary words and identifiers:
a token whose log-likelihood ratio favours "random" strongly is reported too.

Training and scanning use DataFrame expressions only.  The trained model is one
ratio per pair of characters, a fixed number of values.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import unused_name, whole_text

#: Kinds in reporting order, with the pattern, the group that holds the value and its least length.
#: A run of one character class is found whole or not at all, so its least length is part of the
#: pattern; an assignment too short to report still uses up its text, so its length is checked afterwards.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    ("assign", ASSIGN, 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Tokens that the character model judges: long ones, of letters alone too.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Tokens that ordinary text is learnt from, of the same characters, so that paths and rules of dashes count as ordinary.
WORD = r"[A-Za-z0-9+/_=-]{4,}"
MODEL_KIND = "random"
SPANS = "array<struct<start:int,kind:int,end:int,token:string>>"
#: Elements of an array that are worked through in one go.
CHUNK = 256
_FAR = 2**31 - 1

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_N = len(ALPHABET) + 1  # position 0 stands for every other character

#: Log-likelihood ratio (natural logarithm) from which a token counts as random.
MIN_RATIO = 12.0
#: Random strings made to learn from.
SAMPLE_STRINGS = 6_000
#: Pairs that the counts of a larger corpus are scaled down to, so that ratios do not grow with it.
MOST_PAIRS = 10_000_000
#: Weight of the overall character frequencies, in seen pairs, in each distribution.
PRIOR = 20


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, merge: Callable[[Column, Column], Column], start: int) -> Column:
    """Running results of ``merge`` over an array of integers, from ``start`` on.

    Arrays that grow by one element are copied each time, so they are built in
    chunks: first inside each chunk, then over the chunks' last values.
    """

    def scan(items: Column) -> Column:
        def add(done: Column, item: Column) -> Column:
            return F.array_append(done, merge(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(start)), item))

        return F.aggregate(items, F.array().cast("array<int>"), add)

    def join(chunks: Column) -> Column:
        def shift(before: Column) -> Column:
            return F.flatten(
                F.transform(
                    chunks,
                    lambda chunk, i: _with(
                        F.coalesce(F.get(before, i - 1), F.lit(start)), lambda b: F.transform(chunk, lambda x: merge(b, x))
                    ),
                )
            )

        return _with(scan(F.transform(chunks, lambda chunk: F.element_at(chunk, -1))), shift)

    def cut(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK))
        return F.when(F.size(items) <= CHUNK, scan(items)).otherwise(
            _with(F.transform(firsts, lambda i: scan(F.slice(items, i, CHUNK))), join)
        )

    return _with(values, cut)


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Array of the matches of ``pattern``: start and end in code points (end exclusive), kind and the matched text.

    The gaps between matches and the matches themselves alternate in the text,
    so running lengths give the positions.
    """
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), values.alias("value"))

    def place(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["hit"]))
        ends = _running(lengths, lambda a, b: a + b, 0)
        spans = F.zip_with(
            parts,
            ends,
            lambda p, end: F.when(
                F.length(p["value"]) >= least,
                F.struct(
                    (end - F.length(p["hit"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), p["hit"].alias("token")
                ),
            ),
        )
        return F.filter(spans, lambda s: s.isNotNull())

    return F.when(text.rlike(pattern), _with(parts, place)).otherwise(F.array().cast(SPANS))


def _outside_rules(spans: Column) -> Column:
    """The spans of the character model that overlap none of a rule, from a sorted array of both kinds."""

    def of_rule(span: Column) -> Column:
        return span["kind"] < len(RULES)

    def choose(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(of_rule(s), s["end"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda s: F.when(of_rule(s), s["start"]).otherwise(_FAR))
        around = F.arrays_zip(
            spans.alias("span"),
            _running(ends, F.greatest, 0).alias("covered"),
            F.reverse(_running(starts, F.least, _FAR)).alias("next"),
        )
        free = F.filter(
            around,
            lambda a: ~of_rule(a["span"]) & (a["covered"] <= a["span"]["start"]) & (a["next"] >= a["span"]["end"]),
        )
        return F.transform(free, lambda a: a["span"])

    return _with(spans, choose)


def _pairs(token: Column) -> Column:
    """Index of each pair of neighbouring characters of ``token`` in the table of ratios, from 0."""
    places = F.transform(F.split(token, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    return F.zip_with(
        F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: a * _N + b
    )


def train_ratios(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio, random against ordinary, of each pair of characters.

    ``samples`` holds token and is_random.  Each first character has its own
    distribution of second characters in both models, smoothed towards how often
    each character comes at all.
    """
    times = F.col("count")
    seen = (
        samples.filter(F.length("token") > 1)
        .groupBy("token", "is_random")
        .count()
        .select("is_random", "count", F.explode(_pairs(F.col("token"))).alias("pair"))
        .groupBy("pair")
        .agg(
            F.sum(F.when(F.col("is_random"), times).otherwise(0)).alias("random"),
            F.sum(F.when(F.col("is_random"), 0).otherwise(times)).alias("ordinary"),
        )
        .collect()
    )
    counts = {r["pair"]: (r["random"], r["ordinary"]) for r in seen}
    logs = []
    for model in (0, 1):
        scale = min(1.0, MOST_PAIRS / max(1, sum(c[model] for c in counts.values())))
        grid = [[scale * counts.get(a * _N + b, (0, 0))[model] for b in range(_N)] for a in range(_N)]
        alone = [sum(row[b] for row in grid) + 1 for b in range(_N)]
        total = sum(alone)
        logs.append(
            [
                math.log((n + PRIOR * alone[b] / total) / (sum(row) + PRIOR))
                for row in grid
                for b, n in enumerate(row)
            ]
        )
    return [random - ordinary for random, ordinary in zip(*logs)]


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled tokens: the words of all documents, once for each, and strings that are random by making.

    Tokens long enough to be judged, which may be secrets, and long numbers are
    left out.  The random strings are digests in base 64, in hexadecimal and in
    capitals with digits.
    """
    words = (
        docs.select(whole_text(text).alias("text"))
        .select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("token"))
        .filter(~F.col("token").rlike(r"[0-9]{5}") & (F.length("token") < 16))
        .select("token", F.lit(False).alias("is_random"))
    )
    digest = F.sha2(F.concat(F.lit("sample "), F.col("id").cast("string")), 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 40)
    made = F.when(F.col("id") % 3 == 0, base64).when(F.col("id") % 3 == 1, F.substring(digest, 1, 40))
    strings = docs.sparkSession.range(SAMPLE_STRINGS).select(
        made.otherwise(F.upper(F.regexp_replace(base64, "[+/=]", ""))).alias("token"), F.lit(True).alias("is_random")
    )
    return words.unionByName(strings)


def find_secrets(
    docs: DataFrame, ratios: list[float], text: str = "text", out: str = "secrets", min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Add ``out``: the secrets of each text as an ordered array of (start, kind, end).

    Kinds count from 0: the format rules in order, then the character model.
    Spans of the model never overlap those of a rule.  Null counts as empty.
    """
    whole = whole_text(text)
    by_rule = F.concat(*[_spans(whole, k, *rule) for k, (_, *rule) in enumerate(RULES)])
    rules = unused_name(docs, "by_rule")
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def is_random(token: Column) -> Column:
        total = F.aggregate(_pairs(token), F.lit(0.0), lambda acc, p: acc + F.get(table, p))
        return total >= min_ratio

    tokens = _spans(whole, len(RULES), CANDIDATE, 0, 16)
    free = F.when(F.size(rules) > 0, _outside_rules(F.array_sort(F.concat(rules, tokens)))).otherwise(tokens)
    judged = F.filter(free, lambda t: is_random(t["token"]))
    found = F.when(whole.rlike(CANDIDATE), F.concat(rules, judged)).otherwise(F.col(rules))
    places = F.transform(F.array_sort(found), lambda t: F.struct(*[t[c].alias(c) for c in ("start", "kind", "end")]))
    return docs.withColumn(rules, by_rule).withColumn(out, places).drop(rules)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k, *_ in RULES], F.lit(MODEL_KIND))
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(
                ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string")
            ),
        ),
        ",",
    )


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, the number of secrets by format rule, a digest of their spans, and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the rules' spans
    as kind:start:end joined by commas) and spans (the model's included).
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = find_secrets(rows, train_ratios(labelled_tokens(rows)))
    base = F.filter("secrets", lambda s: s["kind"] < len(RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, (name, *_) in enumerate(RULES)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
