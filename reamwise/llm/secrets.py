"""Secrets such as passwords, access keys and tokens in documents.

Every rule is a regular expression.  The trigrams that its matches must hold
form a Boolean query; an inverted index of those trigrams over the documents
answers it by intersecting postings, and only the candidates are scanned with
the expression.  Rules without mandatory trigrams scan every text.  All work is
done by Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reamwise.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost non-overlapping matches whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In this order where two secrets start at the same place.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[0-9A-Za-z]{16,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^/\s:@]{1,64}:[^/\s:@]{3,64}@"),
)

_SPANS = "array<struct<start:long,place:int,end:long,kind:string>>"


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches in a text, as spans in code points (end exclusive)."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    steps = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("skipped"), matches.alias("match"),
                         values.alias("value"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["skipped"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(x["value"]) >= rule.least, F.concat(state["spans"], F.array(span))) \
            .otherwise(state["spans"])
        return F.struct(end.cast("long").alias("at"), kept.cast(_SPANS).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def trigram_postings(docs: DataFrame, trigrams: list[str], text: str = "text") -> DataFrame:
    """Inverted index of the given trigrams: one row (trigram, _k1, _k2) per document that holds one."""
    lower = docs.select("_k1", "_k2", F.lower(text).alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "_k1", "_k2")


def _candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(_k1, _k2, _kinds): the documents in the intersection of some alternative's postings, for each rule."""
    wanted = [F.struct(F.lit(t).alias("trigram"), F.lit(kind).alias("kind"), F.lit(i).alias("alternative"),
                       F.lit(len(grams)).alias("needed"))
              for kind, alternatives in queries.items() for i, grams in enumerate(alternatives) for t in sorted(grams)]
    asked = postings.sparkSession.range(1).select(F.explode(F.array(*wanted)).alias("w")).select("w.*")
    return (postings.join(F.broadcast(asked), "trigram")
            .groupBy("_k1", "_k2", "kind", "alternative", "needed").agg(F.count_distinct("trigram").alias("held"))
            .where("held = needed").groupBy("_k1", "_k2").agg(F.collect_set("kind").alias("_kinds")))


def _with_spans(docs: DataFrame, rules: tuple[Rule, ...], id: str, text: str) -> DataFrame:
    """``docs`` with the keys _k1 and _k2 of each row's id and text, and its secrets in _found.

    Candidates meet the texts in one hash join, in which the texts are the streamed
    side: they are moved once, never sorted, and scanned where they arrive.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    whole = F.coalesce(docs[text], F.lit(""))
    rows = docs.select("*", F.xxhash64(docs[id], whole).alias("_k1"), F.hash(whole, docs[id]).alias("_k2"))
    asked = {kind: query for kind, query in queries.items() if query}
    if asked:
        trigrams = sorted({t for alternatives in asked.values() for grams in alternatives for t in grams})
        candidates = _candidates(trigram_postings(rows, trigrams, text), asked)
        rows = rows.join(candidates.hint("shuffle_hash"), ["_k1", "_k2"], "left")
    none, body = F.array().cast(_SPANS), F.coalesce(F.col(text), F.lit(""))
    found = [F.when(F.array_contains("_kinds", r.kind), _spans(body, r, i)).otherwise(none) if queries[r.kind]
             else _spans(body, r, i) for i, r in enumerate(rules)]
    return rows.select(*docs.columns, "_k1", "_k2", F.array_sort(F.concat(none, *found)).alias("_found"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``spans`` and the keys k1 and k2 of the row's id and text.

    ``spans`` lists start, place (of the rule among ``rules``), end and kind of
    every secret, by start and place, in code points with the end exclusive.
    Secrets of different kinds may overlap.  Null and empty texts have none;
    repeated rows and null ids are handled like any other row.
    """
    return _with_spans(docs.select(id, text), rules, id, text).select(
        id, F.col("_k1").alias("k1"), F.col("_k2").alias("k2"), F.col("_found").alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets.

    Overlapping secrets are replaced together, by the kind of the first.  Texts
    without secrets, null and empty ones included, stay as they are, and so do all
    other columns.
    """
    body = F.col(text)

    def step(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        more = F.concat(state["out"], F.substring(body, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int")),
                        F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(apart, more).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("_found", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.substring(body, (s["at"] + 1).cast("int"), F.length(body))))
    return _with_spans(docs, rules, id, text).select(
        *[F.when(F.size("_found") > 0, masked).otherwise(body).alias(c) if c == text else F.col(c) for c in docs.columns])
