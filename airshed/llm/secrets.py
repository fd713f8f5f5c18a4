"""Secrets in texts, found through a trigram inverted index.

Each rule's pattern is reduced to the trigrams that any match must contain.
The index lists the documents of those trigrams; a rule's lists are combined,
and only the documents that remain are searched with the pattern itself. A
rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most strings that a part of a pattern may stand for and still be spelt out.
SPELLINGS = 64
#: Matches of a text that are placed together.
PART = 128
SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"
_parse, _ops = re._parser.parse, re._constants


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the shortest ``group`` that counts."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: ``assign`` keeps failing short values out of later matches, so their length is
#: tested after the search; runs of hex digits and key ids are whole either way.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _spellings(parsed) -> set[str] | None:
    """All strings a pattern part matches, if they are few."""
    texts = {""}
    for op, arg in parsed:
        if op is _ops.LITERAL:
            part = {chr(arg)}
        elif op is _ops.IN and all(o is _ops.LITERAL for o, _ in arg):
            part = {chr(c) for _, c in arg}
        elif op is _ops.SUBPATTERN:
            part = _spellings(arg[3])
        elif op is _ops.BRANCH:
            parts = [_spellings(p) for p in arg[1]]
            part = None if None in parts else set().union(*parts)
        elif op is _ops.MAX_REPEAT and arg[1] == 1:
            part = _spellings(arg[2])
            part = part and part | {""}
        else:
            part = None
        if part is None or len(texts) * len(part) > SPELLINGS:
            return None
        texts = {a + b for a, b in product(texts, part)}
    return texts


def mandatory_trigrams(pattern: str) -> list[list[tuple[str, ...]]]:
    """A Boolean trigram query that every match of ``pattern`` fulfils.

    The outer list is a conjunction of alternatives; each alternative lists
    trigrams that all occur. Case is folded. An empty query demands nothing.
    """
    clauses, run = [], [[]]
    for item in _parse(pattern):
        if _spellings([item]) is None:
            run.append([])
        else:
            run[-1].append(item)
    for part in run:
        texts = _spellings(part)
        if texts is None:  # too many together: each item alone still holds
            clauses += [_spellings([item]) for item in part]
        else:
            clauses.append(texts)
    return [_shortest([{t.lower()[k:k + 3] for k in range(len(t) - 2)} for t in texts])
            for texts in clauses if all(len(t) >= 3 for t in texts)]


def _shortest(alternatives: list[set[str]]) -> list[tuple[str, ...]]:
    """Alternatives in order, without those that another one implies."""
    kept = [a for a in alternatives if not any(b < a for b in alternatives)]
    return sorted({tuple(sorted(a)) for a in kept})


def _keys() -> list[Column]:
    return [F.xxhash64("doc_id", "text").alias("_k1"), F.xxhash64("text", "doc_id").alias("_k2")]


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Rows (trigram, _k1, _k2): which documents hold which of the ``trigrams``."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(low.contains(t), F.lit(t)) for t in trigrams]))
    return docs.select(F.explode(held).alias("trigram"), *_keys()).distinct()


def _candidates(docs: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Documents that fulfil some rule's trigram query, with the rules' kinds."""
    trigrams = sorted({t for q in queries.values() for clause in q for alt in clause for t in alt})
    held = trigram_postings(docs, trigrams).groupBy("_k1", "_k2").agg(
        F.collect_set("trigram").alias("held"))

    def fulfils(query: list) -> Column:
        return reduce(Column.__and__, [reduce(Column.__or__, [
            reduce(Column.__and__, [F.array_contains("held", t) for t in alt]) for alt in clause])
            for clause in query])
    kinds = F.array_compact(F.array(*[F.when(fulfils(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("_k1", "_k2", kinds.alias("_kinds")).where(F.size("_kinds") > 0)


def _in_parts(items: Column, walk: Callable[[Column, Column], Column], kind: str) -> Column:
    """The ``out`` of each part of an array that is walked from its start.

    ``walk`` takes the struct (at, ...) that the part before left and a part. Appending
    copies what is there, so parts keep the work on a long array from growing with its square.
    """
    def join(acc: Column, part: Column) -> Column:
        return _named(walk(acc, part), lambda w: F.struct(
            w["at"].alias("at"), F.concat(acc["parts"], F.array(w["out"])).alias("parts")))

    def run(items: Column) -> Column:
        last = F.greatest(F.floor((F.size(items) - 1) / PART), F.lit(0)).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * PART + 1, PART))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("parts"))
        return F.aggregate(parts, start, join)["parts"]
    return _named(items, run)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(rule: Rule, order: int) -> Column:
    """Matches of a rule as structs (start, order, kind, end) in code points."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    value = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    gaps = F.split("text", rule.pattern, -1)
    sizes = F.zip_with(found, value, lambda match, v: F.struct(
        F.length(match).alias("size"), (F.length(v) >= rule.least).alias("counts")))
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), sizes, lambda gap, s: F.struct(
        F.length(gap).alias("gap"), s["size"].alias("size"), s["counts"].alias("counts")))

    def step(acc: Column, s: Column) -> Column:
        start = acc["at"] + s["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"),
                        F.lit(rule.kind).alias("kind"), (start + s["size"]).alias("end"))
        return F.struct((start + s["size"]).alias("at"),
                        F.when(s["counts"], F.concat(acc["out"], F.array(span).cast(SPANS)))
                        .otherwise(acc["out"]).alias("out"))

    def walk(acc: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(acc["at"].alias("at"), F.array().cast(SPANS).alias("out")), step)
    return F.flatten(_in_parts(steps, walk, SPANS))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``: structs (start, order, kind, end), sorted.

    Offsets count code points and ``end`` is exclusive; ``order`` is the place of
    the rule. Matches of one rule don't overlap, those of several may. Null and
    empty texts have no spans. Repeated rows get equal answers; other columns
    stay, and a column named spans is replaced.
    """
    queries = {rule.kind: mandatory_trigrams(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    none = F.array().cast(SPANS)
    keyed = docs.select("*", *_keys())
    if indexed:
        # The candidates grow with the corpus, so they are never broadcast.
        keyed = keyed.join(_candidates(docs, indexed).hint("merge"), ["_k1", "_k2"], "left")
    found = []
    for order, rule in enumerate(rules):
        search = (F.array_contains("_kinds", rule.kind) if rule.kind in indexed
                  else F.col("text").rlike(rule.pattern))
        found.append(F.when(search, _spans(rule, order)).otherwise(none))
    return (keyed.withColumn("spans", F.sort_array(F.concat(*[F.coalesce(f, none) for f in found])))
            .drop("_k1", "_k2", "_kinds"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redacted(mask: str = "[SECRET]") -> Column:
    """The text with every span, or group of overlapping spans, replaced by ``mask``."""
    def walk(acc: Column, part: Column) -> Column:
        # Only the stretch of text under this part is cut up.
        end = F.greatest(F.array_max(F.transform(part, lambda s: s["end"])), acc["at"])
        text = F.substring("text", acc["at"] + 1, end - acc["at"])

        def step(done: Column, s: Column) -> Column:
            between = F.substring(done["text"], done["at"] - acc["at"] + 1, s["start"] - done["at"])
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text"),
                            F.when(s["start"] < done["at"], done["out"])
                            .otherwise(F.concat(done["out"], between, F.lit(mask))).alias("out"))
        return F.aggregate(part, F.struct(acc["at"].alias("at"), text.alias("text"), F.lit("").alias("out")), step)
    last = F.array_max(F.transform("spans", lambda s: s["end"]))
    return F.when(F.size("spans") > 0, F.concat(
        F.array_join(_in_parts(F.col("spans"), walk, "string"), ""),
        F.substring("text", last + 1, F.length("text")))).otherwise(F.col("text"))
