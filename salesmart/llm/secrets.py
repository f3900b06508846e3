"""Secret scan over whole texts with an inverted index of trigrams.

For each rule the trigrams that any match must contain are derived from its regular
expression as a Boolean query (one of several sets of trigrams).  A posting lists each
document under every such trigram it holds; intersecting the postings leaves the
candidate documents of a rule, and only those are searched with the expression.  Rules
without mandatory trigrams search every text.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A set of characters up to this size is written out when looking for trigrams.
SMALL_CLASS = 6
# Trigrams of each set that are indexed.
TRIGRAMS_KEPT = 3


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long a group of it must be."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


# A private key up to its end line.  Where that is missing, its headers and all that
# follows in long base64 runs or whole lines of base64; line breaks may be written as \n.
_GAP = r"""(?:[\s"'+>]|\\[nr])*+"""
_LINE_BREAK = r"""[\x20\t"'+]*+(?:\r\n?|\n|(?:\\r)?\\n)[\x20\t"'+>]*+"""
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    "[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----|"
    rf"(?:{_GAP}(?:Proc-Type:\s*4,ENCRYPTED|DEK-Info:\s*[A-Z0-9-]+,[0-9A-Fa-f]+))*+"
    rf"(?:{_GAP}[A-Za-z0-9+/=]{{32,}}+|{_LINE_BREAK}[A-Za-z0-9+/=]++(?=[\x20\t]*(?:[\r\n\\\"']|\z)))*+)"
)

BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        at_least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

_SPAN = "array<struct<start: int, place: int, end: int>>"


def _alternatives(pattern: str, at: int = 0) -> tuple[list[str], int]:
    """Strings that stand for a pattern, a newline where anything may stand.

    Reads up to the group's closing bracket and also returns the position behind it.
    """
    branches: list[str] = []
    strings = [""]
    while at < len(pattern) and pattern[at] != ")":
        char = pattern[at]
        if char == "|":
            branches, strings, at = branches + strings, [""], at + 1
            continue
        if char == "(":
            looks_ahead = pattern.startswith(("(?=", "(?!"), at)
            if looks_ahead:
                at += 2
            elif pattern.startswith("(?", at):
                at = pattern.index(":", at)
            part, at = _alternatives(pattern, at + 1)
            part = [""] if looks_ahead else part
        elif char == "[":
            end = pattern.index("]", at + 2)
            inside = pattern[at + 1 : end]
            small = len(inside) <= SMALL_CLASS and not set(inside) & set("^-\\")
            part, at = (list(inside) if small else ["\n"]), end + 1
        elif char == "\\":
            if pattern[at + 1] == "x":
                part, at = [chr(int(pattern[at + 2 : at + 4], 16))], at + 4
            else:
                part, at = (["\n"] if pattern[at + 1].isalnum() else [pattern[at + 1]]), at + 2
        else:
            part, at = (["\n"] if char in ".^$" else [char]), at + 1
        if at < len(pattern) and pattern[at] in "?*+{":
            if pattern[at] == "?":
                part = ["", *part]
            elif pattern[at] == "+":
                part = [p + "\n" for p in part]
            else:
                part = ["\n"]
            at = pattern.index("}", at) + 1 if pattern[at] == "{" else at + 1
            # A possessive quantifier.
            at += pattern.startswith("+", at)
        strings = [a + b for a, b in product(strings, part)]
    return branches + strings, at + 1


def _rarest(trigrams: set[str]) -> set[str]:
    """The few trigrams that single a set out; the rest would only lengthen the index."""
    common = "etaoinsrh"
    return set(sorted(trigrams, key=lambda t: (sum(c in common for c in t), t))[:TRIGRAMS_KEPT])


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams, one of which every match holds in full.

    Long sets are cut to the trigrams with the rarest letters.  Empty when
    the pattern has a way to match without any certain trigram.
    """
    sets = []
    for string in _alternatives(pattern)[0]:
        runs = string.lower().split("\n")
        sets.append({run[i : i + 3] for run in runs for i in range(len(run) - 2)})
    if not all(sets):
        return []
    return [_rarest(s) for i, s in enumerate(sets) if not any(t < s or (t == s and j < i) for j, t in enumerate(sets))]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row (trigram, doc_id) for each of ``trigrams`` in each text, whatever its case."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    # The lambda's argument holds the lower-case text, so that it is made once a row.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return docs.select(F.explode(F.get(held, F.lit(0))).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Documents that may match a rule, with a flag per kind, from the intersected postings."""
    trigrams = sorted({t for query in queries.values() for part in query for t in part})
    held = postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    flags = []
    for kind, query in queries.items():
        flag = F.lit(False)
        for part in query:
            wanted = F.array(*[F.lit(t) for t in sorted(part)])
            flag = flag | (F.size(F.array_intersect(wanted, "held")) == len(part))
        flags.append(flag.alias(kind))
    return held.select(F.col("doc_id").alias("candidate_id"), F.struct(*flags).alias("candidate"))


def _matches(rule: Rule, place: int) -> Column:
    """Spans of the rule's matches in ``text``, in code points."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    between = F.split("text", rule.pattern, -1)
    steps = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("before"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["before"])
        end = start + F.length(step["found"])
        good = F.length(F.regexp_extract(step["found"], rule.pattern, rule.group)) >= rule.at_least
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"))
        spans = F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    state = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(steps, state, add, lambda last: last["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, carry: bool = False) -> DataFrame:
    """All secrets in each text.

    Returns ``doc_id``, ``text`` and ``secrets``, an array of (start, place, end): the
    span in code points (end exclusive) and the rule's place in ``rules``, ordered by
    start and place.  With ``carry`` the whole row of ``docs`` follows as the struct
    ``row``.  Matches of one rule do not overlap, those of different rules may.
    Null and empty texts have no secrets; rows that share a doc_id, or have none, are
    each searched.
    """
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if carry else []
    docs = docs.select("doc_id", "text", *row)
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    none = F.array().cast(_SPAN)
    parts = []
    for place, rule in enumerate(rules):
        likely = F.col(f"candidate.{rule.kind}") if rule.kind in queries else F.col("text").rlike(rule.pattern)
        parts.append(F.when(likely, _matches(rule, place)).otherwise(none))
    columns = docs.columns
    if queries:
        likely = candidates(docs, queries)
        docs = docs.join(likely, docs["doc_id"].eqNullSafe(likely["candidate_id"]), "left")
    return docs.select(*columns, F.array_sort(F.concat(*parts)).alias("secrets"))


def spans_text(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ","
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans share one.

    All rows and columns stay; null texts stay null.
    """
    found = find_secrets(docs, rules, carry=True)

    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], between, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(
        "secrets", state, add, lambda last: F.concat(last["out"], F.substring("text", last["at"] + 1, F.length("text")))
    )
    masked = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return found.select(*[masked.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
