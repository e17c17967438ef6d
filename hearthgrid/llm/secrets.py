"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. From it follow the strings that every
match must hold, and from these the trigrams: a rule becomes alternatives,
each a set of trigrams that must all occur. The index lists which document
holds which of these trigrams. Intersecting its postings yields the
candidate documents of a rule, and only those are searched with the
expression. A rule without mandatory trigrams is searched for everywhere.

All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.stored import row_key, small_table, written


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 0  # characters that its last group, or else the match, must have
    group: int = 0


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of code host, chat and key file secrets.
MORE_RULES = (
    Rule("hosttoken", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chattoken", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("keyfile", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES


def required_trigrams(pattern: str) -> set[frozenset[str]]:
    """Alternatives of lower-case trigrams that any match holds; an empty
    set among them means that a match may hold none."""
    from re import _constants as code
    from re import _parser

    def trigrams(text: str) -> frozenset[str]:
        text = text.lower()
        return frozenset(text[i:i + 3] for i in range(len(text) - 2))

    # A state is (trigrams so far, the exact text that ends here).
    State = set[tuple[frozenset[str], str]]

    def ended(states: State) -> State:
        return {(held | trigrams(text), "") for held, text in states}

    def walk(nodes, states: State) -> State:
        for kind, value in nodes:
            if kind is code.LITERAL:
                states = {(held, text + chr(value)) for held, text in states}
            elif kind is code.IN and len(value) <= 8 and all(k is code.LITERAL for k, _ in value):
                states = {(held, text + chr(v)) for held, text in states for _, v in value}
            elif kind is code.SUBPATTERN:
                states = walk(value[3], states)
            elif kind is code.BRANCH:
                states = set().union(*(walk(branch, states) for branch in value[1]))
            elif kind is code.MAX_REPEAT and value[:2] == (0, 1):
                states = states | walk(value[2], states)
            elif kind is code.MAX_REPEAT and value[0] > 0:
                states = ended(walk(value[2], states))
            elif kind is not code.AT:
                states = ended(states)
        return states

    found = {held for held, _ in ended(walk(_parser.parse(pattern), {(frozenset(), "")}))}
    return {a for a in found if not any(b < a for b in found)}


def trigram_index(docs: DataFrame, grams: list[str], text: str = "text") -> DataFrame:
    """Postings ``gram, doc``: which of ``grams`` each text holds, in any
    case. ``docs`` has the key ``doc``."""
    lowered = docs.select("doc", F.lower(text).alias("lowered"))
    held = F.filter(F.array(*map(F.lit, grams)), lambda g: F.col("lowered").contains(g))
    return lowered.select("doc", F.explode(held).alias("gram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc, kinds``: the rules whose trigrams each document holds."""
    wanted = [(rule.kind, f"{rule.kind}-{n}", gram, len(grams))
              for rule in rules for n, grams in enumerate(
                  sorted(map(sorted, required_trigrams(rule.pattern)))) for gram in grams]
    # A few rows for each rule.
    queries = small_table(index.sparkSession, wanted,
                          "kind string, alternative string, gram string, size int")
    return (index.join(F.broadcast(queries), "gram")
            .groupBy("doc", "kind", "alternative", "size").agg(F.count_distinct("gram").alias("n"))
            .where("n = size").groupBy("doc").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: Rule, number: int) -> Column:
    """Array of ``start, number, stop, kind`` of a rule's leftmost matches
    that do not overlap, in characters."""
    # Each match is taken with the text since the one before.
    pattern = rf"\G(?s:(.*?))({rule.pattern})"

    def sizes(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)

    value = sizes(2 + rule.group) if rule.group else sizes(2)
    rows = F.arrays_zip(sizes(0).alias("step"), sizes(2).alias("size"), value.alias("value"))
    kind = "array<struct<start:int,number:int,stop:int,kind:string,value:int>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def add(state: Column, row: Column) -> Column:
        stop = state["at"] + row["step"]
        return F.struct(stop.alias("at"), F.concat(state["found"], F.array(F.struct(
            (stop - row["size"]).alias("start"), F.lit(number).alias("number"), stop.alias("stop"),
            F.lit(rule.kind).alias("kind"), row["value"].alias("value")))).alias("found"))

    every = F.aggregate(rows, empty, add, lambda state: state["found"])
    return F.filter(every, lambda m: m["value"] >= rule.least)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                 id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start, number, stop, kind``
    in the order of start and rule; ``number`` is the rule's place.

    Null and empty texts have none. Rows that repeat an id and text get the
    same result.
    """
    keyed = docs.withColumn("_doc", row_key(id_column, text))
    needs = {r.kind: required_trigrams(r.pattern) for r in rules}
    indexed = tuple(r for r in rules if frozenset() not in needs[r.kind])
    grams = sorted({g for r in indexed for grams in needs[r.kind] for g in grams})
    index = written(trigram_index(keyed.select(F.col("_doc").alias("doc"), text), grams, text),
                    "secrets-index")
    # Written, so that Spark knows its size when it chooses how to join.
    found = written(candidates(index, indexed), "secrets-candidates").select(
        F.col("doc").alias("_doc"), F.col("kinds").alias("_kinds"))

    none = F.array().cast("array<struct<start:int,number:int,stop:int,kind:string,value:int>>")
    parts = []
    for n, rule in enumerate(rules):
        searched = F.array_contains("_kinds", rule.kind) if rule in indexed else \
            F.col(text).rlike(rule.pattern)
        parts.append(F.when(searched, matches(F.col(text), rule, n)).otherwise(none))
    spans = F.transform(F.array_sort(F.concat(*parts)), lambda m: F.struct(
        m["start"].alias("start"), m["number"].alias("number"), m["stop"].alias("stop"),
        m["kind"].alias("kind")))
    return keyed.join(found, "_doc", "left").withColumn("secrets", spans).drop("_doc", "_kinds")


def masked(text: Column, secrets: Column) -> Column:
    """The text with each run of secrets replaced by its first kind."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, m: Column) -> Column:
        between = F.concat(state["out"], F.substring(text, state["at"] + 1, m["start"] - state["at"]),
                           F.lit("["), m["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], m["stop"]).alias("at"),
                        F.when(m["start"] >= state["at"], between).otherwise(state["out"]).alias("out"))

    return F.aggregate(secrets, start, add, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
