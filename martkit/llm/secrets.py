"""Secret scans through a trigram index, in DataFrame functions only.

Every match of a rule has to hold certain literal texts, and so their trigrams.
``trigram_query`` reads these off the rule's pattern as alternatives, each a
set of trigrams that must all occur. The index lists, for each trigram that any rule
asks for, the documents that hold it. Intersecting those lists gives each rule's
candidates, and only they are searched by the pattern itself. A rule without
mandatory trigrams, such as a run of hexadecimal digits, scans every document.
"""

from __future__ import annotations

import re._constants as parts
import re._parser as patterns
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: its pattern, the group that holds the secret, and the secret's least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which kinds at one place are listed.
RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]+", least=24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
#: The kinds that the base result covers.
BASE_KINDS = ("assign", "access", "hex")


def _literals(tree) -> list[list[str]]:
    """Alternatives for what a pattern must hold, each the literal texts of one way to match, in order."""
    ways = [[""]]
    for kind, value in tree:
        if kind is parts.LITERAL:
            ways = [[*way[:-1], way[-1] + chr(value).lower()] for way in ways]
            continue
        if kind is parts.SUBPATTERN:
            inner = _literals(value[-1])
        elif kind is parts.BRANCH:
            inner = [way for branch in value[1] for way in _literals(branch)]
        elif kind is parts.MAX_REPEAT and value[:2] == (0, 1) and len(value[2]) == 1 and value[2][0][0] is parts.LITERAL:
            inner = [[""], [chr(value[2][0][1]).lower()]]
        elif kind is parts.MAX_REPEAT and value[0] > 0:
            inner = [[*way, ""] for way in _literals(value[2])]
        else:
            inner = [["", ""]]  # anything may stand here
        # A way's texts join with their neighbours unless something unknown lies between.
        ways = [[*way[:-1], way[-1] + more[0], *more[1:]] for way in ways for more in inner]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams, one of which every match holds; empty if a match may hold none."""
    ways = {frozenset(text[i:i + 3] for text in way for i in range(len(text) - 2))
            for way in _literals(patterns.parse(pattern))}
    return [] if frozenset() in ways else sorted(ways, key=sorted)


def build_index(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Posting lists as rows ``trigram, document``, for the trigrams that ``rules`` ask for.

    ``document`` is a hash of ``doc_id``. Documents that share an id, or have none,
    share their postings, which only makes them candidates more often.
    """
    wanted = sorted({t for rule in rules for way in trigram_query(rule.pattern) for t in way})
    # Each step stands alone, so that a text is put into lower case once and searched in compiled code.
    texts = docs.select(F.xxhash64("doc_id").alias("document"), F.lower("text").alias("text"))
    held = texts.select("document", F.array(*[F.when(F.col("text").contains(t), F.lit(t)) for t in wanted]).alias("held"))
    return held.select("document", F.explode(F.array_compact("held")).alias("trigram")).distinct()


def candidates(index: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``document, kinds``: the rules for which the posting lists meet in a document."""
    ways = [(rule.kind, way) for rule in rules for way in trigram_query(rule.pattern)]
    # One pass over the postings: a document's trigrams are gathered, at most one of each that rules ask for.
    held = index.groupBy("document").agg(F.collect_set("trigram").alias("held"))
    met = [F.when(F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(way))))) == len(way), F.lit(kind))
           for kind, way in ways]
    return held.select("document", F.array_distinct(F.array_compact(F.array(*met))).alias("kinds")).where("size(kinds) > 0")


def _spans(rule: Rule) -> Column:
    """Start, end and kind of all matches in ``text`` from left to right, with offsets in characters.

    A text is what lies between the matches and the matches in turn, so their lengths give the places.
    """
    between, matches = F.split("text", rule.pattern, -1), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    secrets = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    lengths = F.zip_with(F.slice(between, 1, F.size(matches)), F.arrays_zip(matches.alias("m"), secrets.alias("s")),
                         lambda gap, x: F.struct(F.length(gap).alias("gap"), F.length(x["m"]).alias("size"),
                                                 F.length(x["s"]).alias("secret")))
    return F.filter(F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,secret:int>>").alias("found")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(done["found"], F.array(F.struct((done["at"] + x["gap"]).alias("start"),
                                                     (done["at"] + x["gap"] + x["size"]).alias("end"),
                                                     x["secret"].alias("secret")))).alias("found")),
        lambda done: done["found"]), lambda x: x["secret"] >= rule.least)


def find_secrets(docs: DataFrame, name: str = "secrets", rules: list[Rule] = RULES) -> DataFrame:
    """Add an array column ``name`` of ``start, order, end, kind`` for each secret in ``text``, sorted.

    Matches of one kind do not overlap; those of different kinds may. ``order`` is the
    kind's place among ``rules``. A missing or empty text has no secrets.
    """
    kinds = candidates(build_index(docs, rules), rules)
    found = docs.withColumn("__document", F.xxhash64("doc_id")).join(
        kinds.select(F.col("document").alias("__document"), F.col("kinds").alias("__kinds")), "__document", "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def secrets(order: int, rule: Rule) -> Column:
        spans = F.transform(_spans(rule), lambda x: F.struct(
            x["start"], F.lit(order).alias("order"), x["end"], F.lit(rule.kind).alias("kind")))
        worth = F.array_contains("__kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        return F.when(worth & F.col("text").rlike(_quick(rule)), spans).otherwise(none)

    columns = [secrets(order, rule) for order, rule in enumerate(rules)]
    return found.withColumn(name, F.array_sort(F.concat(*columns))).drop("__document", "__kinds")


def _quick(rule: Rule) -> str:
    """A pattern that every text with a long enough match has; it stops at the first."""
    if rule.group == 0 and rule.pattern.endswith("+"):
        return f"{rule.pattern[:-1]}{{{rule.least if rule.pattern[0] == '[' else 1},}}"
    return rule.pattern


def listed(secrets: Column) -> Column:
    """Secrets as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mask_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Put each secret's kind in angle brackets in its place in ``text``; secrets that overlap leave one mark."""
    def mask(done: Column, s: Column) -> Column:
        before = F.substring("text", done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(before, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], mark).alias("out"))

    found = find_secrets(docs, "__secrets", rules)
    masked = F.aggregate("__secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), mask,
                         lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("__secrets") > 0, masked).otherwise(F.col("text"))).select(*docs.columns)
