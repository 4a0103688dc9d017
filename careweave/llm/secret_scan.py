"""Find secrets in texts with a trigram index in front of the patterns.

From each pattern a Boolean query over trigrams is derived that every match
must satisfy. An inverted index holds, for the trigrams of all queries, the
documents that contain them; intersecting its postings leaves the documents in
which a pattern has to be tried. Patterns without mandatory trigrams are tried
everywhere. All work on texts is done by built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.llm.quality_rules import bind

MOST_ALTERNATIVES = 64
SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern; with ``value_group``, matches whose group is under ``least`` long are dropped."""

    kind: str
    pattern: str
    value_group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("login_url", r"://[^/\x00-\x20:@]{1,64}:[^/\x00-\x20:@]{1,64}@"),
)

# A query is a list of clauses that must all hold; a clause is a set of
# alternatives, each a set of trigrams that must all occur.
Query = list[frozenset[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any match of a pattern must contain."""
    exact, clauses = _derive(regex_parser.parse(pattern))
    return clauses + _clause(exact)


def _clause(strings: set[str]) -> Query:
    if any(len(s) < 3 for s in strings):
        return []
    return [frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)]


def _derive(items) -> tuple[set[str], Query]:
    """Every string the tail of the items can end in, and clauses for what precedes it."""
    exact, clauses = {""}, []

    def follow(strings: set[str] | None) -> None:
        nonlocal exact, clauses
        joined = {a + b for a in exact for b in strings} if strings else set()
        if not joined or len(joined) > MOST_ALTERNATIVES:
            clauses += _clause(exact)
            joined = strings if strings and len(strings) <= MOST_ALTERNATIVES else {""}
        exact = joined

    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            follow({chr(value).lower()})
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            follow({chr(v).lower() for _, v in value})
        elif name == "SUBPATTERN":
            strings, own = _derive(value[-1])
            if own:
                follow(None)
                clauses += own
            follow(strings)
        elif name == "BRANCH":
            branches = [_derive(branch) for branch in value[1]]
            if any(own for _, own in branches):
                follow(None)
            else:
                follow(set().union(*[strings for strings, _ in branches]))
        elif name == "MAX_REPEAT":
            least, most, inner = value
            strings, own = _derive(inner)
            if (least, most) == (0, 1) and not own:
                follow(strings | {""})
            elif least == most and not own and len(strings) == 1:
                follow({next(iter(strings)) * least})
            else:
                follow(None)
        elif name != "AT":
            follow(None)
    return exact, clauses


def find_spans(text: Column, rule: Rule) -> Column:
    """Code-point spans of a rule's leftmost non-overlapping matches."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value_group))
    gaps = F.split(text, rule.pattern, -1)

    def placed(matches: Column, between: Column) -> Column:
        start = lambda done, k: done["at"] + F.length(between[k])
        end = lambda done, k: start(done, k) + F.length(matches[k])
        step = lambda done, k: F.struct(
            end(done, k).alias("at"),
            F.concat(done["spans"], F.array(F.struct(start(done, k).alias("start"), end(done, k).alias("end")))).alias("spans"),
        )
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), empty, step, lambda done: done["spans"])

    def checked(matches: Column) -> Column:
        spans = bind(gaps, lambda between: placed(matches, between))
        if rule.value_group:
            spans = bind(values, lambda v: F.filter(spans, lambda _, k: F.length(v[k]) >= rule.least))
        return F.when(F.size(matches) == 0, F.array().cast(SPANS)).otherwise(spans)

    return bind(whole, checked)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram number, doc_id) for each one that a text contains."""
    low = docs.where("text is not null").select("doc_id", F.lower("text").alias("low"))
    present = F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(k)) for k, t in enumerate(trigrams)])
    return low.select("doc_id", F.explode(F.array_compact(present)).alias("trigram"))


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add an array column of spans, ``spans_<kind>``, for each rule.

    Positions count code points, ends are exclusive. Null and empty texts have
    no spans. Rows of a repeated doc_id share their postings, which only adds
    candidates, and every pattern is tried in rows without one. All columns of
    the documents stay.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for clause in query for every in clause for t in every})
    number = {t: k for k, t in enumerate(trigrams)}
    # At most one entry for each trigram of the queries, however long the text.
    held = trigram_postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("__held_trigrams"))

    def must_try(kind: str) -> Column:
        needed = F.lit(True)
        for clause in queries[kind]:
            either = F.lit(False)
            for every in sorted(clause, key=sorted):
                wanted = F.array(*[F.lit(number[t]) for t in sorted(every)])
                either = either | (F.size(F.array_except(wanted, "__held_trigrams")) == 0)
            needed = needed & either
        return F.coalesce(needed, F.col("doc_id").isNull())

    joined = docs.join(held, "doc_id", "left")
    found = {
        f"spans_{rule.kind}": F.when(
            must_try(rule.kind) & F.col("text").rlike(rule.pattern), find_spans(F.col("text"), rule)
        ).otherwise(F.array().cast(SPANS))
        for rule in rules
    }
    return joined.withColumns(found).drop("__held_trigrams")


def _listed(rules: tuple[Rule, ...]) -> Column:
    """All spans as kind:start:end, by start and then in the order of the rules."""
    def placed(order: int, kind: str) -> Column:
        return F.transform(f"spans_{kind}", lambda s: F.struct(s["start"], F.lit(order), s["end"], F.lit(kind).alias("kind")))

    every = F.concat(*[placed(order, rule.kind) for order, rule in enumerate(rules)])
    named = F.transform(
        F.sort_array(every), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(named, ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the three base kinds of secret in each document, and where all secrets are."""
    found = scan_secrets(docs.select("doc_id", "text"))
    counts = [F.size(f"spans_{rule.kind}").cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(BASE_RULES), 256).alias("base_sha256"), _listed(BASE_RULES + MORE_RULES).alias("spans")
    )
