"""Secret scanning through a trigram inverted index.

Each rule is a regular expression. Its syntax tree yields a Boolean query
over trigrams that every match must contain. The index lists, for each of
those trigrams, the texts that hold it; intersecting the lists leaves the
candidates on which the expression itself runs. A rule without mandatory
trigrams runs on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import let, read_documents, running, staged, text_key, text_or_empty


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds leftmost, non-overlapping matches; a match counts
    when its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which spans that start together are listed.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")

#: Literal alternatives followed through one pattern; more are treated as "anything".
MAX_LITERALS = 64

# A trigram query is True (no condition), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple


def _combine(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and any(p is True for p in parts):
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _literals_query(texts: set[str]) -> Query:
    """What holds if one of ``texts`` occurs, in either case of its letters."""
    each = []
    for text in sorted(t.lower() for t in texts):
        each.append(_combine("and", [text[i : i + 3] for i in range(len(text) - 2)]))
    return _combine("or", each)


def _literals(op: str, arg) -> set[str] | None:
    """The finite set of texts that one syntax node matches, or None."""
    if op == "LITERAL":
        return {chr(arg)}
    if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
        return {chr(code) for _, code in arg}
    if op == "SUBPATTERN":
        return _sequence_literals(arg[3])
    if op == "BRANCH":
        options = [_sequence_literals(branch) for branch in arg[1]]
        return None if None in options else set().union(*options)
    if op in ("MAX_REPEAT", "MIN_REPEAT") and arg[1] <= 1:
        inner = _sequence_literals(arg[2])
        return None if inner is None else inner | ({""} if arg[0] == 0 else set())
    return None


def _sequence_literals(nodes) -> set[str] | None:
    found = {""}
    for op, arg in nodes:
        own = _literals(str(op), arg)
        if own is None or len(found) * len(own) > MAX_LITERALS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> Query:
    """The condition on lower-cased trigrams that every match of ``pattern`` meets."""

    def of(nodes) -> Query:
        parts: list[Query] = []
        run = {""}
        for op, arg in nodes:
            own = _literals(str(op), arg)
            if own is not None and len(run) * len(own) <= MAX_LITERALS:
                run = {a + b for a, b in product(run, own)}
                continue
            parts.append(_literals_query(run))
            run = own or {""}
            if own is None:
                if str(op) == "SUBPATTERN":
                    parts.append(of(arg[3]))
                elif str(op) == "BRANCH":
                    parts.append(_combine("or", [of(branch) for branch in arg[1]]))
                elif str(op) in ("MAX_REPEAT", "MIN_REPEAT") and arg[0] >= 1:
                    parts.append(of(arg[2]))
        return _combine("and", [*parts, _literals_query(run)])

    return of(re._parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set() if query is True else set().union(*(_trigrams(q) for q in query[1]))


def _holds(query: Query, found: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(found, query)
    join = (lambda a, b: a & b) if query[0] == "and" else (lambda a, b: a | b)
    return reduce(join, [_holds(q, found) for q in query[1]])


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (``trigram``, ``key``) per text that holds it."""
    if not trigrams:
        raise ValueError("at least one trigram is needed")
    wanted = F.array(*[F.lit(t) for t in trigrams])
    found = let(F.lower("text"), lambda low: F.filter(wanted, lambda t: F.contains(low, t)))
    return docs.select(text_key(F.col("text")).alias("key"), F.explode(found).alias("trigram"))


def candidate_rules(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Texts (``key``) that meet some rule's trigram query, with those rules' kinds."""
    wanted = sorted(set().union(*(_trigrams(q) for q in queries.values())))
    lists = trigram_postings(docs, wanted).groupBy("key").agg(F.collect_set("trigram").alias("t"))
    kinds = F.array_compact(
        F.array(*[F.when(_holds(q, F.col("t")), F.lit(kind)) for kind, q in queries.items()])
    )
    return lists.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, order, end (code points) and kind of each match of one rule.

    Splitting at the matches gives the texts between them; adding up both
    kinds of lengths gives the positions.
    """
    pattern = F.lit(rule.pattern)

    def place(parts: Column) -> Column:
        lengths = F.transform(
            parts["match"],
            lambda match, i: F.struct(
                F.length(F.get(parts["between"], i)).alias("gap"),
                F.length(match).alias("own"),
                F.length(F.get(parts["value"], i)).alias("value"),
            ),
        )

        def spans(sizes: Column) -> Column:
            both = F.transform(sizes, lambda m: m["gap"] + m["own"])
            return let(
                running(both, F.lit(0), lambda a, b: a + b),
                lambda before: F.transform(
                    sizes,
                    lambda m, i: F.struct(
                        (F.get(before, i) + m["gap"]).alias("start"),
                        F.lit(order).alias("rank"),
                        (F.get(before, i) + m["gap"] + m["own"]).alias("end"),
                        F.when(m["value"] >= rule.least, F.lit(rule.kind)).alias("kind"),
                    ),
                ),
            )

        return F.filter(let(lengths, spans), lambda s: s["kind"].isNotNull())

    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.split(text, rule.pattern, -1).alias("between"),
    )
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.when(F.rlike(text, pattern), let(parts, place)).otherwise(nothing)


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: ``doc_id``, ``text``, the array ``spans`` and the ``carried`` columns.

    Spans hold start and end in code points, end exclusive, ordered by start
    and then by the order of the rules. A null text counts as empty and has
    none. Rows with equal ids or texts each keep their own result. Spans are
    found in time proportional to a text's matches. No documents, no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"), *carried)
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q is not True}
    if indexed:
        candidates = staged(candidate_rules(texts, indexed), "secret-candidates")
        texts = texts.withColumn("key", text_key(F.col("text"))).join(candidates, "key", "left")
    else:
        texts = texts.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, order)
        if rule.kind in indexed:
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none)
        found.append(spans)
    return texts.select("doc_id", "text", F.array_sort(F.concat(*found)).alias("spans"), *carried)


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the basic kinds' spans and the list of all spans per document."""
    spans = F.col("spans")
    counts = [_count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return scan_secrets(docs).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )


def redact_secrets(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``text`` with every span replaced by its kind in brackets, ``carried`` columns.

    Of overlapping spans the first is named; what the others cover beyond it
    goes as well.
    """

    def rewrite(text: Column, spans: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])

        def pieces(done: Column) -> Column:
            return F.transform(
                spans,
                lambda s, i: F.when(
                    s["start"] >= F.get(done, i),
                    F.concat(
                        F.substring(text, F.get(done, i) + 1, s["start"] - F.get(done, i)),
                        F.lit("["),
                        s["kind"],
                        F.lit("]"),
                    ),
                ),
            )

        before = let(running(ends, F.lit(0), lambda a, b: F.greatest(a, b)), pieces)
        return F.concat(
            F.array_join(before, ""), F.substring(text, F.array_max(ends) + 1, F.length(text))
        )

    text = F.when(F.size("spans") > 0, rewrite(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return scan_secrets(docs, carried=carried).select("doc_id", text.alias("text"), *carried)


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in every document."""
    return secret_spans(read_documents(spark, data_dir))
