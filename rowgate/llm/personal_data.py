"""Find and redact personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with checks find spans that are certain. Loose generators propose more: addresses that are spelt out or
broken up, and any longer group of digits; their spans may overlap. Boosted trees judge the proposals that lie beside all
certain spans by format and context. The corpus itself tells which of them are right: those that write, in another form,
an address or number that is a certain span elsewhere. The trees learn from half of the texts; on the other half each kind
gets a threshold for which nine of ten chosen proposals are right, or none is chosen. Certain spans are always kept.

Everything runs as column expressions. The trees are fitted on counts of feature combinations, of which there is a fixed
number at most.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.boosting import Tree, fit_trees, log_odds, log_odds_column

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. A search may only begin where a run of fitting characters does, or where the last match ended; so
#: long runs without a match are read once.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Loose patterns of proposals: spelt-out or spaced addresses, and groups of seven characters or more with digits.
_PROPOSALS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[\[(]at[\])]| at ) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]| dot ) ?[A-Za-z0-9-]{2,63}+)++",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,40}+(?![0-9A-Za-z])",
}
#: Characters of context before and after a proposal.
CONTEXT = 24
#: Share of chosen proposals that are right on the texts that set the threshold.
PRECISION = 0.9
_WORDS = "(?i)mail|contact|phone|call|tel|mobile|fax|card|visa|account|server|host|address"


def matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from the left: an array of (start, end, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda a, b: F.struct(a.alias("gap"), b.alias("value")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right counts twice, less 9 if that has two digits; the sum ends in 0."""
    reverse = F.reverse(digits)

    def worth(k: Column) -> Column:
        digit = F.ascii(F.substring(reverse, k, F.lit(1))) - 48
        return F.when(k % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + worth(k)) % 10 == 0


def _holds(kind: str, span: Column) -> Column:
    value = span["value"]
    n = F.length(_digits(value))
    if kind == "ip":
        plain = lambda x: F.regexp_replace(x, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda x: (F.length(plain(x)) <= 3) & (F.lpad(plain(x), 3, "0") <= "255"))
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def certain_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind that match its pattern and pass its check."""
    text = F.coalesce(text, F.lit(""))
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]")}
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    holds = {k: partial(_holds, k) for k in KINDS}
    return {k: F.when(needs[k], F.filter(matches(text, _PATTERNS[k]), holds[k])).otherwise(none) for k in KINDS}


def _proposals(text: Column) -> Column:
    """Proposed spans with their features: small whole numbers that describe format and context."""

    def described(kind: int, span: Column) -> Column:
        value = span["value"]
        before = F.substring(text, F.greatest(F.lit(1), span["start"] + 1 - CONTEXT), F.least(F.lit(CONTEXT), span["start"]))
        after = F.substring(text, span["end"] + 1, F.lit(1))
        n = F.length(_digits(value))
        features = [
            F.lit(kind),
            F.when(n < 7, 0).when(n < 9, 1).when(n < 12, 2).when(n < 13, 3).when(n < 16, 4).when(n < 17, 5).when(n < 20, 6).otherwise(7),
            F.least(F.lit(4), F.length(F.regexp_replace(value, "[0-9A-Za-z@]+", ""))),
            F.when(value.startswith("+"), 1).otherwise(0),
            F.when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), 2).when(F.contains(value, F.lit("@")), 1).otherwise(0),
            F.when(before.rlike(_WORDS), 1).otherwise(0),
            F.when(before.rlike("[=:#/_$-] ?\"?$"), 1).otherwise(0),
            F.when(after.rlike("[\\w/%€$-]"), 1).otherwise(0),
            F.when(F.contains(value, F.lit(". ")), 1).otherwise(0),
        ]
        named = F.when(F.lit(kind) == 0, "email").when(features[4] == 2, "ip").when(n >= 13, "card").otherwise("phone")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), named.alias("kind"), value.alias("value"), *(x.cast("int").alias(f"f{k}") for k, x in enumerate(features)))

    needs = {"email": text.rlike("@|[\\[( ]at[\\]) ]"), "number": text.rlike("[0-9][ ().-]{0,2}[0-9]")}
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    parts = [F.transform(F.when(needs[name], matches(text, pattern)).otherwise(none), partial(described, k)) for k, (name, pattern) in enumerate(_PROPOSALS.items())]
    return F.concat(*parts)


FEATURES = [f"f{k}" for k in range(9)]


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))


def _tagged(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _with_spans(docs: DataFrame, text: str) -> DataFrame:
    found = certain_spans(F.col(text))
    tagged = [F.transform(found[k], partial(_tagged, k)) for k in KINDS]
    return docs.withColumn("certain spans", F.concat(*tagged)).withColumn("proposed spans", _proposals(F.coalesce(F.col(text), F.lit(""))))


def _value_key(kind: Column, value: Column) -> Column:
    """Equal for the ways to write one address or number; phone numbers may lack their country code."""
    at = F.regexp_replace(F.lower(value), r" ?(?:@|[\[(]at[\])]| at ) ?", "@")
    address = F.regexp_replace(at, r" ?(?:\.|[\[(]dot[\])]| dot ) ?", ".")
    digits = _digits(value)
    return F.xxhash64(kind, F.when(kind == "email", address).when(kind == "phone", F.right(digits, F.lit(9))).when(kind == "card", digits).otherwise(value))


def _least_odds(odds: np.ndarray, right: np.ndarray, wrong: np.ndarray) -> float:
    """The least log odds at which, and from which on, enough spans are right; one more counts as wrong, so a few prove nothing."""
    levels, at = np.unique(-odds, return_inverse=True)
    hits, every = np.bincount(at, right, len(levels)), np.bincount(at, right + wrong, len(levels))
    good = np.flatnonzero((hits >= PRECISION * (every + 1)) & (np.cumsum(hits) >= PRECISION * (np.cumsum(every) + 1)))
    return float(-levels[good[-1]]) - 1e-9 if len(good) else float("inf")


def fit_span_model(docs: DataFrame, text: str = "text") -> tuple[list[Tree], dict[str, float]]:
    """Trees that judge proposals beside certain spans, and for each kind that can be told the least log odds to choose one."""
    free = F.filter("proposed spans", lambda x: ~_overlaps(x, F.col("certain spans")))
    spans = _with_spans(docs.select(text), text).select((F.xxhash64(text) % 2 == 0).alias("fits"), F.explode(free).alias("span"))
    groups = ["fits", "kind", *FEATURES]
    found = spans.select("fits", "span.*").withColumn("key", _value_key(F.col("kind"), F.col("value"))).groupBy("key", *groups).count()
    certain = certain_spans(F.col(text))
    key = lambda kind, x: _value_key(F.lit(kind), x["value"])
    keys = F.concat(*(F.transform(certain[k], partial(key, k)) for k in KINDS))
    known = docs.select(F.explode(keys).alias("key")).distinct().withColumn("known", F.lit(1))
    right = F.col("count") * F.coalesce("known", F.lit(0))
    counts = found.join(known, "key", "left").groupBy(groups).agg(F.sum(right).alias("right"), F.sum(F.col("count") - right).alias("wrong")).toPandas()
    if not counts["right"].sum():
        return [], {}
    rows, fits, kinds = counts[FEATURES].to_numpy().astype(int), counts["fits"].to_numpy().astype(bool), counts["kind"].to_numpy()
    right, wrong = (counts[x].to_numpy().astype(float) for x in ("right", "wrong"))
    trees = fit_trees(rows[fits], right[fits], wrong[fits])
    odds = log_odds(trees, rows)
    least = {k: _least_odds(*(x[~fits & (kinds == k)] for x in (odds, right, wrong))) for k in KINDS}
    return trees, {k: x for k, x in least.items() if x < float("inf")}


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two more columns, ``certain`` and ``spans``: arrays of (kind, start, end) by kind, then start.

    ``certain`` holds what the strict patterns find, ``spans`` that and the chosen proposals beside it. Offsets are in
    code points, ends exclusive. Null and empty texts have none. Every row is judged for itself; existing columns of
    these names are replaced.
    """
    trees, least = fit_span_model(docs, text)
    odds = lambda x: log_odds_column(trees, [x[name] for name in FEATURES])
    limits = F.create_map(*(F.lit(x) for pair in least.items() for x in pair))
    good = lambda x: F.coalesce(odds(x) >= limits[x["kind"]], F.lit(False)) if least else F.lit(False)
    chosen = F.filter("proposed spans", lambda x: ~_overlaps(x, F.col("certain spans")) & good(x))
    added = F.transform(chosen, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    rank = {k: n for n, k in enumerate(KINDS)}
    order = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    keyed = F.transform(F.concat("certain spans", added), lambda x: F.struct(order[x["kind"]].alias("order"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    every = F.transform(F.array_sort(F.array_distinct(keyed)), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    rows = _with_spans(docs.drop("certain", "spans"), text)
    return rows.withColumns({"certain": F.col("certain spans"), "spans": every}).drop("certain spans", "proposed spans")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def add(done: Column, x: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit("<"), x["kind"], F.lit(">"))
        parts = F.when(x["start"] >= done["at"], F.array_append(done["parts"], piece)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(ordered, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of all documents: certain spans counted by kind, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("certain", lambda x: x["kind"])
    counts = [(F.size("certain") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
