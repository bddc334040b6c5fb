"""Personal data in documents: e-mail addresses, IP addresses, card and phone numbers, and terms that give them away.

Addresses and numbers are found by pattern and checked. Then the corpus tells
which words disclose them: a word is measured by the share of its documents in
which it stands beside one and the same protected value. Words above
``GENERALISE`` are replaced by a label, words above ``REMOVE`` are removed. A
value must be met in two documents before its neighbours can disclose it.

All work is done by column expressions. The patterns are written so that the
regular-expression engine neither backtracks nor recurses over long runs.

Defined results: spans are in code points, end exclusive; a missing text is
empty and has none; documents are told apart by ``doc_id``, and repeated rows
count as further documents of their words; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import read_table, text_of, written

LOCAL = "A-Za-z0-9._%+-"
# An e-mail address starts where a run of its characters starts, or where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
GENERALISE, REMOVE = 0.5, 0.9
LEAST_DOCUMENTS = 2
NEARBY = 80  # characters on either side of a protected value
BROADCAST_TERMS = 1_000_000
SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _small_part(part: Column) -> Column:
    digits = F.ltrim(part, F.lit("0"))
    return (F.length(digits) <= 3) & (F.coalesce(digits.try_cast("int"), F.lit(0)) <= 255)


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), _small_part),
    "card": lambda value: F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _placed(found: Column, gaps: Column, kind_no: int, kind: str) -> Column:
    """Spans of the matches ``found``, given the texts before each of them."""

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(steps, nothing, add)["spans"]).otherwise(F.array().cast(SPAN))


def _checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: VALID[kind](span["value"]))


def with_base_spans(texts: DataFrame) -> DataFrame:
    """Add ``email``, ``ip``, ``card`` and ``phone``: the checked matches in ``text``."""
    none = F.array().cast("array<string>")
    found = {}
    for kind, pattern in PATTERNS.items():
        possible = F.contains("text", F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
        found[f"found_{kind}"] = F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none)
    texts = texts.withColumns(found)
    texts = texts.withColumns({f"gaps_{k}": F.when(F.size(f"found_{k}") > 0, F.split("text", p, -1)).otherwise(none) for k, p in PATTERNS.items()})
    spans = {}
    for kind_no, kind in enumerate(PATTERNS):
        spans[kind] = _checked(_placed(F.col(f"found_{kind}"), F.col(f"gaps_{kind}"), kind_no, kind), kind)
    return texts.withColumns(spans).drop(*(f"{part}_{kind}" for part in ("found", "gaps") for kind in PATTERNS))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: word != ""))


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """``(doc_id, terms)``: the words in each document that disclose a protected value, with their ``disclosure``."""
    spans = with_base_spans(texts).select("doc_id", "text", F.explode(F.concat(*PATTERNS)).alias("span"))
    before = F.substring("text", F.greatest(F.col("span.start") + 1 - NEARBY, F.lit(1)), F.least(F.col("span.start"), F.lit(NEARBY)))
    after = F.substring("text", F.col("span.end") + 1, F.lit(NEARBY))
    beside = spans.select(
        "doc_id", F.xxhash64("span.kind", F.lower("span.value")).alias("entity"), F.explode(_words(F.concat_ws(" ", before, after))).alias("term")
    ).distinct()
    known = beside.groupBy("entity", "term").count().where(F.col("count") >= LEAST_DOCUMENTS)
    known = written(known.groupBy("term").agg(F.max("count").alias("together")), "terms")
    every = texts.select("doc_id", F.explode(_words(F.col("text"))).alias("term"))
    disclosing = written(
        _with_terms(every, known)
        .groupBy("term")
        .agg((F.max("together") / F.count(F.lit(1))).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE),
        "disclosing",
    )
    return _with_terms(every, disclosing).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("term", "disclosure"))).alias("terms"))


def _with_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Join on ``term``; the terms are broadcast only while they are few."""
    return words.join(F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms, "term")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Each document's text with its checked matches by kind, disclosing terms, and all ``spans`` in order."""
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    texts = with_base_spans(texts.join(disclosing_terms(texts), "doc_id", "left"))
    any_term = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms.term", "|"), F.lit(r")(?!\p{L})"))
    none = F.array().cast("array<string>")
    texts = texts.withColumn("any_term", any_term)
    texts = texts.withColumn("found_terms", F.coalesce(F.regexp_extract_all("text", "any_term", F.lit(0)), none))
    texts = texts.withColumn("gaps", F.when(F.size("found_terms") > 0, F.split("text", F.col("any_term"), -1)).otherwise(none))
    term = _placed(F.col("found_terms"), F.col("gaps"), len(PATTERNS), "term")
    return texts.withColumn("term", term).select(
        "doc_id", "text", *PATTERNS, "terms", F.array_sort(F.concat(*PATTERNS, "term")).alias("spans")
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """Each document's text with values and disclosing terms replaced by their kind, and the strongest terms removed."""

    def label(span: Column) -> Column:
        strong = F.exists("terms", lambda t: (t["term"] == F.lower(span["value"])) & (t["disclosure"] >= REMOVE))
        return F.when((span["kind"] == "term") & strong, "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))

    def add(done: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        after = F.struct(span["end"].alias("at"), F.concat(done["text"], kept, label(span)).alias("text"))
        return F.when(span["start"] >= done["at"], after).otherwise(done)

    found = find_personal_data(docs)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    return found.select("doc_id", F.aggregate("spans", start, add, rest).alias("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(F.array_sort(F.concat(*PATTERNS))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
