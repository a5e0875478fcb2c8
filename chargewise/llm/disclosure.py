"""Removal of personal data and of the words that give it away.

Addresses, card numbers and the like are found by pattern. The corpus then tells
which words of the same documents reveal such an entity: a word's disclosure is the
probability that a document with the word also has the entity, so that minus its
logarithm is the uncertainty about the entity that is left to someone who reads the
word. It doesn't depend on the size of the corpus. Words above a threshold are
generalised wherever they occur, and those above a higher one are removed. Everything
is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import if_small, read_table, stored, text_key

# Patterns never retry from inside a run they have passed, so their time is linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
WORD = r"[\p{L}\p{M}\p{N}]++(?:[-_'’][\p{L}\p{M}\p{N}]++)*+"
CONTEXT_CHARS, CONTEXT_WORDS = 100, 8
GENERALISE, REMOVE = 0.8, 0.95
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def matches(text: Column, kind: str, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Matches with a ``wanted`` value as an array of (start, kind, end, value); positions are code points."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        pair["value"].alias("value"))
        found = F.when(wanted(pair["value"]), F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(values)).alias("gap"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(pairs, start, add, lambda done: done["found"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn's checksum: every second digit from the right counts double, digits of the double added up."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: (
        d.cast("int") * (i % 2 + 1) - F.when((i % 2 == 1) & (d.cast("int") > 4), 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def personal_spans(text: Column) -> Column:
    """Email addresses, IP addresses, card and phone numbers, in order of start."""
    none = F.array().cast(f"array<{SPAN}>")
    valid = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: F.forall(F.split(value, "\\."),
                                     lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
        "card": lambda value: F.length(digits(value)).between(12, 19) & passes_luhn(digits(value)),
        "phone": lambda value: F.length(digits(value)).between(9, 15),
    }
    mark = {"email": "@", "phone": "+", "ip": "."}
    parts = []
    for kind, pattern in PATTERNS.items():
        possible = text.rlike("[0-9]") if kind != "email" else F.lit(True)
        if kind in mark:
            possible = F.contains(text, F.lit(mark[kind])) & possible
        parts.append(F.when(possible, matches(text, kind, pattern, valid[kind])).otherwise(none))
    return F.sort_array(F.concat(*parts))


def entities(text: Column, spans: Column) -> Column:
    """For each span the entity, and a hash of the text around it."""
    def named(span: Column) -> Column:
        low = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        around = F.substring(text, low + 1, span["end"] - low + CONTEXT_CHARS)
        entity = F.when(span["kind"] == 0, F.lower(span["value"])).otherwise(
            F.concat(span["kind"].cast("string"), F.lit(":"), digits(span["value"])))
        return F.struct(entity.alias("entity"), F.xxhash64(around).alias("context"))
    return F.transform(spans, named)


def replaced(text: Column, spans: Column, new: Callable[[Column], Column]) -> Column:
    """The text with each span, in order of start, replaced by its ``new`` value; of overlapping spans the first counts."""
    def cut(done: Column, span: Column) -> Column:
        piece = F.struct(done["at"].alias("from"), (span["start"] - done["at"]).alias("length"), new(span).alias("new"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["pieces"])
                        .otherwise(F.concat(done["pieces"], F.array(piece))).alias("pieces"))

    none = F.array().cast("array<struct<from:int,length:int,new:string>>")
    parts = F.aggregate(spans, F.struct(F.lit(0).alias("at"), none.alias("pieces")), cut, lambda done: F.concat(
        F.transform(done["pieces"], lambda p: F.concat(F.substring(text, p["from"] + 1, p["length"]), p["new"])),
        F.array(F.substring(text, done["at"] + 1, F.length(text)))))
    return F.array_join(parts, "")


def words_of(text: Column, spans: Column) -> Column:
    """All words outside the spans, in lower case and in order."""
    rest = F.when(F.size(spans) > 0, replaced(text, spans, lambda span: F.lit(" "))).otherwise(text)
    return F.regexp_extract_all(F.lower(rest), F.lit(WORD), F.lit(0))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``disclosure`` of each ``term`` that reveals an entity anywhere in the corpus, above the lower threshold.

    ``docs`` has a row per document with its ``words``, ``found`` one per document and
    entity. Both the entity and the term must occur in two different contexts, in
    different documents, so that copies of one text prove nothing.
    """
    shared = stored(found.groupBy("entity").agg(F.min("context").alias("low"), F.max("context").alias("high"))
                    .filter("low != high").select("entity"))
    owners = (found.join(if_small(shared), "entity").groupBy("row")
              .agg(F.collect_list(F.struct("entity", "context")).alias("entities")))
    near = F.transform("words", lambda word, k: F.struct(word.alias("term"), F.xxhash64(F.slice(
        "words", F.greatest(k - CONTEXT_WORDS, F.lit(0)) + 1, F.lit(2 * CONTEXT_WORDS + 1))).alias("place")))
    terms = (docs.join(if_small(stored(owners)), "row").select("row", "entities", F.explode(near).alias("w"))
             .groupBy("row", "w.term").agg(F.min("w.place").alias("place"), F.first("entities").alias("entities")))
    pairs = stored(terms.select("term", "place", F.explode("entities").alias("e")).groupBy("e.entity", "term")
                   .agg(F.count("*").alias("together"),
                        F.min("e.context").alias("a"), F.max("e.context").alias("b"),
                        F.min("place").alias("c"), F.max("place").alias("d"))
                   .filter("a != b AND c != d").select("term", "together"))
    if pairs.isEmpty():
        return pairs.select("term", F.lit(0.0).alias("disclosure"))
    with_term = (docs.select(F.explode(F.array_distinct("words")).alias("term"))
                 .join(if_small(pairs.select("term").distinct()), "term")
                 .groupBy("term").agg(F.count("*").alias("with_term")))
    return (pairs.join(with_term, "term").groupBy("term")
            .agg(F.max(F.col("together") / F.col("with_term")).alias("disclosure"))
            .filter(F.col("disclosure") >= GENERALISE))


def find_disclosures(docs: DataFrame) -> DataFrame:
    """``base`` and ``terms``, the spans of personal data and of words revealing it, per row of ``docs``.

    Rows are named by ``doc_id`` and ``text_hash``. A null text has no spans. A
    term is hidden wherever it occurs; its value is empty if it is to be removed.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", text.alias("text"), text_key()).withColumn("base", personal_spans(F.col("text")))
                   .withColumn("row", F.monotonically_increasing_id()))
    worded = found.select("row", words_of(F.col("text"), F.col("base")).alias("words"))
    owners = (found.filter(F.size("base") > 0).select("row", F.explode(entities(F.col("text"), F.col("base"))).alias("e"))
              .groupBy("row", "e.entity").agg(F.min("e.context").alias("context")))
    terms = stored(revealing_terms(worded, stored(owners)))
    hits = (worded.select("row", F.explode(F.array_distinct("words")).alias("term")).join(if_small(terms), "term")
            .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("hits")))

    def hidden(span: Column) -> Column:
        value = F.when(F.element_at("hits", F.lower(span["value"])) >= REMOVE, "").otherwise("[term]")
        return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"),
                        value.alias("value"))

    def free(span: Column) -> Column:
        return ~F.exists("base", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))

    revealing = matches(F.col("text"), "term", WORD, lambda value: F.map_contains_key("hits", F.lower(value)))
    by_row = (found.join(if_small(stored(hits)), "row")
              .select("row", F.transform(F.filter(revealing, free), hidden).alias("terms")))
    return (found.select("doc_id", "text_hash", "base", "row").join(by_row, "row", "left").drop("row")
            .withColumn("terms", F.coalesce("terms", F.array().cast(f"array<{SPAN}>"))))


def printed(spans: Column) -> Column:
    """Spans as ``kind:start:end`` in order, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def sanitised(text: Column, base: Column, terms: Column) -> Column:
    """The text with personal data replaced by its kind, and revealing words generalised or removed."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def name(span: Column) -> Column:
        return F.when(span["kind"] == KINDS.index("term"), span["value"]).otherwise(F.element_at(names, span["kind"] + 1))

    return replaced(text, F.sort_array(F.concat(base, terms)), name)


def disclosure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind, with all spans to hide."""
    found = find_disclosures(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(printed(F.col("base")), 256).alias("base_sha256"),
                        printed(F.concat("base", "terms")).alias("spans"))


def hide_disclosures(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with sanitised texts; ``n_chars`` follows the new text where the column exists."""
    found = find_disclosures(docs).filter((F.size("base") > 0) | (F.size("terms") > 0))
    found = if_small(stored(found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("base").alias("_base"),
                                         F.col("terms").alias("_terms")).dropDuplicates(["_id", "_hash"])))
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    text = F.when(found["_base"].isNull(), docs["text"]).otherwise(sanitised(docs["text"], found["_base"], found["_terms"]))
    clean = docs.join(found, same, "left").select(*[docs[c] for c in docs.columns if c != "text"], text.alias("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)
