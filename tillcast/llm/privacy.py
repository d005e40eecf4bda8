"""Find personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Removing only these can leave words that point to the same person or account.
How strongly a term reveals a protected value is estimated from the whole corpus:
the share of the documents with the term that have the value too, and the
information this gives over the value's own frequency. Terms above both
thresholds are marked wherever they stand, also in documents without the value,
and ``sanitised`` texts replace values by their kind and leave such terms out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.quality_rules import named
from tillcast.llm.storage import stored
from tillcast.operators.joins import size_checked_join

KINDS = ("email", "ip", "card", "phone", "term")
# A match can only start where a run of its characters starts or where the last
# match ended; saying so keeps the search linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}'_-]{2,}+"
PART = r"[\p{L}\p{N}\p{M}]"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    parts = F.transform(F.split(F.reverse(digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(parts, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


CHECKS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda v: F.lit(True)),
    "ip": (ADDRESS, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    "card": (CARD, lambda v: F.length(digits(v)).between(12, 19) & passes_luhn(v)),
    "phone": (PHONE, lambda v: F.length(digits(v)).between(9, 15)),
}


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern`` from left to right, as structs of start, rank of the kind, kind, end and value."""

    def placed(values: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        lengths = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"))
        empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")

        def add(state: Column, item: Column) -> Column:
            start = state["at"] + item["gap"]
            end = start + F.length(item["value"])
            own = F.struct(
                start.alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                F.lit(kind).alias("kind"),
                end.alias("end"),
                item["value"].alias("value"),
            )
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(own)).alias("found"))

        start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
        return F.when(F.size(values) > 0, F.aggregate(lengths, start, add, lambda state: state["found"])).otherwise(empty)

    return named(F.regexp_extract_all(text, pattern, F.lit(0)), placed)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: the personal data in ``text`` by place, then kind. A null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def checked(kind: str) -> Column:
        pattern, check = CHECKS[kind]
        return F.filter(matches(text, F.lit(pattern), kind), lambda m: check(m["value"]))

    return docs.withColumn("found", F.sort_array(F.concat(*map(checked, CHECKS))))


def terms_in(text: Column) -> Column:
    """The different words of ``text``, and the parts of those with hyphens and the like."""

    def with_parts(words: Column) -> Column:
        joined = F.filter(words, lambda w: w.rlike("['_-]"))
        parts = F.flatten(F.transform(joined, lambda w: F.split(w, "['_-]+")))
        return F.array_distinct(F.concat(words, F.filter(parts, lambda w: F.length(w) > 2)))

    return named(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), with_parts)


def revealing_terms(found: DataFrame, docs: DataFrame, support: int, share: float, bits: float) -> DataFrame:
    """Terms that give a value away.

    Such a term and the value are together in at least ``support`` documents and
    in at least ``share`` of all documents that have the term, and knowing the
    term tells at least ``bits`` bits about the value.
    """
    values = found.select("row", F.explode(F.array_distinct("found.value")).alias("value"))
    owners = values.groupBy("value").agg(F.count("*").alias("owners")).where(F.col("owners") >= support)
    values = stored(values.join(owners, "value"), "repeated-values")
    if values.isEmpty():
        return values.select(F.col("value").alias("term"))
    # Words inside the values themselves do not count.
    rest = sanitised(F.col("text"), F.transform("found", lambda m: m.withField("kind", F.lit("term"))))
    near = found.join(values.select("row").distinct(), "row", "left_semi")
    near = stored(near.select("row", F.explode(terms_in(F.lower(rest))).alias("term")), "terms-near-values")
    known = near.groupBy("term").count().where(F.col("count") >= support).select("term")
    used = docs.select(F.explode(terms_in(F.lower("text"))).alias("term"))
    totals = stored(size_checked_join(used, known, "term", "left_semi").groupBy("term").count(), "term-counts")
    # A term in too many documents for the value's own number cannot reach the share.
    most = values.agg(F.max("owners")).first()[0]
    rare = totals.where(F.col("count") * share <= most)
    together = size_checked_join(near, rare, "term", "inner").join(values, "row").where(F.col("count") * share <= F.col("owners"))
    pairs = together.groupBy("term", "value", "count", "owners").agg(F.count("*").alias("together"))
    given = F.col("together") / F.greatest("together", "count")
    return (
        pairs.where((F.col("together") >= support) & (given >= share))
        .where(F.log2(given * docs.count() / F.col("owners")) >= bits)
        .select("term")
        .distinct()
    )


def term_places(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """All places of ``terms`` in the texts of ``rows``: (row, terms), for texts that have any."""
    words = rows.select("row", F.explode(terms_in(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    own = size_checked_join(words, terms, "term", "left_semi").groupBy("row").agg(F.collect_set("word").alias("words"))
    # Words have no characters with a meaning in patterns. Longer ones come before their own beginnings.
    either = F.array_join(F.sort_array("words", asc=False), "|")
    pattern = F.concat(F.lit(f"(?<!{PART})(?:"), either, F.lit(f")(?!{PART})"))
    texts = size_checked_join(rows.select("row", "text"), own.withColumn("pattern", pattern), "row", "inner")
    lower = F.transform(matches(F.col("text"), F.col("pattern"), "term"), lambda m: m.withField("value", F.lower(m["value"])))
    return texts.dropDuplicates(["row"]).select("row", lower.alias("terms"))


def personal_spans(docs: DataFrame, support: int = 3, share: float = 0.5, bits: float = 4.0) -> DataFrame:
    """``docs`` with ``spans``: personal data and revealing terms by place, then kind.

    A span has start and end in code points (end exclusive), kind and value. An
    existing column ``spans`` is replaced. Null and empty texts have no spans;
    repeated rows have equal spans.
    """
    rows = docs.drop("spans").withColumn("row", F.xxhash64("doc_id", "text"))
    found = stored(
        with_personal_data(rows.select("row", "text")).where(F.size("found") > 0).dropDuplicates(["row"]), "personal-data"
    )
    revealing = stored(revealing_terms(found, docs.select("text"), support, share, bits), "revealing-terms")
    none = F.array().cast(found.schema["found"].dataType)
    spans = found.select("row", F.col("found").alias("spans"))
    if not revealing.isEmpty():
        terms = stored(term_places(rows, revealing), "term-places")
        values = F.coalesce("spans", none)
        outside = F.filter(
            F.coalesce("terms", none),
            lambda t: ~F.exists(values, lambda v: (v["start"] < t["end"]) & (t["start"] < v["end"])),
        )
        spans = spans.join(terms, "row", "full").select("row", F.sort_array(F.concat(values, outside)).alias("spans"))
    return (
        rows.join(spans, "row", "left").withColumn("spans", F.coalesce("spans", none)).select(*docs.drop("spans").columns, "spans")
    )


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each value replaced by its kind in brackets and revealing terms left out."""

    def add(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        out = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), label)
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["out"]).otherwise(out).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, start, add, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    )
