"""Personal data in texts, and the words that give a person away, in DataFrame operations only.

Addresses and numbers are found by their form.  Other words can reveal the same
person: a name that mostly appears in texts with one mail address stands for it.
The corpus tells which: for every word in a text with a found value, the share of
the word's documents that hold the value is compared with the value's share of
all documents.  Words over the disclosure thresholds are removed as well, unless
they are common words, which are mostly written in small letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.session import Scratch
from macropanel.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like.  Runs are matched whole and only from their start, so that no text takes quadratic time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SPAN = "array<struct<kind:string,start:int,end:int>>"
GROUP = 128
CONTEXT = 48
CONTEXTS = 3
SHARE = 0.5
BITS = 5.0
PART = 0.5
REGULAR = 0.1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    backwards = F.reverse(_digits(match))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _passes_luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def _matches(kind: str, text: Column, pattern: Column | None = None) -> Column:
    """Spans of one kind.  The lengths of the matches and of what lies between them
    give their places; they are summed by groups, as a text may hold very many."""
    regex = F.lit(PATTERNS[kind]) if pattern is None else pattern

    def place(p: Column) -> Column:
        group = lambda i: (i / GROUP).cast("int")

        def span(match: Column, i: Column) -> Column:
            start = (_total(F.slice(p["groups"], F.lit(1), group(i))) + F.length(p["between"][i])
                     + _total(F.slice(p["steps"], group(i) * GROUP + 1, i % GROUP)))
            return _let(start, lambda at: F.struct(F.lit(kind).alias("kind"), at.alias("start"), (at + F.length(match)).alias("end"), _valid(kind, match).alias("valid")))

        return F.transform(p["found"], span)

    def group_up(p: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), (F.size(p["steps"]) / GROUP).cast("int")), lambda j: _total(F.slice(p["steps"], j * GROUP + 1, F.lit(GROUP))))
        return _let(F.struct(p["found"].alias("found"), p["between"].alias("between"), p["steps"].alias("steps"), groups.alias("groups")), place)

    def measure(p: Column) -> Column:
        steps = F.zip_with(p["between"], p["found"], lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
        return _let(F.struct(p["found"].alias("found"), p["between"].alias("between"), steps.alias("steps")), group_up)

    spans = _let(F.struct(F.regexp_extract_all(text, regex, F.lit(0)).alias("found"), F.split(text, regex, -1).alias("between")), measure)
    return F.transform(F.filter(spans, lambda s: s["valid"]), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).cast(SPAN)


def base_spans(text: Column) -> Column:
    """Mail addresses, internet addresses, card and phone numbers, by kind and place (code points, end exclusive)."""
    text, none = F.coalesce(text, F.lit("")), F.array().cast(SPAN)
    sign = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    return F.concat(*(F.when(sign.get(kind, text.rlike(PATTERNS[kind])), _matches(kind, text)).otherwise(none) for kind in KINDS))


def revealing_terms(docs: DataFrame, scratch: Scratch, contexts: int = CONTEXTS, share: float = SHARE, bits: float = BITS) -> DataFrame:
    """(term): words over the disclosure thresholds for some found value; ``docs`` has doc, text and spans.

    A word counts for a value if their common texts show the value in at least
    ``contexts`` different surroundings (copies of a text are one), and if at
    least ``share`` of the word's documents hold the value.  It must disclose
    ``PART`` of the information that the value itself carries.  So that chance
    doesn't pick rare words, it must also stand in ``REGULAR`` of the value's
    documents or make the value 2**``bits`` times as likely.  Words mostly in
    small letters count only if they stand near the value and disclose ``bits``.
    """
    letters = lambda text: F.array_distinct(F.split(text, r"[^\p{L}]++"))
    values = docs.select("doc", "text", F.explode_outer("spans").alias("span")).filter("span is not null")
    before = F.substring("text", F.greatest(F.col("span.start") - CONTEXT, F.lit(0)) + 1, F.least(F.col("span.start"), F.lit(CONTEXT)))
    near = F.concat(F.regexp_replace(before, r"^\S*+", ""), F.lit(" "),
                    F.regexp_replace(F.substring("text", F.col("span.end") + 1, F.lit(CONTEXT)), r"\S*$", ""))
    values = scratch.keep(values.select("doc", F.substring("text", F.col("span.start") + 1, F.col("span.end") - F.col("span.start")).alias("value"),
                                        F.lower(near).alias("near")).distinct(), "values")
    held = values.groupBy("value").agg(F.count_distinct("doc").alias("value_docs"), F.count_distinct("near").alias("contexts"))
    values = scratch.keep(values.join(held.filter(F.col("contexts") >= contexts).drop("contexts"), "value"), "held")
    # Copies of a text are one document: counts by term can then combine in the tasks that read the texts.
    copied = scratch.keep(docs.groupBy("doc").count().filter("count > 1").select("doc"), "copied")
    one = scratch.keep(docs.select("doc", "text").join(copied, "doc", "left_semi").groupBy("doc").agg(F.first("text").alias("text")), "one")
    texts = docs.select("doc", "text").join(copied, "doc", "left_anti").unionByName(one)
    held_texts = texts.join(values.select("doc").distinct(), "doc", "left_semi")
    words = scratch.keep(held_texts.select("doc", F.explode(letters(F.lower("text"))).alias("term")).filter(F.length("term") >= 3), "words")

    def spread(terms: DataFrame, found: Column, name: str) -> DataFrame:
        return (texts.select(F.explode(found).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias(name))
                .join(terms.select("term").distinct(), "term", "left_semi"))

    # Words in too many documents for a value's share are dropped before pairs are counted, and pairs without the share before their surroundings are.
    counted = scratch.keep(words.join(spread(words, letters(F.lower("text")), "term_docs"), "term"), "counted")
    pair = ["value", "term", "value_docs", "term_docs"]
    shared = (counted.join(values.select("doc", "value", "value_docs").distinct(), "doc").filter(F.col("term_docs") * share <= F.col("value_docs"))
              .groupBy(*pair).agg(F.count(F.lit(1)).alias("both_docs")).filter(F.col("both_docs") >= share * F.col("term_docs")))
    beside = F.array_contains(F.split("near", r"[^\p{L}]++"), F.col("term"))
    pairs = (counted.select("doc", "term").join(values.select("doc", "value", "near"), "doc").join(shared, ["value", "term"])
             .groupBy(*pair, "both_docs")
             .agg(F.count_distinct("near").alias("contexts"),
                  F.count_distinct(F.when(beside, F.col("near"))).alias("near_contexts"), F.count_distinct(F.when(beside, F.col("doc"))).alias("near_docs"))
             .filter(F.col("contexts") >= contexts))
    pairs = scratch.keep(pairs, "pairs")
    rows = docs.agg(F.count_distinct("doc").alias("rows")).first().rows
    own = F.log2(F.lit(float(max(rows, 1))) / F.col("value_docs"))
    told = lambda both: own + F.log2(F.col(both) / F.col("term_docs"))
    small = spread(pairs, F.array_intersect(letters(F.col("text")), letters(F.lower("text"))), "small_docs")
    name = F.coalesce("small_docs", F.lit(0)) * 2 < F.col("term_docs")
    regular = (F.col("both_docs") >= REGULAR * F.col("value_docs")) | (told("both_docs") >= bits)
    beside = (F.col("near_contexts") >= contexts) & (F.col("near_docs") >= share * F.col("term_docs")) & (told("near_docs") >= bits)
    revealing = pairs.join(small, "term", "left").filter((name & regular & (told("both_docs") >= PART * own)) | beside).select("term").distinct()
    return scratch.keep(revealing, "revealing")


def find_personal_data(docs: DataFrame, text_column: str = "text", **thresholds) -> DataFrame:
    """``docs`` as the column ``row`` with ``spans``: found values by kind and place, then revealing words as kind ``term``.

    Null texts count as empty and have no spans; repeated rows are each
    searched; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    given = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("doc"))
    found = given.withColumn("spans", base_spans(F.col("text")))
    terms = revealing_terms(found.select("doc", "text", "spans"), scratch, **thresholds)
    words = given.select("doc", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]++"))).alias("term"))
    told = scratch.keep(words.join(terms, "term").groupBy("doc").agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("told")), "told")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("told"), F.lit(r")(?!\p{L})"))
    own = F.when(F.col("told").isNotNull(), _matches("term", F.col("text"), pattern)).otherwise(F.array().cast(SPAN))
    return found.join(told, "doc", "left").select("row", F.concat("spans", own).alias("spans"))


def spell(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_personal_data(docs: DataFrame, text_column: str = "text", **thresholds) -> DataFrame:
    """``docs`` with each found value replaced by its kind in brackets and each revealing word by [term]."""
    found = find_personal_data(docs, text_column, **thresholds)
    text = F.col(f"row.`{text_column}`")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        new = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], new).otherwise(done["out"]).alias("out"))

    by_place = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    clean = F.aggregate(by_place, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    clean = F.when(F.size("spans") > 0, clean).otherwise(text)
    return found.select(*(clean.alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: how many values of each kind, and where."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, KINDS), F.sha2(spell(base).cast("binary"), 256).alias("base_sha256"), spell(F.col("spans")).alias("spans"))
