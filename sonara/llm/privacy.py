"""Personal data: exact patterns, and terms that reveal them.

Email addresses, IP addresses, card numbers and phone numbers are found by pattern and
checked.  Other words may still tell whose they are, so the corpus is asked how much: for an
entity e and a term t in the same documents, the information that t gives about e is their
pointwise mutual information, at most the information of e itself, -log p(e).  Terms that
disclose a large share of it are generalised, and those that disclose nearly all of it
removed.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.quality_rules import bind
from sonara.llm.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and the guards before the first character keep matching linear; they
#: find the same matches as the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
TERM = r"(?<=[^\p{L}\p{N}])\p{L}{3,}+(?=[^\p{L}\p{N}])"

#: Differing documents in which term and entity must meet.
SUPPORT = 3
#: Shares of an entity's information from which a term is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Entities of a document that one task compares with its terms.
BLOCK = 500
#: Copied passages that may be sent to every task; more are joined by shuffling.
BROADCAST_PASSAGES = 500_000

_SPAN = "struct<start:int,end:int,value:string>"


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def located(text: Column, pattern: str, valid=lambda match: F.lit(True)) -> Column:
    """``start, end, value`` of the valid matches; places count code points from 0.

    The pieces between matches and the matches take turns, so their lengths give the places.
    """
    def walk(matches: Column) -> Column:
        def through(gaps: Column) -> Column:
            def step(state: Column, i: Column) -> Column:
                match = F.get(matches, i)
                start = state["at"] + F.length(F.get(gaps, i))
                end = start + F.length(match)
                span = F.array(F.struct(start.alias("start"), end.alias("end"), match.alias("value")))
                return F.struct(end.alias("at"), F.when(valid(match), F.concat(state["spans"], span))
                                .otherwise(state["spans"]).alias("spans"))
            begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
            return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), begin, step, lambda state: state["spans"])
        return F.when(F.exists(matches, valid), bind(F.split(text, pattern, -1), through)).otherwise(
            F.array().cast(f"array<{_SPAN}>"))
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), walk)


def passage(text: Column) -> Column:
    """A number that copies of a text share, mostly also if some of their words differ.

    It is the smallest hash of three words in a row.
    """
    def lowest(words: Column) -> Column:
        threes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
        return F.when(F.size(words) < 3, F.xxhash64(text)).otherwise(F.array_min(threes))
    return bind(F.split(text, r"[\x20\x09-\x0D]+"), lowest)


def terms_of(text: Column) -> Column:
    """Distinct words of a text in small letters, without those inside email addresses."""
    outside = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.split(F.lower(outside), r"[^\p{L}\p{N}]+"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, passage, found, text``: the checked matches of each kind, in order.

    ``found`` has ``kind`` (its place in ``KINDS``), ``start, end`` and ``value``.  ``text`` is
    null where nothing is found.  A null text counts as empty.
    """
    text = F.col("t")

    def with_kind(kind: int, span: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["value"].alias("value"))

    found = []
    for number, kind in enumerate(KINDS):
        spans = located(text, PATTERNS[kind], partial(_valid, kind))
        if kind in ("email", "phone"):
            sign = "@" if kind == "email" else "+"
            spans = F.when(text.contains(sign), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))
        found.append(F.transform(spans, partial(with_kind, number)))
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("t")).select(
        "doc_id", "t", F.xxhash64("t").alias("text_hash"), passage(text).alias("passage"), F.concat(*found).alias("found")).select(
        "doc_id", "text_hash", "passage", "found", F.when(F.size("found") > 0, text).alias("text"))


def _same_places(rows: DataFrame, item: str, count: str) -> DataFrame:
    """``item, count, places``: items with equal ``places`` are in exactly the same documents."""
    def total(seed: int) -> Column:
        return F.sum(F.xxhash64("doc_id", "text_hash", F.lit(seed)).cast("decimal(20,0)")).cast("string")
    return rows.groupBy(item).agg(F.min(count).alias(count), total(1).alias("a"), total(2).alias("b")).select(
        item, count, F.md5(F.concat_ws(":", "a", "b", F.round(count, 5).cast("string"))).alias("places"))


def revealing_terms(docs: DataFrame, found: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, text_hash, general, removed``: terms that give away an entity of the document.

    ``general`` has all of them, ``removed`` those above ``REMOVE``.  Probabilities are shares
    of documents, and copies of one passage count as one document together.  A term in too
    many documents cannot disclose enough, so only rarer ones are paired with entities.
    Entities that are in exactly the same documents are alike to every term, and so are such
    terms to every entity, so only one of each kind is paired: a list of people that is found in
    several documents gives a single pair and not a pair for each address and name.
    """
    copies = found.groupBy("passage").agg(F.count("*").alias("copies"))
    n = max(2, copies.count())
    copies = scratch.keep(copies.where("copies > 1"), "copies")
    if copies.count() <= BROADCAST_PASSAGES:
        copies = F.broadcast(copies)

    def weighed(rows: DataFrame) -> DataFrame:
        return rows.join(copies, "passage", "left").withColumn("weight", 1 / F.coalesce("copies", F.lit(1)))

    enough = SUPPORT - 1e-6  # sums of fractions
    holders = weighed(found.where("text is not null"))
    blocks = F.ceil(F.size(F.array_distinct("found.value")) / BLOCK).cast("int").alias("blocks")
    values = holders.select("doc_id", "text_hash", "weight", blocks, F.explode(F.array_distinct("found.value")).alias("value"))
    entities = scratch.keep(values.groupBy("value").agg(F.sum("weight").alias("with_value")).where(
        (F.col("with_value") >= enough) & (F.col("with_value") < n - 0.5)), "entities")

    def most(with_value: Column) -> Column:
        """Documents that a term may be in to disclose enough if it is wherever the entity is."""
        return F.pow(with_value, F.lit(GENERALISE)) * n ** (1 - GENERALISE) * (1 + 1e-6)

    limit = entities.agg(most(F.max("with_value"))).first()[0]
    if limit is None:  # no entity is in enough documents
        nothing = F.lit(None).cast("array<string>")
        return found.where("false").select("doc_id", "text_hash", nothing.alias("general"), nothing.alias("removed"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    with_term = (weighed(docs.select(passage(text).alias("passage"), terms_of(text).alias("terms")))
                 .select("weight", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("weight").alias("with_term"))
                 .where(F.col("with_term").between(enough, limit) & F.col("term").rlike(r"^\p{L}{3,}$")))
    doc = ["doc_id", "text_hash"]
    terms = scratch.keep(
        holders.select(*doc, "weight", blocks, F.explode(terms_of(F.col("text"))).alias("term")).join(with_term, "term")
        .groupBy(*doc, "blocks", "term", "with_term").agg(F.sum("weight").alias("weight")), "terms")
    values = values.select(*doc, "blocks", "value").distinct().join(entities, "value")
    # One row for all entities, and for all terms, of a document that are in the same documents.
    placed = terms.join(_same_places(terms, "term", "with_term").select("term", F.col("places").alias("term_places")), "term")
    asked = scratch.keep(
        values.join(_same_places(values, "value", "with_value").select("value", F.col("places").alias("value_places")), "value")
        .groupBy(*doc, "blocks", "value_places").agg(F.min("with_value").alias("with_value"))
        .withColumn("block", F.pmod(F.xxhash64("value_places"), "blocks").cast("int")).drop("blocks"), "asked")
    offered = (placed.groupBy(*doc, "blocks", "term_places").agg(F.min("with_term").alias("with_term"), F.min("weight").alias("weight"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    mutual = F.log(F.col("both") * n / (F.col("with_value") * F.col("with_term")))
    revealing = scratch.keep(
        asked.join(offered, [*doc, "block"]).where(F.col("with_term") <= most(F.col("with_value")))
        .groupBy("value_places", "term_places").agg(F.sum("weight").alias("both"), F.min("with_value").alias("with_value"),
                                                    F.min("with_term").alias("with_term"))
        .where(F.col("both") >= enough)
        .select("value_places", "term_places", (mutual / -F.log(F.col("with_value") / n)).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE), "revealing")
    told = asked.join(revealing, "value_places").groupBy(*doc, "term_places").agg(F.max("disclosure").alias("disclosure"))
    return placed.join(told, [*doc, "term_places"]).groupBy(*doc).agg(
        F.collect_set("term").alias("general"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE, F.col("term"))).alias("removed"))


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans`` of every document: its personal data and revealing terms.

    A span has ``kind`` (``email, ip, card, phone`` or ``term``), ``start``, ``end`` (code
    points, end exclusive) and ``removed`` (terms above ``REMOVE``).  Patterns are checked:
    IP parts up to 255, 16 to 19 card digits with a right check digit, 8 to 15 phone digits.
    Null and empty texts have no spans.  Rows that repeat a ``doc_id`` keep their own spans.
    """
    scratch = Scratch(docs.sparkSession, "privacy")
    found = scratch.keep(personal_data(docs), "found")
    padded = F.concat(F.lit(" "), F.col("text"), F.lit(" "))
    places = F.transform(located(padded, TERM, lambda x: F.array_contains("general", F.lower(x))), lambda x: F.struct(
        F.lit(len(KINDS)).alias("kind"), (x["start"] - 1).alias("start"), (x["end"] - 1).alias("end"),
        F.array_contains("removed", F.lower(x["value"])).alias("removed")))
    found = found.join(revealing_terms(docs, found, scratch), ["doc_id", "text_hash"], "left").select(
        "doc_id", "text_hash", "found", F.when(F.col("general").isNotNull(), places).alias("terms"))
    base = F.transform("found", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"),
                                                   f["end"].alias("end"), F.lit(False).alias("removed")))
    # A term inside an address is covered by the address.
    outside = F.filter(F.coalesce("terms", F.array().cast("array<struct<kind:int,start:int,end:int,removed:boolean>>")),
                       lambda t: ~F.exists("found", lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"])))
    names = F.array(*map(F.lit, (*KINDS, "term")))
    return found.select(
        "doc_id", "text_hash", F.transform(F.sort_array(F.concat(base, outside)), lambda s: F.struct(
            F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["removed"].alias("removed"))).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, personal data in ``text`` replaced by ``[kind]``.

    Revealing terms become ``[term]`` or, above ``REMOVE``, nothing.  Null texts stay null.
    """
    spans = find_spans(docs).where(F.size("spans") > 0).distinct().select(
        F.col("doc_id").alias("span_doc"), F.col("text_hash").alias("span_text"), "spans")
    text = F.col("doc.text")

    def rebuild(s: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            label = F.when(x["removed"], F.lit("")).otherwise(F.concat(F.lit("["), x["kind"], F.lit("]")))
            piece = F.concat(F.substring(text, state["at"] + 1, x["start"] - state["at"]), label)
            return F.when(x["start"] >= state["at"], F.struct(
                x["end"].alias("at"), F.concat(state["out"], F.array(piece)).alias("out"))).otherwise(state)
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(s, begin, step, lambda state: F.concat(
            F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))

    by_place = F.array_sort(F.col("spans"), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                            .otherwise(b["end"] - a["end"]))
    clean = F.when(F.col("spans").isNull(), text).otherwise(rebuild(by_place))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return rows.join(spans, (F.col("doc.doc_id") == F.col("span_doc")) & (F.xxhash64("doc.text") == F.col("span_text")),
                     "left").select(*[clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the pattern matches and the list of all spans, per document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return find_spans(docs).select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                                   listed(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms in all ``documents``."""
    return span_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
