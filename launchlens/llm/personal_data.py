"""Find and hide personal data, and the words that would give it away.

Addresses and numbers are found by pattern.  Hiding them is not enough where a word
of the same text names the same person.  How much a word gives away is measured over the
corpus: with I = log(p(word, entity) / (p(word) p(entity))) and an entity's own
information -log p(entity), their ratio is the share of the entity's information that
the word discloses; 1 means that the word occurs with this entity only.  Words beyond
the lower threshold are generalised, beyond the upper one removed, wherever they stand
in a text that holds the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.llm.tables import counted, written

# Each pattern matches exactly the leftmost, longest, non-overlapping places of the plain form in the
# comment.  Possessive repeats and looks behind keep the time linear on very long runs of characters.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ where it has 13 to 19 digits
    "card": r"[0-9](?<![0-9][0-9]|[0-9][\x20-][0-9])(?:[\x20-]?+[0-9]){12,18}+(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = "[^" + SEPARATORS[1:]
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


BLOCK = 256


def _along(items: Column, kind: str, step) -> Column:
    """Array of what ``step`` makes of each item and the place reached before it.

    ``step`` returns the next place and the result, of type ``kind``.  Appending copies an array, so
    results are gathered in blocks; long texts would take quadratic time otherwise.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(state, item):
        at, made = step(state["at"], item)
        return F.struct(at.alias("at"), F.array_append(state["made"], made).alias("made"))

    def block(items, state, number):
        return F.aggregate(F.slice(items, number * BLOCK + 1, F.lit(BLOCK)),
                           F.struct(state["at"].alias("at"), none.alias("made")), one,
                           lambda s: F.struct(s["at"].alias("at"), F.array_append(state["made"], s["made"]).alias("made")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("made"))
    return F.transform(F.array(items), lambda held: F.aggregate(
        F.sequence(F.lit(0), (F.size(held) / BLOCK).cast("int")), start,
        lambda state, number: block(held, state, number), lambda s: F.flatten(s["made"])))[0]


def places(text: Column, pattern: str) -> Column:
    """All matches with their places in code points: array of (start, end, value)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("gap"), matches.alias("value"))
    kind = "struct<start:int,end:int,value:string>"

    def step(at, pair):
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return end, F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))

    return F.when(text.rlike(pattern), _along(pairs, kind, step)).otherwise(F.array().cast(f"array<{kind}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True if a string of digits has a valid check digit."""
    def add(total, k):
        digit = F.substr(digits, F.length(digits) - k, F.lit(1)).cast("int")
        doubled = F.when(k % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def accepted(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is personal data."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def entities(text: Column, kind: str) -> Column:
    """Personal data of one kind: array of (kind, start, end, value), in order."""
    return F.transform(F.filter(places(text, PATTERNS[kind]), lambda p: accepted(kind, p["value"])),
                       lambda p: F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"),
                                          p["end"].alias("end"), p["value"].alias("value")))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def text_key(content: Column) -> Column:
    """Short key of a text; copies share it."""
    return F.xxhash64(content)


def word_key(word: Column) -> Column:
    """Short key of a word or entity in any case."""
    return F.xxhash64(F.lower(word))


def _parts(text: Column, spans: Column) -> Column:
    """What a text holds outside the spans: array of (start, part)."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    last = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))
    return _along(F.array_append(in_order, last), "struct<start:int,part:string>", lambda at, s: (
        F.greatest(at, s["end"]), F.struct(at.alias("start"), F.substr(text, at + 1, s["start"] - at).alias("part"))))


def _words(text: Column, spans: Column) -> Column:
    """Keys of the different words outside the spans."""
    outside = F.when(F.size(spans) > 0, F.array_join(_parts(text, spans)["part"], " ")).otherwise(text)
    return F.array_distinct(F.transform(F.array_remove(F.split(outside, SEPARATORS), ""), word_key))


def _word_places(text: Column, spans: Column) -> Column:
    """All words outside the spans: array of (start, end, word), by their keys."""
    return F.flatten(F.transform(_parts(text, spans), lambda p: F.transform(places(p["part"], WORD), lambda w: F.struct(
        (p["start"] + w["start"]).alias("start"), (p["start"] + w["end"]).alias("end"), word_key(w["value"]).alias("word")))))


def revealing_words(texts: DataFrame, *, prior: float, generalise_from: float, remove_from: float) -> DataFrame:
    """The words to ``remove`` and to ``generalise`` in each text that holds personal data.

    ``texts`` has each different text once: its key ``text``, its ``content`` and the entities ``found``.
    p(entity | word) is estimated as if each word had been seen in ``prior`` more texts that hold the
    entity as often as any text does, so entities seen once are judged as well.  Entities that share
    all their texts are judged as one.
    """
    words = _words(F.col("content"), F.col("found"))
    in_texts = written(texts.select(F.explode(words).alias("word")).groupBy("word")
                       .agg(F.count("*").alias("word_texts")), "word-texts")
    holding = texts.where(F.size("found") > 0)
    held = written(holding.select("text", F.explode(F.array_distinct(
        F.transform("found", lambda s: word_key(s["value"])))).alias("entity")), "entity-texts")
    own = written(held.groupBy("entity").agg(F.count("*").alias("entity_texts"),
                                             F.bit_xor(F.xxhash64("text")).alias("company")), "entities")
    companies = written(held.join(counted(own), "entity").select("text", "company", "entity_texts").distinct(), "companies")
    total = max(texts.count(), 1)
    most = own.agg(F.max("entity_texts")).first()[0] or 0
    # A word in more texts than this stays below the lower threshold for every entity.
    common = in_texts.where(F.col("word_texts") > (total + prior) * (most / total) ** generalise_from).select("word")
    met = (holding.select("text", F.explode(words).alias("word")).join(counted(written(common, "common-words")), "word", "left_anti")
           .join(counted(companies), "text"))
    usual = F.col("entity_texts") / F.lit(float(total))
    given = (F.col("together") + prior * usual) / (F.col("word_texts") + prior)
    revealing = (met.where(usual < 1).groupBy("company", "entity_texts", "word").agg(F.count("*").alias("together"))
                 .join(in_texts, "word").withColumn("disclosed", F.log(given / usual) / -F.log(usual))
                 .where(F.col("disclosed") >= generalise_from)
                 .select("company", "entity_texts", "word", (F.col("disclosed") >= remove_from).alias("removed")))
    return (met.join(counted(written(revealing, "revealing-words")), ["company", "entity_texts", "word"])
            .groupBy("text").agg(F.collect_set(F.when(F.col("removed"), F.col("word"))).alias("remove"),
                                 F.collect_set(F.when(~F.col("removed"), F.col("word"))).alias("generalise")))


def find_personal_data(documents: DataFrame, *, text: str = "text", with_text: bool = True, prior: float = 1.0,
                       generalise_from: float = 0.5, remove_from: float = 0.8) -> DataFrame:
    """Find addresses, numbers and the words that disclose them.

    Returns one row per document row: ``document`` (a struct of its columns; without its text
    unless ``with_text``) and ``spans``, sorted by kind (email, ip, card, phone, term) and start:
    ``kind``, ``start``, ``end`` (code points, end exclusive), ``action`` (replace, generalise,
    remove).  Null and empty texts have no spans; repeated rows are judged alike.
    """
    found = F.concat(*[entities(F.col("content"), kind) for kind in PATTERNS])
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"),
                            F.coalesce(documents[text], F.lit("")).alias("content"))
    rows = written(rows.select(F.monotonically_increasing_id().alias("row"), "document",
                               text_key(F.col("content")).alias("text"), found.alias("found")), "personal-data")
    content = F.coalesce(F.col("document")[text], F.lit(""))
    copied = rows.groupBy("text").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    texts = (rows.join(counted(written(copied, "copied-texts")), "text", "left").where("first IS NULL OR row = first")
             .select("text", content.alias("content"), "found"))
    hidden = written(revealing_words(texts, prior=prior, generalise_from=generalise_from, remove_from=remove_from),
                     "hidden-words")

    kept = [F.col("document")[c].alias(c) for c in documents.columns if with_text or c != text]
    document = F.struct(*(kept or [F.lit(None).cast("int").alias("none")])).alias("document")
    base = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                   s["end"].alias("end"), F.lit("replace").alias("action")))
    judged = F.transform(_word_places(content, F.col("found")), lambda w: F.struct(
        F.lit("term").alias("kind"), w["start"].alias("start"), w["end"].alias("end"),
        F.when(F.array_contains("remove", w["word"]), "remove")
        .when(F.array_contains("generalise", w["word"]), "generalise").alias("action")))
    terms = F.filter(judged, lambda w: w["action"].isNotNull())
    holding = rows.where(F.size("found") > 0).join(counted(hidden), "text", "left").select(
        "document", F.when(F.col("remove").isNull(), base).otherwise(F.concat(base, terms)).alias("spans"))
    others = rows.where(F.size("found") == 0).select("document", base.alias("spans"))
    return others.unionByName(holding).select(document, "spans")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with spans replaced by their kind in angle brackets, or left out where removed."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                  s["kind"].alias("kind"), s["action"].alias("action"))))

    def step(state, s):
        mark = F.when(s["action"] == "remove", "").otherwise(F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        piece = F.concat(state["text"], F.substr(text, state["at"] + 1, s["start"] - state["at"]), mark)
        inside = s["start"] < state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(inside, state["text"]).otherwise(piece).alias("text"))

    done = F.aggregate(in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step)
    return F.concat(done["text"], F.substr(text, done["at"] + 1, F.length(text)))
