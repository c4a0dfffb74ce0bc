"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. A word that shares its documents with one address or number, and is
seldom found without it, reveals it even when the number is gone. The whole
corpus tells which words these are: a word is revealing if at least the share
``MIN_DISCLOSURE`` of the documents that hold it hold the entity too, if two or
more of them are no copies of each other, and if so many joint documents are not
to be expected by chance. Two documents are enough for an entity that is rare;
one that stands in most documents reveals nothing by standing beside a word.
Revealing words are marked at every place, also where the entity is absent.

Positions count code points. They come from the lengths of what lies between
matches, so that everything stays a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
REVEALING = "term"
#: A match starts at the beginning of a run of its characters or where the last match ended; starting
#: later in a run can't succeed where the beginning failed, so long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NO_WORD = r"[^\p{L}\p{N}]+"
MIN_DISCLOSURE = 0.5
#: Documents of which a band of ``BAND_ROWS`` smallest shingle hashes agrees are copies: at 80% common
#: shingles all but one pair in a thousand are told, at 10% one in a hundred is taken for copies.
SHINGLE, BANDS, BAND_ROWS = 5, 10, 3
#: More revealing words than this are not sent to every task.
MAX_BROADCAST_WORDS = 200_000
#: Numbers merged at a time, and characters of a text cut off at a time.
BLOCK, CHUNK = 128, 1000
SPAN = "struct<start:int,kind_no:int,end:int,value:string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often and within whatever lambda ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of ``numbers`` (none negative), it and all before it merged.

    Whole blocks are merged first, so the work stays close to the array's length.
    """
    merged = lambda part: F.aggregate(part, F.lit(0), merge)

    def by_block(n: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(n), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda start: merged(F.slice(n, start, F.lit(BLOCK))))
        earlier = bound(blocks, lambda own: F.transform(own, lambda _, i: merged(F.slice(own, F.lit(1), i))))
        within = lambda i: merged(F.slice(n, i - i % BLOCK + 1, i % BLOCK + 1))
        return bound(earlier, lambda e: F.transform(n, lambda _, i: merge(F.get(e, F.floor(i / BLOCK).cast("int")), within(i))))

    return bound(numbers, by_block)


def find_all(text: Column, pattern: str | Column, kind_no: int = 0) -> Column:
    """All matches, left to right, as an array of ``(start, kind_no, end, value)``."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("between"))

    def places(m: Column) -> Column:
        lengths = F.transform(m["values"], lambda v, i: F.length(v) + F.length(F.get(m["between"], i)))
        span = lambda v, end: F.struct(
            (end - F.length(v)).alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), v.alias("value")
        )
        ends = running(lengths, lambda a, b: a + b)
        return bound(ends, lambda e: F.transform(m["values"], lambda v, i: span(v, F.get(e, i))))

    return F.when(F.rlike(text, pattern), bound(found, places)).otherwise(F.array().cast(f"array<{SPAN}>"))


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "", -1)
    doubled = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


#: What a match must fulfil beyond its pattern.
VALID = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: F.forall(F.split(span["value"], r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda span: passes_luhn(span["value"]),
    "phone": lambda span: F.length(F.regexp_replace(span["value"], "[^0-9]", "")).between(9, 15),
}


def of_kind(spans: str, kind_no: int) -> Column:
    return F.filter(spans, lambda span: span["kind_no"] == kind_no)


def spans_by_form(text: Column) -> Column:
    """All personal data of ``text`` by start, then by kind in the order of ``KINDS``."""
    text = F.coalesce(text, F.lit(""))
    found = [F.filter(find_all(text, PATTERNS[k], i), VALID[k]) for i, k in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def shingles_of(words: Column) -> Column:
    """Hashes of all ``SHINGLE`` words in a row, or of all words if there are fewer."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    return F.transform(places, lambda i: F.xxhash64(F.slice(words, i + 1, SHINGLE)))


def copy_bands(shingles: str) -> Column:
    """Hashes of which copies and near copies share at least one."""
    least = lambda seed: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(seed))))
    return F.array(*(F.xxhash64(F.lit(b), *(least(b * BAND_ROWS + r) for r in range(BAND_ROWS))) for b in range(BANDS)))


def documents_with_entities(marked: DataFrame) -> DataFrame:
    """``(_row, entities, words, bands)`` of documents with spans; words inside spans don't count."""
    held = marked.where(F.size("base_spans") > 0)
    entities = F.array_distinct(F.transform("base_spans", lambda s: F.xxhash64(s["kind_no"], F.lower(s["value"]))))
    outside = F.split(F.lower(redact(F.col("text"), F.col("base_spans"), named=False)), NO_WORD, -1)
    held = held.select("_row", entities.alias("entities"), F.filter(outside, lambda w: w != "").alias("_words"))
    held = held.withColumn("_shingles", shingles_of(F.col("_words"))).dropDuplicates(["_row"])
    return held.select("_row", "entities", F.array_distinct("_words").alias("words"), copy_bands("_shingles").alias("bands"))


def revealing_words(documents: DataFrame, held: DataFrame) -> DataFrame:
    """Every ``word`` that gives an entity away; ``held`` comes from ``documents_with_entities``."""
    n = max(documents.count(), 1)
    bands = held.select("_row", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("_row").alias("family"))
    families = bands.join(first, "band").groupBy("_row").agg(F.min("family").alias("family"))
    each = held.select("_row", F.explode("entities").alias("entity")).join(families, "_row")
    known = each.groupBy("entity").agg(F.count("*").alias("held"), F.min("family").alias("_a"), F.max("family").alias("_b"))
    each = each.join(known.where("_a != _b").select("entity", "held"), "entity")
    uses = documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), NO_WORD, -1))).alias("word")).groupBy("word")
    uses = uses.agg(F.count("*").alias("uses")).where("uses > 1")
    words = held.join(each.select("_row").distinct(), "_row", "left_semi").select("_row", F.explode("words").alias("word"))
    # Words too common for an entity go before they are paired with it.
    rare = F.col("uses") * MIN_DISCLOSURE <= F.col("held")
    pairs = words.join(uses, "word").join(each.withColumnRenamed("_row", "_own"), (F.col("_row") == F.col("_own")) & rare)
    pairs = pairs.groupBy("entity", "word", "held", "uses").agg(
        F.count("*").alias("together"), F.countDistinct("family").alias("apart")
    )
    by_chance = F.col("apart") * F.log(F.lit(float(n)) / F.col("held")) < math.log(n)
    enough = (F.col("apart") > 1) & (F.col("together") >= MIN_DISCLOSURE * F.col("uses"))
    return pairs.where(enough & ~by_chance).select("word").distinct()


def mark_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base_spans`` and ``spans``, both sorted arrays of ``(start, kind_no, end, value)``.

    ``spans`` adds revealing words, whose ``kind_no`` is ``len(KINDS)``. Null
    and empty texts have no spans. Rows that repeat get the same spans. Columns of
    ``documents`` that are called ``base_spans``, ``spans``, ``_row`` or ``_forms`` are not kept.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.withColumn("base_spans", spans_by_form(F.col("text")))
    marked = marked.withColumn("_row", F.xxhash64("doc_id", "text"))
    words = revealing_words(documents, documents_with_entities(marked.select("_row", "text", "base_spans")).checkpoint()).checkpoint()
    few = words.count() <= MAX_BROADCAST_WORDS
    # Words as they are written, since lower case can change a word's length.
    written_as = F.explode(F.array_distinct(F.split("text", NO_WORD, -1))).alias("_form")
    forms = documents.select(F.xxhash64("doc_id", "text").alias("_row"), written_as)
    forms = forms.join(F.broadcast(words) if few else words, F.lower("_form") == F.col("word"))
    forms = forms.groupBy("_row").agg(F.array_join(F.array_sort(F.collect_set("_form")), "|").alias("_forms"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.col("_forms"), F.lit(r")(?![\p{L}\p{N}])"))
    apart = lambda w: ~F.exists("base_spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
    added = F.transform(
        F.filter(find_all(F.col("text"), pattern, len(KINDS)), apart),
        lambda w: w.withField("value", F.lower(w["value"])),
    )
    spans = F.when(F.col("_forms").isNull(), F.col("base_spans")).otherwise(F.array_sort(F.concat("base_spans", added)))
    return marked.join(forms, "_row", "left").withColumn("spans", spans).drop("_row", "_forms")


def redact(text: Column, spans: Column, named: bool = True) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one.

    Without ``named`` the brackets stay empty. ``spans`` are sorted by start. The
    text is cut into chunks first, since counting characters from its beginning
    for every span would take too long in a text with many.
    """
    names = F.array(*(F.lit(k.upper() if named else "") for k in (*KINDS, "redacted")))

    def whole(given: Column) -> Column:
        own, chunks, upto = given["spans"], given["chunks"], given["upto"]

        def between(start: Column, end: Column) -> Column:
            first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
            return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start % CHUNK + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(upto, i - 1)).otherwise(0)
            new = F.concat(between(before, span["start"]), F.lit("["), F.element_at(names, span["kind_no"] + 1), F.lit("]"))
            return F.when(span["start"] >= before, new).otherwise("")

        rest = between(F.element_at(upto, -1), given["length"])
        return F.concat(F.array_join(F.transform(own, piece), ""), rest)

    given = F.struct(
        spans.alias("spans"),
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)).alias("chunks"),
        running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)).alias("upto"),
        F.length(text).alias("length"),
    )
    return F.when(F.size(spans) > 0, bound(given, whole)).otherwise(text)


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, (*KINDS, REVEALING)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document.

    Returns ``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``.
    """
    found = mark_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(of_kind("base_spans", i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
