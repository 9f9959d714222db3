"""Finding personal data in whole texts, in DataFrame operations only.

Rules find the identifiers of fixed form: mail and network addresses, payment cards and
phone numbers. They are the seeds of a bootstrapped search for identifiers that no rule
covers, such as a phone number without its country code:

* the word in front of a seed is a lexical pattern (``phone:``, ``contact``);
* patterns and the identifier-like words behind them form a graph. A pattern is as credible
  as the share of its occurrences that known identifiers follow, an identifier as credible
  as its best pattern; both are scored in turns until nothing gains credit any more, so
  what one pattern reveals can make the next one credible;
* credible patterns mark the identifier-like words behind them, with the kind of their seeds.

Every text is searched once for matches and once for how often patterns occur. Only matches
and pattern counts are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.ordering import materialize

KINDS = ("email", "ip", "card", "phone")
#: Distinct identifiers that must follow a pattern, and the share of its occurrences they make up.
MIN_SEEDS = 3
MIN_CREDIT = 0.5
#: Credit is counted in whole parts of this, so that it settles.
_FULL_CREDIT = 1000
#: Characters of an identifier-like word at least, and of the text in front that hold its pattern.
MIN_CHARS = 6
_CONTEXT_CHARS = 64

#: How each kind looks. Possessive repeats and the look-behinds keep long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words with a digit or an at sign.
_CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches in order, each with the length and the end of the text between it and the last one."""
    between = F.transform(
        F.split(text, pattern, -1),
        lambda part: F.struct(F.length(part).alias("length"), F.right(part, F.lit(_CONTEXT_CHARS)).alias("tail")),
    )
    found = F.arrays_zip(between.alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    return F.transform(
        F.filter(found, lambda m: m["value"].isNotNull()),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["before"].alias("before"), m["value"].alias("value")),
    )


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    summed = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(summed, F.lit(0), lambda a, b: a + b) % 10 == 0


def _passes(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(_IP))
        .when(kind == "card", _luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _located(texts: DataFrame) -> DataFrame:
    """One row per match: ``row``, ``kind``, ``start``, ``end``, ``value`` and ``pattern``, the word in front."""
    found = texts.select("row", F.posexplode("found").alias("nth", "m"))
    rows = found.select("row", "nth", "m.kind", "m.value", F.col("m.before.length").alias("gap"), F.col("m.before.tail").alias("tail"))
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return rows.withColumn("end", end).select(
        "row",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        "value",
        F.nullif(F.lower(F.regexp_extract("tail", r"(\S++)\s*+$", 1)), F.lit("")).alias("pattern"),
    )


def _apart(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Candidates that overlap no known span of their text."""
    both = candidates.withColumn("known", F.lit(False)).unionByName(known.select(candidates.columns).withColumn("known", F.lit(True)))
    order = Window.partitionBy("row").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    reached = F.max(F.when(F.col("known"), F.col("end"))).over(before)
    following = F.min(F.when(F.col("known"), F.col("start"))).over(after)
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (following.isNull() | (following >= F.col("end")))
    return both.withColumn("free", free).where("free AND NOT known").drop("free", "known")


def _occurrences(texts: DataFrame) -> DataFrame:
    """How often every word occurs, by the word's hash."""
    words = texts.select(F.explode(F.split(F.translate(F.lower("text"), "\n\t\r\x0b\x0c", "     "), " ")).alias("word"))
    return words.where("word != ''").groupBy(F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))


def discover(known: DataFrame, candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidates marked by credible patterns, with the kind of the patterns' seeds."""
    seeds = known.where(F.col("pattern").isNotNull()).select("pattern", "kind", "value")
    behind = candidates.where(F.col("pattern").isNotNull()).select("pattern", F.lit(None).cast("string").alias("kind"), "value")
    # A pattern can only become credible if identifier-like words follow it often enough.
    promising = (
        seeds.unionByName(behind)
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("followed"))
        .where(F.col("followed") >= MIN_SEEDS)
    )
    patterns = materialize(
        promising.join(_occurrences(texts), F.xxhash64("pattern") == F.col("word"), "left")
        .select("pattern", F.greatest(F.coalesce("occurrences", F.lit(0)), "followed").alias("occurrences"), "followed")
        .where(F.col("followed") >= MIN_CREDIT * F.col("occurrences"))
        .drop("followed")
    )
    graph = materialize(
        seeds.unionByName(behind).join(patterns, "pattern").groupBy("pattern", "occurrences", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    if graph.isEmpty():
        return candidates.limit(0)
    own = graph.where("kind IS NOT NULL").select("kind", "value", F.lit(_FULL_CREDIT).cast("long").alias("credit")).distinct()
    credit, before = own, None
    while True:
        scored = graph.drop("kind").join(credit, "value")
        credible = materialize(
            scored.groupBy("pattern", "kind")
            .agg(
                F.floor(F.sum(F.col("n") * F.col("credit")) / F.first("occurrences")).alias("credit"),
                F.count_distinct("value").alias("values"),
            )
            .where((F.col("credit") >= MIN_CREDIT * _FULL_CREDIT) & (F.col("values") >= MIN_SEEDS))
        )
        # Credit and values only ever grow, so equal sums mean that nothing changed.
        reached = credible.agg(F.count(F.lit(1)), F.sum("credit"), F.sum("values")).first()
        if reached[0] == 0 or reached == before:
            break
        before = reached
        learned = graph.where("kind IS NULL").drop("kind").join(credible.select("pattern", "kind", "credit"), "pattern")
        credit = own.unionByName(learned.select("kind", "value", "credit")).groupBy("kind", "value").agg(F.max("credit").alias("credit"))
    best = credible.groupBy("pattern").agg(F.max(F.struct("credit", "kind")).alias("best")).select("pattern", "best.kind")
    return candidates.drop("kind").join(best, "pattern").select(candidates.columns)


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All documents (``row``, ``doc_id``) and their spans of personal data.

    Spans have ``row``, ``kind``, ``start``, ``end`` (code points, end exclusive), ``value``
    and ``by_rule`` (false for discovered ones). ``row`` tells repeated documents apart.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = [*PATTERNS.items(), ("other", _CANDIDATE)]
    found = F.concat(*(_matches(F.col("text"), kind, pattern) for kind, pattern in kinds))
    texts = materialize(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found")))
    located = materialize(_located(texts))
    known = located.where((F.col("kind") != "other") & _passes(F.col("kind"), F.col("value")))
    # Closing punctuation is no part of a word.
    word = F.expr("trim(TRAILING '.,;:!?' FROM value)")
    words = located.where(F.col("kind") == "other").withColumn("end", F.col("start") + F.length(word)).withColumn("value", word)
    candidates = materialize(_apart(words.where(F.length("value") >= MIN_CHARS), known))
    spans = known.withColumn("by_rule", F.lit(True)).unionByName(discover(known, candidates, rows).withColumn("by_rule", F.lit(False)))
    return texts.select("row", "doc_id"), spans.drop("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its spans of personal data in order.

    Returns ``doc_id`` and ``spans``: an array of ``start``, ``place`` (of the kind in
    ``KINDS``), ``kind``, ``end``, ``value`` and ``by_rule``, ordered by start and kind. A
    null or empty text has none; repeated rows and null ids come back as given. Other columns
    of ``docs`` are ignored.
    """
    rows, spans = personal_spans(docs, id_col, text_col)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", place.alias("place"), "kind", "end", "value", "by_rule")
    grouped = spans.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast(grouped.schema["spans"].dataType)
    return rows.join(grouped, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
