"""Personal data: patterns for the usual forms, and bootstrapped contexts for those that no pattern knows.

E-mail addresses, IP addresses, card and phone numbers that the patterns find are the seeds. The words before them become
contexts, and Spark scores the graph of contexts and identifiers in turns: a context counts if most identifiers that
follow it are known to be of one kind, and an unseen identifier that follows such contexts becomes known itself. So a
local phone number is found where others write "call me at" before an international one. Everything is a Spark function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored, table

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")
#: The patterns never go back over what they have read, and start a word only at its begin or where the last match ended.
PATTERNS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried. Without a digit or an @ there is nothing to find.
NEEDED = {EMAIL: "@", PHONE: "+"}
#: Anything that may identify someone: a number with its separators, or a word of up to 64 signs with a digit or an @.
IDENTIFIER = (
    r"(?<![\p{L}\p{N}])(?:[+(]{0,2}[0-9][0-9\x20().-]{3,28}[0-9](?![\p{L}\p{N}@_-])"
    r"|(?=[^\s0-9@]{0,62}+[0-9@])[\p{L}\p{N}]\S{0,62}(?<=[\p{L}\p{N}]))"
)
#: The forms in which identifiers of each kind may be unseen.
UNSEEN = {
    EMAIL: r"^[^\s@]+@[^\s@]+$",
    IP: r"^[0-9A-Fa-f]{0,4}(?:[:.][0-9A-Fa-f]{0,4}){3,7}$",
    CARD: r"^[0-9Xx*](?:[\x20-]?[0-9Xx*]){11,18}$",
    PHONE: r"^[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}$",
}
#: The two words before an identifier make its context; they are looked for in so many signs before it.
CONTEXT_SIGNS = 80
#: A context needs this many known identifiers of a kind, and this share among all that follow it.
LEAST_KNOWN, LEAST_SHARE = 10, 0.7
#: Least score of an unseen identifier, and how often contexts and identifiers are scored.
LEAST_SCORE, ROUNDS = 0.7, 3

#: Kinds of rows beside the seeds': identifiers of any form, and one row for the document itself.
ANY, DOCUMENT = "any", "document"
_DOC = ["doc_id", "row"]


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(place: Column) -> Column:
        double = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return double - F.when(double > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def holds(kind: str, match: Column) -> Column:
    """Whether ``match``, found by the pattern of ``kind``, is an identifier of that kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == IP:
        return F.forall(F.split(match, r"\."), lambda part: part.try_cast("double") <= 255)
    if kind == CARD:
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == PHONE:
        return F.length(digits).between(9, 15)
    return match != ""


def _known(value: Column) -> Column:
    """The kind of which an identifier is by a pattern, else null."""
    return F.coalesce(*[F.when(holds(kind, F.regexp_extract(value, pattern, 0)), kind) for kind, pattern in PATTERNS.items()])


def identifiers(docs: DataFrame) -> DataFrame:
    """Every match of every pattern in ``docs`` (doc_id, text): doc_id, row, kind, start, end, value, context, known, copies.

    ``row`` tells texts with equal doc_ids apart and ``copies`` counts equal rows. ``known`` is the kind that the value is
    sure to be of. The texts are read once, and only what was found in them is shuffled.
    """
    patterns = {**PATTERNS, ANY: IDENTIFIER}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"row": F.xxhash64("text"), "tried": F.col("text").rlike("[0-9@]")}
    )
    for kind, pattern in patterns.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        tried = F.col("tried") & F.contains("text", F.lit(NEEDED.get(kind, "")))
        texts = texts.withColumn(f"found_{kind}", F.when(tried, found).otherwise(F.array().cast("array<string>")))
    for kind, pattern in patterns.items():
        between = F.when(F.size(f"found_{kind}") > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>"))
        texts = texts.withColumn(f"between_{kind}", between)

    def match(kind: str, n: Column, value: Column, before: Column) -> Column:
        near = F.right(before, F.lit(CONTEXT_SIGNS)) if kind == ANY else F.lit("")
        return F.struct(F.lit(kind).alias("kind"), n.alias("n"), F.length(before).alias("gap"), value.alias("value"), near.alias("near"))

    def matches(kind: str) -> Column:
        pairs = F.arrays_zip(F.col(f"found_{kind}").alias("value"), F.slice(f"between_{kind}", 1, F.size(f"found_{kind}")).alias("before"))
        return F.transform(pairs, lambda m, n: match(kind, n, m["value"], m["before"]))

    itself = F.array(match(DOCUMENT, F.lit(0), F.lit(""), F.lit("")))
    rows = texts.select(*_DOC, F.inline(F.concat(itself, *map(matches, patterns))))
    once = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    # The matches of one kind follow each other, so the lengths before one add up to its place.
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy(*_DOC, "kind").orderBy("n"))
    context = F.regexp_replace(F.regexp_extract(F.lower("near"), r"(?:\S+\s+)?\S+(?=\s*$)", 0), r"\s+", " ")
    known = F.when(F.col("kind") == ANY, _known(F.col("value")))
    for kind in KINDS:
        known = known.when((F.col("kind") == kind) & holds(kind, F.col("value")), kind)
    return once.withColumn("end", end).select(
        *_DOC, "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", context.alias("context"), known.alias("known"), "copies"
    )


def trusted_contexts(edges: DataFrame) -> DataFrame:
    """(context, kind, share) of the contexts that mostly precede identifiers of one kind; ``edges``: context, value, known."""
    counts = edges.groupBy("context").agg(F.count("*").alias("all"), *[F.count_if(F.col("known") == kind).alias(kind) for kind in KINDS])
    kinds = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("hits")) for kind in KINDS]))
    return counts.select("context", "all", kinds).where(F.col("hits") >= LEAST_KNOWN).selectExpr("context", "kind", "hits / all share").where(F.col("share") >= LEAST_SHARE)


def _fits(value: Column, kind: Column) -> Column:
    return F.coalesce(*[F.when(kind == k, value.rlike(form)) for k, form in UNSEEN.items()])


def new_identifiers(edges: DataFrame, contexts: DataFrame) -> DataFrame:
    """(value, found) of the unseen identifiers that follow ``contexts``: each further context makes a kind likelier."""
    doubt = F.log(1 - F.least("share", F.lit(0.99)))
    near = edges.where("known is null").join(contexts, "context").where(_fits(F.col("value"), F.col("kind")))
    scores = near.groupBy("value").agg(*[(1 - F.exp(F.sum(F.when(F.col("kind") == k, doubt)))).alias(k) for k in KINDS])
    best = F.array_max(F.array(*[F.struct(F.coalesce(k, F.lit(0.0)).alias("score"), F.lit(k).alias("kind")) for k in KINDS]))
    return scores.select("value", best.alias("best")).where(F.col("best.score") >= LEAST_SCORE).select("value", F.col("best.kind").alias("found"))


def discovered(found: DataFrame) -> DataFrame:
    """(value, found): identifiers that no pattern knows, with the kind that their contexts give them."""
    edges = stored(found.where((F.col("kind") == ANY) & (F.col("context") != "")).select("context", "value", "known").distinct())
    new = new_identifiers(edges, trusted_contexts(edges))
    for _ in range(ROUNDS - 1):
        told = edges.join(new, "value", "left").select("context", "value", F.coalesce("known", "found").alias("known"))
        new = new_identifiers(edges, trusted_contexts(told))
    return new


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` for every row of ``docs`` (doc_id, text): array of (kind, start, end, seed), by kind and start.

    Places count code points, and ``end`` is the first after the span. ``seed`` tells what a pattern found from what only
    its context gave away. Spans of different kinds may overlap. Null and empty texts have none; repeated rows and equal
    doc_ids get a row each.
    """
    found = stored(identifiers(docs))
    unseen = found.where((F.col("kind") == ANY) & F.col("known").isNull()).join(discovered(found), "value")
    rest = found.where((F.col("kind") == DOCUMENT) | (F.col("kind").isin(*KINDS) & F.col("known").isNotNull()))
    place = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    spans = rest.select(*_DOC, "kind", "start", "end", "copies", F.lit(True).alias("seed")).unionByName(
        unseen.select(*_DOC, F.col("found").alias("kind"), "start", "end", "copies", F.lit(False).alias("seed"))
    )
    span = F.struct(place(F.col("kind")).alias("place"), "start", "end", "kind", "seed")
    texts = spans.groupBy(*_DOC).agg(
        F.max(F.when(F.col("kind") == DOCUMENT, F.col("copies"))).cast("int").alias("copies"),
        F.sort_array(F.collect_list(F.when(F.col("kind") != DOCUMENT, span))).alias("spans"),
    )
    listed = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["seed"].alias("seed")))
    return texts.select("doc_id", listed.alias("spans"), F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of what the patterns found, its digest, and all spans as text."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    seeds = "filter(spans, s -> s.seed)"
    return personal_data(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *[f"cast(size(filter(spans, s -> s.seed and s.kind = '{kind}')) as long) n_{kind}" for kind in KINDS],
        f"sha2({listed.format(seeds)}, 256) base_sha256",
        f"{listed.format('spans')} spans",
    )
