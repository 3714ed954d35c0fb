"""Personal data in documents: strict patterns, and boosted trees for what these miss.

Strict patterns find mail and network addresses, payment cards and phone numbers
that can be checked; those are always reported. Looser patterns propose more
spans, which may overlap each other and the strict ones. Gradient-boosted trees
score each proposal by its format and the words before it. They learn from the
corpus itself: proposals that a strict match confirms against all others. A
proposal is added if its score reaches the limit of its kind, which is set on
proposals the trees haven't seen.

All of it is DataFrame and SQL functions. No pattern can backtrack into a text
or recurse, so long runs of digits or letters cost no more than others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]

# Strict patterns. A repeated group such as (\.x+)+ is written as a run of single characters
# that ends where the group can't go on, and no match is tried from inside a run that has failed.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
             r"[A-Za-z0-9.-]+?(?!\.?[A-Za-z0-9-])",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=[\x20-]?[0-9])[0-9\x20-]+?(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Proposals: addresses with any letters or with "at" and "dot" spelt out, and numbers within longer
# runs of digits, without a country code or in groups.
LOOSE = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)[\p{L}\p{N}-]{1,63}+"
             r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\p{L}\p{N}-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}+(?![0-9]|\.[0-9])",
    "card": r"(?<![\p{L}0-9])(?:[0-9]{13,19}+|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}+)(?![\p{L}0-9])",
    "phone": r"(?<![\p{L}0-9.])(?:[0-9]{1,3}[\x20.-])?\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-]?[0-9]{3,5}+(?![\p{L}0-9]|\.[0-9])",
}
# A text in which neither is found has no match of any pattern.
HAS_ADDRESS = r"@|[\[(]at[\])]"
HAS_NUMBER = r"[0-9+(][0-9+().\x20-]{6}"
CUES = {
    "email": "mail|contact|write to|correo|kontakt|courriel",
    "ip": r"\bip\b|host|server|address|login|client",
    "card": "card|visa|credit|payment|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobile|fax|anruf|appel|llam",
}
CONTEXT = 40  # characters before a span
TASK_ROWS = 50_000  # proposals that one task learns from
FEATURES = ["kind_number", "digits", "letters", "others", "groups", "longest_group", "sum_holds", "small_parts", "cued"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card_sum_holds(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others; false for more than 19 digits."""
    def counted(digit: Column, place: Column) -> Column:
        value = F.ascii(digit) - 48
        doubled = 2 * value - F.when(value > 4, 9).otherwise(0)
        return F.when(place % 2 == 1, doubled).otherwise(value)

    in_range = F.when(F.length(digits).between(1, 19), digits)
    total = F.aggregate(F.transform(F.split(F.reverse(in_range), ""), counted), F.lit(0), lambda a, b: a + b)
    return F.coalesce(total % 10 == 0, F.lit(False))


def _small_parts(value: Column) -> Column:
    """Whether all parts between full stops are numbers up to 255."""
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _valid(kind: str, value: Column) -> Column:
    """The check that a strict match must pass."""
    digits = _digits(value)
    return {"email": F.lit(True), "ip": _small_parts(value),
            "card": F.length(digits).between(14, 19) & card_sum_holds(digits),
            "phone": F.length(digits).between(10, 15)}[kind]


def _matches(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """All matches in order: the length of the text since the last one, its end, and the match."""
    return F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, value: F.struct(
                          F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.length(gap).alias("gap"),
                          F.right(gap, F.lit(CONTEXT)).alias("before"), value.alias("value")))


def _found(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per document with all matches of all patterns, written once."""
    text = F.col(text)
    none = F.array().cast("array<struct<kind:string,strict:boolean,gap:int,before:string,value:string>>")

    def of(kinds: list[str]) -> Column:
        return F.concat(*[_matches(text, patterns[kind], kind, patterns is STRICT) for kind in kinds for patterns in (STRICT, LOOSE)])

    return stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        F.concat(F.when(text.rlike(HAS_ADDRESS), of(["email"])).otherwise(none),
                 F.when(text.rlike(HAS_NUMBER), of(["ip", "card", "phone"])).otherwise(none)).alias("matches")), "matches")


def _spans(found: DataFrame) -> DataFrame:
    """``row, kind, strict, start, end, value, before`` of each match, in code points, and whether it passes the strict check."""
    matches = found.select("row", F.posexplode("matches").alias("nth", "m")).select("row", "nth", "m.*")
    so_far = Window.partitionBy("row", "kind", "strict").orderBy("nth")
    valid = F.coalesce(*[F.when(F.col("kind") == kind, _valid(kind, F.col("value"))) for kind in KINDS])
    return (matches.where("value IS NOT NULL")
            .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
            .withColumn("start", F.col("end") - F.length("value"))
            .withColumn("valid", F.col("strict") & valid).where("valid OR NOT strict"))


def _proposals(spans: DataFrame) -> DataFrame:
    """Proposals with their features, whether a strict span of their kind ``confirmed`` them, and whether one ``covers`` them."""
    place = Window.partitionBy("row", "kind").orderBy("start", F.desc("strict"))
    earlier_end = F.max(F.when(F.col("strict"), F.col("end"))).over(place.rowsBetween(Window.unboundedPreceding, 0))
    later_start = F.min(F.when(F.col("strict"), F.col("start"))).over(place.rowsBetween(0, Window.unboundedFollowing))
    rows = (spans.withColumns({"earlier_end": earlier_end, "later_start": later_start}).where("NOT strict")
            .withColumn("confirmed", F.coalesce(F.col("earlier_end") > F.col("start"), F.lit(False))
                        | F.coalesce(F.col("later_start") < F.col("end"), F.lit(False)))
            .withColumn("covers", F.coalesce(F.col("earlier_end") >= F.col("end"), F.lit(False))))
    value, digits = F.col("value"), _digits(F.col("value"))
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    cued = F.coalesce(*[F.when(F.col("kind") == kind, F.lower("before").rlike(cues)) for kind, cues in CUES.items()])
    letters = F.length(F.regexp_replace(value, r"[^\p{L}]", ""))
    return rows.select(
        "row", "kind", "start", "end", "confirmed", "covers",
        F.array_position(F.lit(KINDS), F.col("kind")).cast("double").alias("kind_number"),
        F.length(digits).cast("double").alias("digits"), letters.cast("double").alias("letters"),
        (F.length(value) - F.length(digits) - letters).cast("double").alias("others"),
        F.size(groups).cast("double").alias("groups"),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double").alias("longest_group"),
        card_sum_holds(digits).cast("double").alias("sum_holds"),
        _small_parts(value).cast("double").alias("small_parts"), cued.cast("double").alias("cued"))


@dataclass
class SpanModel:
    """Fitted trees and the score that a proposal of each kind must reach; kinds without a limit are never added."""

    trees: GBTClassificationModel
    limits: dict[str, float]

    def score(self, proposals: DataFrame) -> DataFrame:
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(proposals)
        return self.trees.transform(rows).withColumn("score", vector_to_array("probability")[1])


def train(proposals: DataFrame, precision: float = 0.95, trees: int = 10) -> SpanModel | None:
    """Fit the trees on three quarters of all proposals, and set the limits on the quarter that the trees don't see.

    A kind's limit is the lowest score above which at least ``precision`` of its
    held-out proposals are confirmed. None if the proposals are all confirmed or
    all not.
    """
    draw = F.xxhash64("row", "kind", "start")
    rows = stored(proposals.orderBy(draw, "row", "kind", "start")
                  .withColumns({"label": F.col("confirmed").cast("double"), "held_out": F.pmod(draw, F.lit(4)) == 0})
                  .coalesce(1 + proposals.count() // TASK_ROWS), "proposals")
    learnt = rows.where("NOT held_out")
    if learnt.select("label").distinct().count() < 2:
        return None
    features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learnt)
    model = SpanModel(GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(features), {})
    best_first = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    limits = (model.score(rows.where("held_out")).withColumn("share", F.avg("label").over(best_first))
              .where(F.col("share") >= precision).groupBy("kind").agg(F.min("score")).collect())
    model.limits.update(dict(limits))
    return model


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, spans``, the spans as ``start, place, kind, end, strict``.

    Spans count code points, ``end`` is exclusive, and they are in order of
    ``start`` and then of their kind's place in ``KINDS``. ``strict`` tells those
    that a strict pattern found. A proposal within a strict span of its kind adds
    nothing and is left out. A null text has no spans; other columns of ``docs``
    are ignored; repeated rows are handled one by one.
    """
    found = _found(docs, doc_id, text)
    spans = stored(_spans(found), "spans")
    proposals = stored(_proposals(spans), "proposals")
    columns = ["row", "kind", "start", "end"]
    chosen = spans.where("strict").select(*columns, F.lit(True).alias("strict"))
    model = train(proposals)
    if model is not None and model.limits:
        limit = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(value)) for kind, value in model.limits.items()])
        added = model.score(proposals.where("NOT covers")).where(F.col("score") >= limit)
        chosen = chosen.unionByName(added.select(*columns, F.lit(False).alias("strict")))
    place = F.array_position(F.lit(KINDS), F.col("kind")).cast("int").alias("place")
    by_row = chosen.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", place, "kind", "end", "strict"))).alias("spans"))
    return (found.select("row", "doc_id").join(by_row, "row", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)).alias("spans")))
