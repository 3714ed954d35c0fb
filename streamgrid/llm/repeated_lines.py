"""Removal of lines that already occurred in a corpus, exactly or but for a few words.

How many words may differ grows with the length of a line. An edit touches at
most two of a line's pairs of neighbouring words, so of two lines that are
``k`` edits apart, the ``2 k + 1`` pairs that come first in any common order
have one in common. Rare pairs come first here: few lines share them by
chance. Lines that share one are compared, first with the earliest of those
that have the pair, then, as long as all differ, with more and more of the rest.

Most lines that share a pair by chance differ in length or in their sketch, 64 bits
of which a word flips one. An edit changes two bits at most. Sketches of long lines, and of
those that repeat their words, are alike by chance. So the lines that are left are
told apart by how many of their words fall into each of a few classes, before the words
themselves are fetched and compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.llm.storage import stored

KEY = ["key", "more_key"]  # together 128 bits
BUCKETS = 1 << 16  # of words, to tell frequent from rare ones
HASH_BITS = 40  # of a word; its frequency takes the bits from RANK_BIT on
RANK_BIT = 44
LAST_PAIR = 2**63 - 1  # stands behind all pairs
CHARACTERS = 0xD7FF  # below the surrogates
BROADCAST_ROWS = 1_000_000
WORD_CLASSES = 32  # each has an ASCII character from @ on
GROWTH = 8  # of the number of earlier lines that a line is compared with at once


def _small(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table, broadcast to its joins if it has few rows."""
    df = stored(df, name)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``place`` (document and line number), ``line`` and its key for every line that isn't blank."""
    lines = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("print"),
                        F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.trim("line")).where("line != ''").select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "print", "line_no").alias("place"), "line",
        F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("more_key"))


def _bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _frequencies(lines: DataFrame) -> list[int]:
    """For each bucket of words, the logarithm of its count in a sixteenth of the lines."""
    words = lines.where("key % 16 = 0").select(F.explode(F.split("line", " ")).alias("word"))
    ranks = [0] * BUCKETS
    for bucket, count in words.groupBy(_bucket(F.xxhash64("word"))).count().collect():
        ranks[bucket] = min(127, int(4 * math.log2(count + 1)))
    return ranks


def _ranked(words: Column, frequencies: list[int]) -> Column:
    """A number for each word, smaller for rare ones."""
    # One constant array, made once for each task.
    ranks = F.split(F.lit(",".join(str(rank << RANK_BIT) for rank in frequencies)), ",").cast("array<long>")
    return F.transform(words, lambda word: F.coalesce(F.get(ranks, _bucket(F.xxhash64(word))), F.lit(0)).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(word), 64 - HASH_BITS)))


def _rare_pairs(values: Column, words_per_edit: int) -> Column:
    """The pairs of neighbouring words, given by their numbers, of which two alike lines share at least one."""
    mask = F.lit((1 << HASH_BITS) - 1)
    # The last word has no neighbour. Without nulls, Spark sorts plain numbers.
    pairs = F.zip_with(values, F.slice(values, F.lit(2), F.size(values)),
                       lambda a, b: F.coalesce(a + b + a.bitwiseAND(mask) * 2, F.lit(LAST_PAIR)))
    edits = F.floor(F.size(values) / words_per_edit).cast("int")
    ordered = F.sort_array(F.array_distinct(pairs))
    # If at most every fourth word is edited, some pair stays, however often a line repeats its words.
    # With more edits, alike lines may have only the last pair in common.
    known = F.size(ordered) - (1 if words_per_edit >= 4 else 0)
    return F.slice(ordered, F.lit(1), F.least(2 * edits + 1, known))


def _sketch(values: Column) -> Column:
    """64 bits, of which each word flips the one that its number names."""
    one = F.lit(1).cast("long")
    return F.aggregate(values, F.lit(0).cast("long"),
                       lambda bits, value: bits.bitwiseXOR(F.call_function("shiftleft", one, value.bitwiseAND(F.lit(63)).cast("int"))))


def _distinct_lines(lines: DataFrame, words_per_edit: int) -> DataFrame:
    """Each line once: ``id``, key, ``first`` place and whether it is ``repeated``; with what finds lines like it if it is long enough."""
    frequencies = _frequencies(lines)
    words = F.split("line", " ")
    numbered = lines.withColumn("values", F.when(F.size(words) >= words_per_edit, _ranked(words, frequencies)))
    signed = numbered.select("place", *KEY, F.struct(F.size("values").alias("size"), _sketch(F.col("values")).alias("sketch"),
                                                     _rare_pairs(F.col("values"), words_per_edit).alias("pairs")).alias("signs"))
    once = signed.groupBy(*KEY).agg(F.min("place").alias("first"), F.max("place").alias("last"), F.first("signs").alias("signs"))
    return stored(once.select(F.monotonically_increasing_id().alias("id"), *KEY, "first",
                              (F.col("first") != F.col("last")).alias("repeated"), "signs.*"), "distinct-lines")


def _as_characters(numbers: Column) -> Column:
    """A string with one character for each of the numbers, the same for numbers that differ by a multiple of ``CHARACTERS``."""
    alphabet = F.split(F.lit("".join(map(chr, range(1, CHARACTERS + 1)))), "")
    return F.array_join(F.transform(numbers, lambda number: F.get(alphabet, F.pmod(number, F.lit(CHARACTERS)).cast("int"))), "")


def _texts(lines: DataFrame, members: DataFrame) -> DataFrame:
    """``id, line`` of the member lines, ``characters`` that stand for the words, and the ``sizes`` of their classes of words.

    Few words share a character.
    """
    named = _small(members.select("id", *KEY).distinct(), "compared-lines")
    # A line that occurs often is fetched once.
    once = lines.select(*KEY, "line").join(named, KEY).groupBy("id").agg(F.first("line").alias("line"))
    hashed = once.withColumn("hashes", F.transform(F.split("line", " "), lambda word: F.xxhash64(word)))
    classes = F.array_join(F.transform("hashes", lambda h: F.char(F.pmod(h, F.lit(WORD_CLASSES)) + ord("@"))), "")
    spelt = hashed.select("id", "line", _as_characters(F.col("hashes")).alias("characters"), classes.alias("classes"))
    others = [F.length(F.replace("classes", F.lit(chr(ord("@") + i)), F.lit(""))) for i in range(WORD_CLASSES)]
    sizes = F.array(*[F.least(F.length("classes") - other, F.lit(2**15 - 1)).cast("short") for other in others])
    return stored(spelt.select("id", "line", "characters", F.length("classes").alias("size"), sizes.alias("sizes")), "line-texts")


def _named_in(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` that ``pairs`` name."""
    ids = _small(pairs.select("id").union(pairs.select("earlier")).distinct(), "compared-lines")
    return texts.join(ids, "id", "left_semi")


def _of_similar_words(pairs: DataFrame, texts: DataFrame, words_per_edit: int) -> DataFrame:
    """``pairs`` without those whose lines differ in more words than edits can explain."""
    pairs = stored(pairs.distinct(), "similar-lines")
    sizes = _named_in(pairs, texts.select("id", "size", "sizes"))
    both = pairs.join(sizes, "id").join(sizes.select(F.col("id").alias("earlier"), F.col("size").alias("length"), F.col("sizes").alias("others")), "earlier")
    apart = F.aggregate(F.zip_with("sizes", "others", lambda a, b: F.abs(a.cast("int") - b)), F.lit(0), lambda total, n: total + n)
    # An edit takes a word from one class and adds one to another at most.
    return both.where(apart <= 2 * F.floor(F.least("size", "length") / words_per_edit)).select("id", "earlier")


def _alike(pairs: DataFrame, texts: DataFrame, words_per_edit: int) -> DataFrame:
    """Each ``id`` of ``pairs`` that is few enough edits away from an ``earlier`` line."""
    pairs = stored(_of_similar_words(pairs, texts, words_per_edit), "compared-pairs")
    texts = _named_in(pairs, texts.select("id", "line", "characters"))
    both = (pairs.join(texts, "id")
            .join(texts.select(F.col("id").alias("earlier"), F.col("line").alias("other"), F.col("characters").alias("others")), "earlier"))
    edits = F.floor(F.least(F.length("characters"), F.length("others")) / words_per_edit).cast("int")
    # Words that share a character can only make lines look closer. The distance is -1 beyond the bound.
    close = both.withColumn("edits", edits).where(F.call_function("levenshtein", "characters", "others", "edits") >= 0)
    words, other = F.split("line", " "), F.split("other", " ")
    known = F.array_union(words, other)
    clash = F.size(known) != F.size(F.array_distinct(F.split(F.concat("characters", "others"), "")))
    # Written, so that the union isn't made again for every word that is looked up in it.
    close = stored(close.withColumn("clash", clash).select("id", "edits", *[
        F.when(F.col("clash"), column).alias(name) for name, column in (("known", known), ("words", words), ("other", other))]), "close-lines")
    exact = [_as_characters(F.transform(words, lambda w: F.array_position("known", w))) for words in ("words", "other")]
    return stored(close.where(F.col("known").isNull() | (F.levenshtein(*exact) <= F.col("edits"))).select("id").distinct(), "near-lines")


def _members(distinct: DataFrame, words_per_edit: int) -> DataFrame:
    """Lines by shared ``pair``, with their ``rank`` in order of first place; without those that no other one equals in length."""
    same_pair = Window.partitionBy("pair")
    by_size = same_pair.orderBy("size")
    shorter, longer = F.lag("size").over(by_size), F.lead("size").over(by_size)
    partner = ((F.col("size") - shorter <= F.floor(shorter / words_per_edit))
               | (longer - F.col("size") <= F.floor(F.col("size") / words_per_edit)))
    shared = (distinct.where("pairs IS NOT NULL").select("id", "size", F.explode("pairs").alias("pair"))
              .withColumn("partner", partner).where("partner").select("pair", "id"))
    return stored(shared.join(distinct.select("id", *KEY, "first", "size", "sketch"), "id")
                  .withColumn("rank", F.row_number().over(same_pair.orderBy("first"))).drop("first"), "pair-lines")


def _near(distinct: DataFrame, lines: DataFrame, words_per_edit: int) -> DataFrame:
    """``id`` of the lines that resemble an earlier line without being equal to it.

    A line is compared with the first that has the same pair, then with the next few, then with
    more and more. So one of many lines that are all alike is soon found, and not compared with all.
    """
    members = _members(distinct, words_per_edit)
    texts = _texts(lines, members)
    members = members.drop(*KEY)
    edits = F.floor(F.least("size", "length") / words_per_edit)
    similar = ((F.abs(F.col("size") - F.col("length")) <= edits)
               & (F.bit_count(F.col("sketch").bitwiseXOR(F.col("bits"))) <= 2 * edits))
    near, rest, low, high = distinct.select("id").limit(0), members, 1, 1
    last = members.agg(F.max("rank")).first()[0] or 0
    while low < last:
        earlier = members.where(F.col("rank").between(low, high)).select(
            "pair", F.col("id").alias("earlier"), F.col("rank").alias("before"), F.col("size").alias("length"), F.col("sketch").alias("bits"))
        pairs = rest.join(earlier, "pair").where((F.col("before") < F.col("rank")) & similar)
        found = _alike(pairs.select("id", "earlier"), texts, words_per_edit)
        near = near.unionByName(found)
        rest = stored(rest.where(F.col("rank") > high + 1).join(found, "id", "left_anti"), "open-lines")
        last = rest.agg(F.max("rank")).first()[0] or 0
        low, high = high + 1, high * GROWTH + 1
    return near


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_edit: int = 10) -> DataFrame:
    """``docs`` without the lines that resemble an earlier one, with ``n_lines`` and ``n_removed``.

    Earlier means a smaller id, or the same document and a smaller line
    number; lines are judged on the input. Spaces around a line don't count.
    Lines are also alike if few words are replaced, missing or added: one for
    each full ``words_per_edit`` words of the shorter line, so lines with fewer
    words must be equal. Words stand between single spaces. Blank lines stay
    and aren't counted. A null text stays null, a null id sorts last, and
    repeated rows don't count as earlier than each other. Columns named
    ``n_lines`` and ``n_removed`` are replaced; an empty table gives an empty
    result.
    """
    lines = _lines(docs, doc_id, text)
    distinct = _distinct_lines(lines, words_per_edit)
    near = _near(distinct, lines, words_per_edit).withColumn("near", F.lit(True))
    # Lines that stay wherever they occur aren't needed any more.
    again = _small(distinct.select("id", *KEY, "first", "repeated").join(near, "id", "left").where("near OR repeated")
                   .select(*KEY, F.when(F.col("near").isNull(), F.col("first")).alias("stays")), "repeated-lines")
    removed = lines.select("place", *KEY).join(again, KEY).where(~F.col("place").eqNullSafe(F.col("stays")))
    # Repeated rows name each place more than once.
    found = _small(removed.groupBy(F.concat_ws(":", "place.print", F.col("place.doc_id").cast("string")).alias("__row"))
                   .agg(F.collect_set("place.line_no").alias("__removed")), "removed-lines")
    split = F.split(F.col(text), "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "__removed")
    flags = F.array_sort(F.concat(F.transform(stay, lambda i: F.struct(i.alias("i"), F.lit(True).alias("stays"))),
                                  F.transform("__removed", lambda i: F.struct(i.alias("i"), F.lit(False).alias("stays")))))
    kept = F.array_join(F.zip_with(split, flags, lambda line, flag: F.when(flag["stays"], line)), "\n")
    row = F.concat_ws(":", F.xxhash64(F.col(text)), F.col(doc_id).cast("string"))
    filled = F.size(F.filter(split, lambda line: F.trim(line) != ""))
    counts = {"n_lines": F.when(F.col(text).isNull(), 0).otherwise(filled).cast("long"),
              "n_removed": F.coalesce(F.size("__removed"), F.lit(0)).cast("long")}
    return (docs.drop(*counts).withColumn("__row", row).join(found, "__row", "left").withColumns(counts)
            .withColumn(text, F.when(F.col("n_removed") > 0, kept).otherwise(F.col(text)))
            .select(*(c for c in docs.columns if c not in counts), *counts))
