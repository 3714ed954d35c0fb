"""Spelling variants of a corpus's words, found through their rarest letter pairs.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. Comparing all words would be quadratic, so candidates must share a
letter pair at the place where one edit can leave it. Of each word the three
rarest pairs are indexed, with all that are as rare as the third, and two of
them that don't overlap are its pivots. One edit can only break one pivot, and
the other is then among the indexed pairs of the word whose own pairs reach
further into the frequent ones. So a join of pivots with indexed pairs misses no
near words, while the frequent pairs, which most words share, are never joined.
One edit also leaves two thirds of the word as they were, so the join asks for that too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgrid.llm.storage import python_ready, stored

# Latin letters in lower-cased UTF-8: a to z, and U+00C0 to U+00FF.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
MIN_LETTERS = 5
MIN_COUNT = 3
# Counts of this many words are held by a task before it passes them on.
HELD_WORDS = 300_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()).cast(pa.string()),
                                           "n": pa.array(counts.values(), pa.int64())})

    held: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            # Bytes are lower-cased from A to Z only.
            held.update(match[0] for match in WORD.finditer((text.as_py() or b"").lower()))
            if len(held) > HELD_WORDS:
                yield rows(held)
                held.clear()
    yield rows(held)


def corpus_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in the whole texts, A to Z lower-cased.

    A null text has no words. Counts are summed by the tasks that read the
    texts, so the most frequent word costs a row for each task.
    """
    python_ready(docs.sparkSession)
    counts = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(_count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def rare_pairs(word: str, frequency: dict[str, int]) -> list[tuple[str, int, bool]]:
    """The indexed letter pairs of ``word`` with their positions, and whether each is a pivot.

    A dynamic programme over the positions finds the two pairs without a common
    letter that occur in the fewest words.
    """
    pairs = [word[i:i + 2] for i in range(len(word) - 1)]
    limit = sorted((frequency[p], p) for p in pairs)[2]
    indexed = [i for i, p in enumerate(pairs) if (frequency[p], p) <= limit]
    single: tuple | None = None  # the rarest pair that ends before the present one begins
    pivots: tuple = (float("inf"),)
    waiting: list[int] = []
    for i in indexed:
        while waiting and waiting[0] <= i - 2:
            ended = waiting.pop(0)
            single = min(single or (float("inf"),), (frequency[pairs[ended]], ended))
        if single:
            pivots = min(pivots, (single[0] + frequency[pairs[i]], single[1], i))
        waiting.append(i)
    return [(pairs[i], i, i in pivots[1:]) for i in indexed]


def _kept_keys(pair: str, at: Column, letters: Column) -> Column:
    """A row for each third of a word: what it shares with a near word of so many letters, if the edit is in that third."""
    first, last = F.floor(letters / 3).cast("int"), F.floor(2 * letters / 3).cast("int")
    kept = [(F.lit(""), F.right("word", letters - first)), (F.left("word", last), F.lit("")),
            (F.left("word", first), F.right("word", letters - last))]
    return F.explode(F.array(*[F.xxhash64(pair, at, letters, F.lit(i), *ends) for i, ends in enumerate(kept)])).alias("key")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of ``words`` (columns ``word, n``) that differ by one letter, both ways round.

    Words are distinct and have four letters or more.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1),
                                 lambda i: F.substr("word", i, F.lit(2)))).alias("pair")
    # At most one row for each two letters of the alphabet.
    frequency = {r["pair"]: r["count"] for r in words.select(pair).groupBy("pair").count().collect()}

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(word, n, *entry) for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for entry in rare_pairs(word, frequency)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.bool_()))],
                names=["word", "n", "pair", "at", "pivot"])

    indexed = stored(words.select("word", "n").mapInArrow(signatures, "word string, n long, pair string, at int, pivot boolean")
                     .withColumn("letters", F.char_length("word")), "letter-pairs")
    # Where a pivot may stand in a near word: (letters more, places further).
    moves = F.array(*[F.struct(F.lit(more).alias("more"), F.lit(by).alias("by"))
                      for more, by in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    pivots = (indexed.where("pivot").withColumn("move", F.explode(moves))
              .select("word", "n", _kept_keys("pair", F.col("at") + F.col("move.by"), F.col("letters") + F.col("move.more"))))
    others = indexed.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                            _kept_keys("pair", F.col("at"), F.col("letters")))
    found = (pivots.join(others, "key").where("word != near")
             .where(F.levenshtein("word", "near", 1) == 1))
    ways = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.explode(ways).alias("way")).select("way.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word lead in the end.

    Every round doubles the steps taken. A form is at least twice as frequent as
    its word, so there are no cycles and no more than 63 steps.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(links.join(ahead, "root", "left"), "forms")
        links = reached.select("word", F.coalesce("next", "root").alias("root"))
        if reached.where("next IS NOT NULL").isEmpty():
            return links


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The likely proper form of every word of a corpus: ``word, form, root, n, n_near, form_n``.

    ``words`` has each word once with its count ``n`` (see :func:`corpus_words`).
    Words of fewer than ``min_letters`` (four at least) or ``min_count``
    occurrences are left out. The ``form`` of a word is the most frequent word
    near it (of equals the first in code-point order), if that is at least twice
    as frequent; else null. ``root`` follows the forms to the last one and is
    the word itself if it has none. ``n_near`` counts the near words. No words
    give no rows.
    """
    words = stored(words.where((F.char_length("word") >= max(4, min_letters)) & (F.col("n") >= min_count))
                   .select("word", F.col("n").cast("long").alias("n")), "words")
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    proper = -F.col("best.less") >= 2 * F.col("n")
    forms = stored(words.join(best, "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(proper, F.col("best.near")).alias("form"),
                           F.when(proper, -F.col("best.less")).alias("form_n")), "variants")
    return (forms.join(_roots(forms.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
