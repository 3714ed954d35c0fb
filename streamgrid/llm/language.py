"""Language identification by character language models with interpolated Kneser-Ney smoothing.

Letters count in lower case and everything else is a space. One model for
each language gives the probability of a character after the three before it.
The four-character sequences of all languages share one sorted array, with a
row of log probabilities for each; a sequence that isn't there falls back to
the array of the next shorter ones. A text gets the language with the lowest
cross-entropy per character, and is rejected where even that is higher than
nearly all labelled texts of its length need.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgrid.llm.storage import python_ready, stored
from streamgrid.llm.word_hashes import chunks

ORDER = 4
BITS = np.uint64(16)
BEGIN, SPACE = 1, 32
UNKNOWN = "und"
CHUNK_CHARACTERS = 200_000  # scored at once; each takes a row of numbers
SHORT = 200  # characters; shorter texts vary more
TYPICAL = 0.995  # share of labelled texts that set the rejection limit
DEPENDENCE = 0.3  # neighbouring characters aren't independent evidence
_SYMBOLS = np.array([i if unicodedata.category(chr(i))[0] in "LM" else SPACE for i in range(65536)], np.uint64)
_SYMBOLS[BEGIN] = BEGIN


def character_grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every sequence of four symbols as one integer, and the number of the text it ends in."""
    lead = chr(BEGIN) * (ORDER - 1)
    joined = "".join(f"{lead}{t.replace(chr(BEGIN), ' ').lower()} " for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    symbols = _SYMBOLS[np.where(points < 65536, points, SPACE)]
    again = np.zeros(len(symbols), bool)
    again[1:] = (symbols[1:] == SPACE) & (symbols[:-1] <= SPACE)
    symbols = symbols[~again]
    text_no = np.cumsum(symbols == BEGIN) // (ORDER - 1) - 1
    grams = symbols[:1 - ORDER]
    for k in range(1, ORDER):
        grams = (grams << BITS) | symbols[k:len(symbols) - ORDER + 1 + k]
    ends = symbols[ORDER - 1:] != BEGIN
    return grams[ends], text_no[ORDER - 1:][ends]


def _at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted key in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """Sequences of one length: log probabilities by language, and those of leaving a context."""

    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_leave: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]
    unseen: np.ndarray
    limit: tuple[float, float] = (np.inf, 0.0)

    def log_probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """For each sequence and language, the log probability of its last symbol after the others."""
        if not order:
            return np.broadcast_to(self.unseen, (len(grams), len(self.languages)))
        level = self.levels[order - 1]
        at, known = _at(level.keys, grams)
        result = level.log_p[at]
        if not known.all():
            rest = grams[~known]
            lower = self.log_probability(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            context, seen = _at(level.contexts, rest >> BITS)
            result[~known] = lower + np.where(seen[:, None], level.log_leave[context], 0)
        return result

    def entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol for each text and language, and the number of symbols."""
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for low, high in chunks([len(t) for t in texts], CHUNK_CHARACTERS):
            grams, text_no = character_grams(texts[low:high])
            starts = np.flatnonzero(np.diff(text_no, prepend=-1))
            if len(starts):
                sums[low + text_no[starts]] = np.add.reduceat(self.log_probability(grams), starts, axis=0)
                sizes[low + text_no[starts]] = np.diff(np.append(starts, len(grams)))
        return -sums / np.maximum(sizes, 1)[:, None], sizes


def kneser_ney(grams: np.ndarray, counts: np.ndarray, languages: list[str]) -> LanguageModel:
    """Model from sorted four-symbol sequences and their counts, one column for each language."""
    tables = [(grams, counts.astype(float))]
    for order in range(ORDER - 1, 0, -1):  # a shorter sequence counts once for each symbol seen before it
        longer, seen = tables[0]
        keys, at = np.unique(longer & np.uint64((1 << 16 * order) - 1), return_inverse=True)
        before = np.zeros((len(keys), len(languages)))
        np.add.at(before, at, seen > 0)
        tables.insert(0, (keys, before))
    lower = np.full((1, len(languages)), 1 / (len(tables[0][0]) + 1))
    levels, unseen = [], None
    for order, (keys, seen) in enumerate(tables, 1):
        once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.75).clip(0.1, 0.95)
        contexts, starts = np.unique(keys >> BITS, return_index=True)
        sizes = np.diff(np.append(starts, len(keys)))
        total, kinds = np.add.reduceat(seen, starts), np.add.reduceat(seen > 0, starts, dtype=float)
        leave = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
        if order > 1:
            at, _ = _at(tables[order - 2][0], keys & np.uint64((1 << 16 * (order - 1)) - 1))
            lower = lower[at]
        else:
            unseen = np.log(leave[0] * lower[0])
        share = np.maximum(seen - discount, 0) / np.repeat(np.maximum(total, 1), sizes, axis=0)
        lower = share + np.repeat(leave, sizes, axis=0) * lower
        levels.append(Level(keys, np.log(lower).astype(np.float32), contexts, np.log(leave).astype(np.float32)))
    return LanguageModel(languages, levels, unseen)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        texts = np.array(batch["text"].to_pylist(), object)
        for lang in set(langs):
            own = list(texts[langs == lang])
            for low, high in chunks([len(t) for t in own]):
                grams, counts = np.unique(character_grams(own[low:high])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                                  pa.array(counts)], ["lang", "gram", "n"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 2000) -> LanguageModel:
    """Fit the models on a sample of about ``rows_per_language`` labelled texts for each language.

    A text's hash decides whether it is in the sample. A fifth of the sample
    isn't counted and sets the rejection limit. Rows without text or label
    are ignored. Without any labelled text the model knows no language: every
    text is then ``und`` with score 0, and none is rejected as unknown.
    """
    python_ready(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    share = {r["lang"]: rows_per_language / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], [], np.empty(0))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    limits = F.create_map(*(F.lit(x) for kv in share.items() for x in (kv[0], 1e6 * kv[1])))
    sample = stored(rows.withColumn("draw", draw).where(F.col("draw") < limits[F.col("lang")]), "language-sample")
    counted = sample.where("draw % 5 > 0")
    if counted.select("lang").distinct().count() < len(share):  # too few texts to set any aside
        counted = sample
    counts = (counted.mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    grams, at = np.unique(counts["gram"].to_numpy().view(np.uint64), return_inverse=True)
    table = np.zeros((len(grams), len(languages)))
    table[at, np.searchsorted(languages, counts["lang"].to_numpy().astype(str))] = counts["n"]
    model = kneser_ney(grams, table, languages)
    measured = (identify(sample.where("draw % 5 = 0"), model).where("size > 0").select("entropy", "size").toPandas())
    model.limit = _limit(measured["entropy"].to_numpy(), measured["size"].to_numpy())
    return model


def _limit(entropy: np.ndarray, size: np.ndarray) -> tuple[float, float]:
    """``level, width``: a text of n symbols is accepted up to ``level + width / sqrt(n)``.

    Both come from quantiles, so that a few wrongly labelled texts can't lift them.
    """
    if not len(entropy):
        return np.inf, 0.0
    level = 1.1 * np.quantile(entropy[size >= SHORT] if (size >= SHORT).any() else entropy, TYPICAL, method="lower")
    return float(level), float(max(5.0, 1.2 * np.quantile((entropy - level) * np.sqrt(size), TYPICAL, method="lower")))


def _predict(shared):
    def run(texts: pd.Series) -> pd.DataFrame:
        model: LanguageModel = shared.value
        entropies, sizes = model.entropies(texts.to_list())
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(best)), best]
        odds = np.exp(-(entropies - lowest[:, None]) * (sizes * DEPENDENCE)[:, None])
        level, width = model.limit
        return pd.DataFrame({"lang_pred": np.array(model.languages, object)[best], "score": 1 / odds.sum(axis=1),
                             "accepted": lowest <= level + width / np.sqrt(np.maximum(sizes, 1)),
                             "entropy": lowest, "size": sizes.astype(np.int64)})
    return run


def language(text: str, model: LanguageModel, like: DataFrame) -> Column:
    """Struct ``lang_pred, score, accepted, entropy, size`` for a text column of ``like``."""
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted"),
                        F.lit(0.0).alias("entropy"), F.lit(0).cast("long").alias("size"))
    python_ready(like.sparkSession)
    shared = like.sparkSession.sparkContext.broadcast(model)  # as large as the bounded sample makes it
    predict = F.pandas_udf(_predict(shared), "lang_pred string, score double, accepted boolean, entropy double, size long")
    return predict(F.coalesce(F.col(text), F.lit("")))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred, score, accepted, entropy, size`` in place of columns of those names.

    ``score`` is the probability of the predicted language among the known
    ones. A text that is null or has no letter is ``und``, with score 0, and
    isn't accepted.
    """
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("__found", language(text, model, docs)).withColumn("__letters", letters)
    return found.withColumns({
        "lang_pred": F.when(F.col("__letters"), F.col("__found.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(F.col("__letters"), F.col("__found.score")).otherwise(0.0),
        "accepted": F.col("__letters") & F.col("__found.accepted"),
        "entropy": F.col("__found.entropy"), "size": F.col("__found.size")}).drop("__found", "__letters")


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language the model knows, columns unchanged."""
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.where(letters & language(text, model, docs)["accepted"])
