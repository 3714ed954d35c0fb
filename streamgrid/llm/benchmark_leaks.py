"""Documents that contain benchmark items, also with some words changed, left out or added.

An item with room for ``k`` edits is cut into ``k + 1`` pieces: wherever the
item occurs with no more edits than that, one piece is there unchanged. Exact
hits of pieces are found by hash in one pass over the texts, and the words
around each hit are compared with the whole item by Myers' bit-parallel
edit distance, with words as its symbols.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgrid.llm.storage import python_ready
from streamgrid.llm.word_hashes import chunks, inside, window_hashes, word_hashes

ITEMS_AT_ONCE = 20_000
# Every ASCII character but letters and digits stands between words.
BETWEEN_WORDS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def edit_distance_within(item: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some run of ``words``, and where that run ends."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less = every, 0  # rows whose value is one more, or one less, than the row above
    edits, best, end = len(item), len(item), 0
    for at, word in enumerate(words, 1):
        same = places.get(word, 0)
        level = (((same & more) + more) ^ more) | same
        up, down = less | (every & ~(level | more)), more & level
        edits += bool(up & last) - bool(down & last)
        if edits < best:
            best, end = edits, at
        up, down, same = up << 1 & every, down << 1 & every, same | less
        more, less = down | (every & ~(same | up)), up & same
    return best, end


@dataclass
class Search:
    """The pieces of a block of items, by length, with sorted hashes."""

    ids: list
    items: list[list[int]]
    edits: list[int]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list, texts: list[str], error_rate: float) -> Search:
        words, bounds = word_hashes([t.lower().encode() for t in texts], BETWEEN_WORDS)
        items, edits, names, found = [], [], [], {}
        for name, low, high in zip(ids, bounds[:-1], bounds[1:], strict=True):
            size = int(high - low)
            if not size:
                continue
            room = int(size * error_rate)
            cuts = np.linspace(0, size, room + 2).astype(int)
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                key = window_hashes(words[low + start:low + end], int(end - start))[0]
                found.setdefault(int(end - start), []).append((key, len(items), start))
            items.append(words[low:high].tolist())
            edits.append(room)
            names.append(name)
        pieces = {}
        for length, rows in found.items():
            keys = np.array([r[0] for r in rows], np.uint64)
            order = np.argsort(keys)
            pieces[length] = (keys[order], *(np.array([r[c] for r in rows])[order] for c in (1, 2)))
        return cls(names, items, edits, pieces)

    def hits(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """``text number, item number, edits, first word after the match`` for every item in every text."""
        data = [t.lower().encode() for t in texts]
        for low, high in chunks([len(t) for t in data]):
            words, bounds = word_hashes(data[low:high], BETWEEN_WORDS)
            near: set[tuple[int, int, int]] = set()
            for length, (keys, items, offsets) in self.pieces.items():
                windows = window_hashes(words, length)
                if not len(windows):
                    continue
                first = np.searchsorted(keys, windows)
                at = np.flatnonzero((keys[np.minimum(first, len(keys) - 1)] == windows) & inside(bounds, length, len(windows)))
                last = np.searchsorted(keys, windows[at], "right")
                for place, a, b in zip(at.tolist(), first[at].tolist(), last.tolist(), strict=True):
                    text = int(np.searchsorted(bounds, place, "right")) - 1
                    near.update((text, int(items[i]), place - int(offsets[i])) for i in range(a, b))
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for text, item, start in sorted(near):
                room, found = self.edits[item], best.get((text, item))
                if found and found[0] == 0:
                    continue
                begin = max(int(bounds[text]), start - room)
                end = min(int(bounds[text + 1]), start + len(self.items[item]) + room)
                edits, stop = edit_distance_within(self.items[item], words[begin:end].tolist())
                if edits <= room and (not found or edits < found[0]):
                    best[text, item] = edits, begin + stop - int(bounds[text])
            for (text, item), (edits, stop) in best.items():
                yield low + text, item, edits, stop


def _searches(benchmark: DataFrame, item_id: str, text: str, error_rate: float) -> list[Search]:
    """The items in blocks of bounded size."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, blocks)))
    return [Search.of(*map(list, zip(*rows, strict=True)), error_rate)
            for b in range(blocks) if (rows := items.where(block == b).collect())]


def _leaks(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search: Search = shared.value
        for batch in batches:
            rows = list(search.hits(batch["text"].to_pylist()))
            text, item, edits, end = (np.array(x, np.int64) for x in (zip(*rows, strict=True) if rows else ([],) * 4))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), pa.array([search.ids[i] for i in item], pa.int64()),
                 pa.array(edits), pa.array(end)], ["doc_id", "item_id", "edits", "end_word"])
    return run


def _contains(shared):
    def run(texts: pd.Series) -> pd.Series:
        found = np.zeros(len(texts), bool)
        found[[hit[0] for hit in shared.value.hits(texts.to_list())]] = True
        return pd.Series(found)
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", error_rate: float = 0.2) -> DataFrame:
    """``doc_id, item_id, edits, end_word``: one row for each row of ``docs`` and item that it contains.

    Words are runs of letters and digits without regard to case. Up to
    ``error_rate`` of an item's words may differ; short items, down to a single
    word, are looked for like all others, and one without words is nowhere.
    ``edits`` is the number of words that differ, ``end_word`` the position after
    the match. Null texts contain nothing; a null id stays null; other columns are
    ignored. The benchmark is searched for in blocks of bounded size.
    """
    spark = docs.sparkSession
    python_ready(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    schema = "doc_id long, item_id long, edits long, end_word long"
    found = spark.createDataFrame([], schema)
    for search in _searches(benchmark, item_id, item_text, error_rate):
        found = found.unionByName(rows.mapInArrow(_leaks(spark.sparkContext.broadcast(search)), schema))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                item_text: str = "text", error_rate: float = 0.2) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, columns unchanged (see ``benchmark_leaks``)."""
    python_ready(docs.sparkSession)
    for search in _searches(benchmark, item_id, item_text, error_rate):
        contains = F.pandas_udf(_contains(docs.sparkSession.sparkContext.broadcast(search)), "boolean")
        docs = docs.where(~contains(F.coalesce(F.col(text), F.lit(""))))
    return docs
