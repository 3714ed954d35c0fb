"""Removal of word passages that already occurred earlier in the corpus.

Every suffix of the corpus that matters is a leaf of a suffix tree, and two
leaves that meet at a node of depth ``length`` or more are a repeat. The tree
is never built whole. Suffixes are cut at ``length`` words and dealt into
subtrees by a phrase that their first ``length`` words contain: the
``anchor`` consecutive words with the smallest hash. Equal suffixes choose the
same phrase, and neighbouring suffixes mostly share it, so that a run of them
travels as one row. Each subtree keeps its leaves sorted; equal neighbours are
its deep internal nodes, and all their leaves but the earliest are repeats.

A phrase that very many texts contain would make a subtree too large for one
task. Such phrases are found in a sample, and their suffixes are dealt by all
their ``length`` words instead: equal ones still meet.

The rows of a task are read in phrase order and handled a few at a time, so
memory doesn't grow with a partition. Repeats within the texts that one task
reads together are settled before the shuffle: a passage shared by a third of
all documents then costs one row per chunk of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgrid.llm.storage import python_ready
from streamgrid.llm.word_hashes import chunks, inside, mix, window_hashes, word_hashes

PRINT_BYTES = 5  # of a window's hash; with the 64-bit hash of its phrase, 104 bits tell windows apart
SUBTREE_ROWS = 100_000
SAMPLED = 16  # one text in so many is searched for frequent phrases
RUNS = "phrase long, doc_id long, tag long, start int, size int, prints binary"


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run; ``breaks`` marks the first element of every run."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(np.append(starts, len(breaks)))


def _first_of_equals(keys: np.ndarray) -> np.ndarray:
    """For each element, whether it is the first with its key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.empty(len(keys), bool)
    first[order] = np.concatenate((np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1]))
    return first


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` consecutive values at each position."""
    done = 1
    while done < width:
        step = min(done, width - done)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        done += step
    return hashes


def _rows(phrase, doc, tag, start, size, prints) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(phrase.view(np.int64)), pa.array(doc), pa.array(tag), pa.array(start.astype(np.int32)),
         pa.array(size.astype(np.int32)), prints], ["phrase", "doc_id", "tag", "start", "size", "prints"])


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive slices of fixed-width rows of bytes, as one binary value each."""
    offsets = np.concatenate(([0], np.cumsum(sizes))) * values.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                           pa.py_buffer(np.ascontiguousarray(values))])


def _suffixes(length: int, anchor: int, frequent: np.ndarray):
    """Rows of ``RUNS`` for each text: suffixes to compare (with prints), and known repeats (prints null).

    Suffixes with one of the ``frequent`` phrases (sorted) are dealt by their whole window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["doc_id"].to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            texts = batch["text"].cast(pa.binary()).to_pylist()
            docs, tags = batch["doc_id"].to_numpy(), batch["tag"].to_numpy()
            for low, high in chunks([len(t) for t in texts]):
                words, bounds = word_hashes(texts[low:high])
                if len(words) < length:
                    continue
                windows = window_hashes(words, length)
                phrases = _smallest(window_hashes(words, anchor), length - anchor + 1)
                valid = np.flatnonzero(inside(bounds, length, len(windows)))
                if not len(valid):
                    continue
                windows, phrases = windows[valid], phrases[valid]
                if len(frequent):
                    large = frequent[np.minimum(np.searchsorted(frequent, phrases), len(frequent) - 1)] == phrases
                    phrases = np.where(large, mix(phrases + windows), phrases)
                text_no = np.searchsorted(bounds, valid, "right") - 1
                begin = valid - bounds[text_no]
                # Rows with one id and one start are copies of a row, not earlier text.
                twins = np.concatenate(([False], (docs[low + 1:high] == docs[low:high - 1])))[text_no]
                first = _first_of_equals(windows) | twins
                broken = np.ones(len(valid), bool)
                broken[1:] = ((phrases[1:] != phrases[:-1]) | (valid[1:] != valid[:-1] + 1)
                              | (text_no[1:] != text_no[:-1]) | (first[1:] != first[:-1]))
                at, size = _runs(broken)
                owner = low + text_no[at]
                fresh = first[at]
                prints = windows[first].view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
                yield _rows(phrases[at][fresh], docs[owner][fresh], tags[owner][fresh], begin[at][fresh], size[fresh],
                            _binary(prints, size[fresh]))
                known = ~fresh
                if known.any():  # spread evenly: these rows only pass through the shuffle
                    yield _rows(mix(begin[at][known].astype(np.uint64) + docs[owner][known].view(np.uint64)),
                                docs[owner][known], tags[owner][known], begin[at][known], size[known],
                                pa.nulls(int(known.sum()), pa.binary()))
    return run


def _repeats_of(rows: pa.Table) -> pa.RecordBatch | None:
    """Ranges of window starts in ``rows`` (whole subtrees) that also start earlier."""
    doc, tag = rows["doc_id"].to_numpy(), rows["tag"].to_numpy()
    start, size = rows["start"].to_numpy(), rows["size"].to_numpy()
    known = rows["prints"].is_null().to_numpy()
    parts = [(doc[known], tag[known], start[known], size[known])]
    if not known.all():
        phrase = rows["phrase"].to_numpy().view(np.uint64)[~known]
        doc, tag, start, size = doc[~known], tag[~known], start[~known], size[~known]
        raw = np.frombuffer(b"".join(rows["prints"].drop_null().to_pylist()), np.uint8).reshape(-1, PRINT_BYTES)
        prints = np.zeros((len(raw), 8), np.uint8)
        prints[:, :PRINT_BYTES] = raw
        owner = np.repeat(np.arange(len(size)), size)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        keys = mix(mix(prints.view(np.uint64)[:, 0]) + phrase[owner])
        at = start[owner] + offset
        order = np.lexsort((at, doc[owner], keys))
        k, d, s = keys[order], doc[owner][order], at[order]
        lead = np.concatenate(([True], k[1:] != k[:-1]))
        head = np.maximum.accumulate(np.where(lead, np.arange(len(k)), 0))
        again = np.zeros(len(k), bool)
        again[order] = (d != d[head]) | (s != s[head])
        broken = np.ones(len(k), bool)
        broken[1:] = (owner[1:] != owner[:-1]) | (again[1:] != again[:-1])
        first, many = _runs(broken)
        keep = again[first]
        first, many = first[keep], many[keep]
        parts.append((doc[owner[first]], tag[owner[first]], at[first], many))
    doc, tag, start, size = (np.concatenate(x) for x in zip(*parts, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(tag), pa.array(start.astype(np.int32)),
                                       pa.array(size.astype(np.int32))], ["doc_id", "tag", "start", "size"])


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read suffixes in phrase order; compare those of whole phrases, about ``SUBTREE_ROWS`` rows at a time."""
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows < SUBTREE_ROWS:
            continue
        held = pa.Table.from_batches(waiting)
        phrases = held["phrase"].to_numpy()
        cut = int(np.searchsorted(phrases, phrases[-1]))
        if cut:
            yield _repeats_of(held.slice(0, cut))
        waiting, rows = held.slice(cut).to_batches(), held.num_rows - cut
    if rows:
        yield _repeats_of(pa.Table.from_batches(waiting))


def _frequent_phrases(texts: DataFrame, length: int, anchor: int, most_rows: int) -> np.ndarray:
    """Phrases that would have more than about ``most_rows`` rows, sorted."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "tag"), F.lit(SAMPLED)) == 0)
    rows = sample.mapInArrow(_suffixes(length, anchor, np.empty(0, np.uint64)), RUNS).where("prints IS NOT NULL")
    counts = rows.groupBy("phrase").count().where(F.col("count") * SAMPLED > most_rows)
    return np.sort(np.array([r["phrase"] for r in counts.collect()], np.int64).view(np.uint64))


def _kept_words(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, ranges in zip(frame["text"], frame["ranges"], strict=True):
                words = text.encode().split()  # of bytes: exactly the ASCII white space
                total = len(words)
                if ranges is not None and len(ranges):
                    drop = np.zeros(total + 1, np.int64)
                    for r in ranges:
                        drop[r["start"]] += 1
                        drop[min(total, r["start"] + r["size"] - 1 + length)] -= 1
                    words = [w for w, d in zip(words, np.cumsum(drop[:-1]), strict=True) if not d]
                kept = b" ".join(words)
                out.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
            done = pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256", "kept_text"])
            done.insert(0, "doc_id", frame["doc_id"].where(~frame["no_id"], None).astype("Int64").to_numpy())
            yield done
    return run


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           length: int = 20, anchor: int = 5, most_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Remove each word covered by a ``length``-word window that also starts earlier in the corpus.

    Earlier means a smaller id, or the same document and a smaller start;
    windows are judged on the input. Returns ``doc_id, n_words, n_removed,
    kept_sha256, kept_text``, one row per input row; kept words are joined by
    one space. Phrases with more than ``most_rows`` rows are spread over tasks,
    which doesn't change the result. A null text has no words, a null id sorts first, and repeated
    rows (one id, one text) don't count as earlier than each other. Other
    columns are ignored; an empty table gives an empty result.
    """
    python_ready(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("doc_id"),
                       F.col(doc_id).isNull().alias("no_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tagged = rows.withColumn("tag", F.xxhash64("text"))
    texts = tagged.select("doc_id", "tag", "text")
    suffixes = texts.mapInArrow(_suffixes(length, anchor, _frequent_phrases(texts, length, anchor, most_rows)), RUNS)
    repeats = (suffixes.repartition("phrase").sortWithinPartitions("phrase")
               .mapInArrow(_subtrees, "doc_id long, tag long, start int, size int"))
    ranges = repeats.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    return (tagged.join(ranges, ["doc_id", "tag"], "left").select("doc_id", "no_id", "text", "ranges")
            .mapInPandas(_kept_words(length), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"))
