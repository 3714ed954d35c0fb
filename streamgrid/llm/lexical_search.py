"""The best documents for many text queries, ranked by the rare terms they share.

Every task indexes its own documents: for each query term, a list of the
documents that hold it, those to which it adds most first. A query reads the
lists of its terms from the top down. Each document met is scored in full at
once by direct access, which also marks its places in the other lists as seen. No
unseen document can score more than the first unseen entries of all lists
together, so reading stops when that sum is strictly below the worst of the best
documents found. The best of every task are then ranked together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.llm.storage import python_ready, stored

# Runs of ASCII letters and digits and of all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Queries of one pass over the documents, and entries of one index in memory.
QUERIES_AT_ONCE = 2_000
INDEX_ENTRIES = 3_000_000
FIRST_DEPTH = 32


def _terms(text: bytes | None) -> Iterator[bytes]:
    """Terms in order; bytes are lower-cased from A to Z only."""
    return (match[0] for match in TERM.finditer((text or b"").lower()))


def _query_blocks(queries: DataFrame, query_id: str, text: str, size: int) -> Iterator[dict]:
    """Term sets by query id, ``size`` queries at a time."""
    block: dict = {}
    for row in queries.select(query_id, F.col(text).cast("binary")).orderBy(query_id).toLocalIterator():
        if row[0] not in block and len(block) >= size:
            yield block
            block = {}
        block.setdefault(row[0], set()).update(_terms(row[1]))
    if block:
        yield block


def _term_counts(docs: DataFrame, doc_id: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with terms: all its terms, and the query terms with their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch.column(1):
                found = Counter(_terms(value.as_py()))
                known = [(numbers[term], n) for term, n in found.items() if term in numbers]
                sizes.append(found.total())
                terms.append([number for number, _ in known])
                counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the ranges, one range after the other."""
    sizes = np.maximum(ends - starts, 0)
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class ImpactLists:
    """Documents of each term in order of what the term adds to their scores."""

    def __init__(self, doc_ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        """Entries ``bounds[i]`` to ``bounds[i + 1]`` of ``terms`` and ``impacts`` belong to ``doc_ids[i]``."""
        self.doc_ids, self.bounds, self.terms, self.impacts = doc_ids, bounds, terms, impacts
        order = np.lexsort((-impacts, terms))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.listed_doc = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))[order]
        self.listed_impact = impacts[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Marks of the query at hand: its terms, and the entries of their lists that were seen.
        self.wanted, self.seen = np.zeros(n_terms, bool), np.zeros(len(order), bool)

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best documents for a query, of equal ones those with the smallest ids.

        Documents that score less than ``floor`` may be missing.
        """
        starts, ends = self.lists[terms], self.lists[terms + 1]
        unseen = starts.copy()  # first entry of each list that was not seen yet
        met, marked = np.zeros(len(self.doc_ids), bool), []
        scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
        self.wanted[terms] = True
        read, depth, bound, worst = 0, FIRST_DEPTH, 1, 0
        while bound and bound >= worst:
            docs = self.listed_doc[_ranges(starts + read, np.minimum(starts + depth, ends))]
            docs = np.unique(docs[~met[docs]])
            met[docs] = True
            entries = _ranges(self.bounds[docs], self.bounds[docs + 1])
            owner = np.repeat(np.arange(len(docs)), self.bounds[docs + 1] - self.bounds[docs])
            hit = self.wanted[self.terms[entries]]
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, owner[hit], self.impacts[entries[hit]])
            scores, ids = top(np.concatenate((scores, total)), np.concatenate((ids, self.doc_ids[docs])), k)
            marked.append(self.place[entries[hit]])
            self.seen[marked[-1]] = True
            for i, end in enumerate(ends):
                rest = self.seen[unseen[i]:end]
                step = int(rest.argmin()) if len(rest) else 0
                unseen[i] = end if len(rest) and rest[step] else unseen[i] + step
            bound = int(self.listed_impact[unseen[unseen < ends]].sum())
            worst = max(floor, int(scores[-1]) if len(scores) == k else 0)
            read, depth = depth, 2 * depth
        self.wanted[terms] = False
        self.seen[np.concatenate(marked)] = False
        return scores, ids


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _search(counts: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query, doc_id, score``: the best ``k`` documents of every task for each query."""
    def lists(batches: list[pa.RecordBatch]) -> ImpactLists:
        columns = pa.Table.from_batches(batches).combine_chunks()
        doc_ids, sizes = (columns.column(c).to_numpy() for c in ("doc_id", "n"))
        terms = columns.column("terms").combine_chunks()
        tf = columns.column("counts").combine_chunks().flatten().to_numpy()
        bounds = np.concatenate(([0], np.cumsum(terms.value_lengths().to_numpy())))
        length = np.repeat(50 + 50 * sizes * n_docs // n_terms, np.diff(bounds))
        terms = terms.flatten().to_numpy()
        return ImpactLists(doc_ids, bounds, terms, weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length)), len(weights))

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[ImpactLists]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= INDEX_ENTRIES:
                yield lists(held)
                held, size = [], 0
        if held:
            yield lists(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for index in chunks(batches):
            for i, terms in enumerate(queries):
                scores, ids = found[i]
                more = index.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                found[i] = top(np.concatenate((scores, more[0])), np.concatenate((ids, more[1])), k)
        for i, (scores, ids) in enumerate(found):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), i, np.int32), "doc_id": ids, "score": scores})

    return counts.mapInArrow(search, "query int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best: ``<query_id>, rank, doc_id, score``.

    A term is a run of ASCII letters and digits or of characters beyond ASCII, A to Z
    lower-cased. A document scores for every different term of the query that it
    holds: more if few documents hold the term (inverse document frequency), more
    with every occurrence but ever less, and less the longer the document is.
    Equal scores rank by ascending id; documents that share no term aren't listed.

    Null texts have no terms. Rows of ``queries`` with one id, null included, are
    one query with the terms of all. Repeated documents rank one by one. Queries
    are handled in blocks of ``QUERIES_AT_ONCE``, each with a pass over the documents.
    """
    spark = docs.sparkSession
    python_ready(spark)
    id_type = queries.schema[query_id].dataType
    results = [spark.createDataFrame([], "id long, rank int, doc_id long, score long").withColumn("id", F.lit(None).cast(id_type))]
    for block in _query_blocks(queries, query_id, query_text, QUERIES_AT_ONCE):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        counts = stored(_term_counts(docs, doc_id, text, numbers), "term-counts")
        n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_docs or not numbers:
            continue
        holders = np.zeros(len(numbers), np.int64)  # documents with each term of the block
        for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
        terms = [np.array(sorted(numbers[term] for term in found), np.int64) for found in block.values()]
        ranks = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ids = spark.createDataFrame(list(enumerate(block)), f"query int, id {id_type.simpleString()}")
        results.append(stored(
            _search(counts, terms, weights, n_docs, n_terms, k).withColumn("rank", F.row_number().over(ranks))
            .where(F.col("rank") <= k).join(F.broadcast(ids), "query").select("id", "rank", "doc_id", "score"), "best-documents"))
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.unionByName(more)
    return ranked.withColumnRenamed("id", query_id)
