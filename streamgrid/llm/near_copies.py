"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Every five-word shingle of a text sends out arrivals of a Poisson process
whose rate is the shingle's weight. Each arrival falls into one of a text's
registers, and a register keeps the shingle that came first; a shingle stops
as soon as its next arrival is later than every register's. The share of equal
registers of two texts estimates their probability Jaccard similarity.

Texts that agree in all registers of a band share a bucket. Each bucket's head,
the text that meets the most others in its buckets, is compared with the other
members by their shingle sets, and texts linked so far form one class. Where a
bucket still holds several classes, members of different classes are compared
too, unless the shingles that hardly any text has rule a link out. So any two
texts that share a bucket are in one class, or were compared, or can't be alike;
and a bucket of copies of one text costs one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgrid.llm.components import components
from streamgrid.llm.storage import python_ready, rows_named, stored
from streamgrid.llm.word_hashes import chunks, mix, shingles, word_hashes

BAND_ROWS = 5
HASH_BITS = 44  # of a shingle; the text's number within its chunk takes the other bits
ARRIVALS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(elements: np.ndarray, weights: np.ndarray, texts: np.ndarray, count: int, registers: int) -> np.ndarray:
    """For each of ``count`` texts, the element that came first in each register.

    ``elements`` are hashes, distinct within a text; ``texts`` gives the text of each.
    """
    times = np.full(count * registers, np.inf)
    names = np.zeros(count * registers, np.uint64)
    clock, step = np.zeros(len(elements)), 0
    while len(elements):
        block = int(np.clip(ARRIVALS // len(elements), 1, 64))
        draws = mix(elements[:, None] + np.arange(step + 1, step + block + 1, dtype=np.uint64) * _STEP)
        gaps = -np.log(((draws >> np.uint64(20)).astype(np.float64) + 0.5) * 2.0**-44)
        arrivals = clock[:, None] + np.cumsum(gaps, axis=1) / weights[:, None]
        place = texts[:, None] * registers + (((draws & np.uint64(0xFFFFF)) * np.uint64(registers)) >> np.uint64(20)).astype(np.int64)
        early = arrivals < times[place]
        at, when = place[early], arrivals[early]
        np.minimum.at(times, at, when)
        first = times[at] == when
        names[at[first]] = np.broadcast_to(elements[:, None], early.shape)[early][first]
        clock, step = arrivals[:, -1], step + block
        going = clock < times.reshape(count, registers).max(axis=1)[texts]
        elements, weights, texts, clock = elements[going], weights[going], texts[going], clock[going]
    return names.reshape(count, registers)


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = (np.concatenate(([0], ends)) * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _sign(length: int, bands: int):
    """``doc_id, row, print, tag, bands, shingles`` for each text; the last three are null for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for low, high in chunks([len(t) for t in texts]):
                count = high - low
                hashes, owner = shingles(*word_hashes(texts[low:high]), length)
                keys = np.sort((owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
                at = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
                times_seen = np.diff(np.append(at, len(keys)))
                keys = keys[at]
                owner = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
                elements = mix(keys & np.uint64(2**HASH_BITS - 1))
                names = signatures(elements, 1 + np.log(times_seen), owner, count, bands * BAND_ROWS)
                band_keys = np.zeros((count, bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for r in range(BAND_ROWS):
                    band_keys = mix(band_keys * _STEP + names[:, r::BAND_ROWS])
                ends = np.searchsorted(owner, np.arange(count), "right")
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x))) for x in (elements, mix(elements + _STEP))]
                starts = np.concatenate(([0], ends[:-1]))
                tags = np.stack([s[ends] - s[starts] for s in sums], axis=1)
                empty = pa.array(ends == starts)
                null = lambda column, e=empty: pa.compute.if_else(e, pa.scalar(None, column.type), column)
                yield pa.RecordBatch.from_arrays([
                    *(batch[c].slice(low, count) for c in ("doc_id", "row", "print")),
                    null(_binary(tags.ravel(), np.arange(1, count + 1) * 2)),
                    null(pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * bands),
                                                  pa.array(band_keys.ravel().view(np.int64)))),
                    null(_binary((keys >> np.uint64(HASH_BITS - 32)).astype(np.uint32), ends)),
                ], ["doc_id", "row", "print", "tag", "bands", "shingles"])
    return run


def _alike(similarity: float):
    """Keep the pairs whose shingle sets have at least this Jaccard similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["left"], batch["right"], strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b)]))
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each text."""
    for batch in batches:
        values = [np.frombuffer(x.as_buffer(), np.int32) for x in batch["shingles"]]
        tags = batch["tag"].take(pa.array(np.repeat(np.arange(len(values)), [len(v) for v in values])))
        yield pa.RecordBatch.from_arrays([tags, pa.array(np.concatenate(values))], ["tag", "shingle"])


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of texts whose shingle sets are similar enough."""
    texts = (pairs.distinct().join(sets.select(F.col("tag").alias("a"), F.col("shingles").alias("left")), "a")
             .join(sets.select(F.col("tag").alias("b"), F.col("shingles").alias("right")), "b"))
    return stored(texts.mapInArrow(_alike(similarity), "a binary, b binary"), "near-links")


def _pair(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _head_pairs(slots: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's head."""
    meets = slots.groupBy("tag").agg(F.sum("size").alias("meets"))
    heads = (slots.join(meets, "tag").groupBy("bucket").agg(F.max(F.struct("meets", "tag")).alias("head"))
             .select("bucket", F.col("head.tag").alias("head")))
    return slots.join(heads, "bucket").where("tag != head").select(*_pair("tag", "head"))


def _open_pairs(slots: DataFrame, sets: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Members of one bucket but different classes that may still be alike."""
    named = (slots.where("size > 2").join(labels.withColumnRenamed("node", "tag"), "tag", "left")
             .withColumn("label", F.coalesce("label", "tag")))
    mixed = named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    named = stored(named.join(mixed.select("bucket"), "bucket", "left_semi").select("bucket", "tag", "label"), "open-buckets")
    texts = sets.join(named.select("tag").distinct(), "tag", "left_semi")
    rare = stored(texts.mapInArrow(_spread, "tag binary, shingle int").groupBy("shingle")
                  .agg(F.count(F.lit(1)).alias("texts"), F.min("tag").alias("a"), F.max("tag").alias("b"))
                  .where("texts <= 2"), "rare-shingles")
    own = (rare.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("tag"))
           .groupBy("tag").agg(F.count(F.lit(1)).alias("own")))
    # Two texts that share such a shingle are compared; no others can have it in common.
    sharing = rare.where("texts = 2").select("a", "b").distinct()
    sizes = (texts.select("tag", (F.octet_length("shingles") / 4).alias("all")).join(own, "tag", "left")
             .select("tag", "all", (F.col("all") - F.coalesce("own", F.lit(0))).alias("common"))
             .where(F.col("common") >= similarity * F.col("all")))
    buckets = named.groupBy("tag").agg(F.collect_set("bucket").alias("buckets"))  # one for each band at most
    named = stored(named.join(sizes, "tag").join(buckets, "tag"), "open-texts")
    one, other = named.alias("one"), named.alias("other")
    common = F.least("one.common", "other.common")
    return one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.tag") < F.col("other.tag"))
                    & (F.col("one.label") != F.col("other.label"))
                    & (common >= similarity * (F.col("one.all") + F.col("other.all") - common))
                    # Of all the buckets that two texts share, one makes the pair.
                    & (F.col("one.bucket") == F.array_min(F.array_intersect("one.buckets", "other.buckets")))
                    ).select(*_pair("one.tag", "other.tag")).unionByName(sharing)


def _classes(signed: DataFrame, similarity: float) -> DataFrame:
    """``node, label`` of the texts (by tag) that are linked to a smaller one."""
    members = signed.where("tag IS NOT NULL").select(F.explode("bands").alias("bucket"), "tag").distinct()
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    slots = stored(members.join(sizes, "bucket"), "buckets")
    sets = stored(signed.join(slots.select("tag").distinct(), "tag", "left_semi")
                  .groupBy("tag").agg(F.first("shingles").alias("shingles")), "shingles")
    links = _linked(_head_pairs(slots), sets, similarity)
    more = _linked(_open_pairs(slots, sets, components(links), similarity), sets, similarity)
    return components(links.unionByName(more))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                length: int = 5, bands: int = 26) -> DataFrame:
    """One row per input row: ``doc_id, class_id, class_size, kept, print``.

    Texts whose sets of ``length``-word shingles have a Jaccard similarity of
    at least ``similarity`` are linked, and linked texts form a class, named
    after its smallest id; the row with that id stays. Words are what stands
    between ASCII white space; a text of fewer than ``length`` words is one
    shingle, and a null text or one without words is alone in its class. A
    null id sorts last, of repeated rows one stays, other columns are ignored,
    and an empty table gives an empty result. At a similarity of 0.8, 26 bands
    of five registers miss a link once in 30,000 times. ``print`` is
    ``xxhash64`` of the text.
    """
    python_ready(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       F.xxhash64(F.col(text)).alias("print"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = stored(rows.mapInArrow(_sign(length, bands), "doc_id long, row long, print long, tag binary, "
                                                          "bands array<long>, shingles binary"), "signatures")
    labels = _classes(signed, similarity)
    named = (signed.select("doc_id", "row", "print", "tag")
             .join(labels.withColumnRenamed("node", "tag"), "tag", "left")
             .withColumn("label", F.coalesce("label", "tag", F.encode(F.col("row").cast("string"), "utf-8"))))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    classes = named.groupBy("label").agg(first.alias("first"), F.count(F.lit(1)).alias("class_size"))
    return named.join(classes, "label").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "print")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of near copies, columns unchanged (see ``near_copies``)."""
    return rows_named(docs, near_copies(docs, doc_id, text, similarity).where("kept"), doc_id, text)
