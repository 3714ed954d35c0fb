"""Spelling variants, ranked search and personal data against plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamgrid.llm import lexical_search
from streamgrid.llm.language import identify, keep_known_languages, train
from streamgrid.llm.lexical_search import best_documents
from streamgrid.llm.personal_data import FEATURES, KINDS, personal_data
from streamgrid.llm.personal_data import train as train_spans
from streamgrid.llm.repeated_lines import drop_repeated_lines
from streamgrid.llm.spelling import corpus_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, score int, spans string"


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 1, None, "y") for i, text in texts], SCHEMA)


def edited(rnd, word):
    i = rnd.randrange(len(word))
    return rnd.choice([word[:i] + word[i + 1:], word[:i] + rnd.choice("aeé") + word[i:], word[:i] + "o" + word[i + 1:]])


def test_spelling_variants(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("aabcdeéñ", k=rnd.randint(4, 9))) for _ in range(150)]
    words += [edited(rnd, w) for w in words for _ in range(3)] + ["aaaaa", "aaaaaa", "ababab", "bababa"]
    texts = [(i, " ".join(rnd.choices(words, weights=[1 / (k % 40 + 1) for k in range(len(words))], k=400))) for i in range(12)]
    texts += [(20, None), (21, ""), (None, "AAAAA aaaaa1AaAaA"), (3, texts[3][1])]
    counts = Counter(w for _, t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", (t or "").replace("A", "a")))
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, others = {}, {}
    for word in known:
        others[word] = [w for w in known if near(word, w)]
        best = min(others[word], key=lambda w: (-known[w], w), default=None)
        forms[word] = best if best and known[best] >= 2 * known[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    expected = {w: (forms[w], root(w), known[w], len(others[w]), known.get(forms[w])) for w in known}
    found = spelling_variants(corpus_words(table(spark, texts))).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
    assert any(forms[f] for f in forms.values() if f)  # some forms have forms
    assert spelling_variants(corpus_words(table(spark, []))).isEmpty()


@pytest.mark.parametrize("at_once", [2_000, 3])
def test_ranked_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 2)
    rnd = random.Random(8)
    words = [f"w{i}é" if i % 3 else f"W{i}" for i in range(60)]
    texts = [(i, "-".join(rnd.choices(words, weights=[1 / (k + 1) for k in range(60)], k=rnd.randint(1, 60)))) for i in range(300)]
    texts += [(400, None), (401, "..."), (402, texts[5][1]), (403, texts[5][1])]
    queries = [(i, " ".join(rnd.choices(words, k=6))) for i in range(7)] + [(7, None), (8, "nowhere"), (None, "w1é"), (1, "w2é")]
    terms = {i: Counter(re.findall(r"\w+", (t or "").lower())) for i, t in texts}
    terms = {i: c for i, c in terms.items() if c}
    n, total = len(terms), sum(c.total() for c in terms.values())
    df = Counter(w for c in terms.values() for w in c)
    expected = set()
    for query in {q for q, _ in queries}:
        wanted = {w for q, t in queries if q == query for w in re.findall(r"\w+", (t or "").lower())}
        scores = {i: sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                         * (10**9 * c[w] // (1000 * c[w] + 20 * (50 + 50 * c.total() * n // total))) for w in wanted & c.keys())
                  for i, c in terms.items()}
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = best_documents(table(spark, texts), items, k=10).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert best_documents(table(spark, []), items).isEmpty()
    assert best_documents(table(spark, texts), items.limit(0)).isEmpty()


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in re.sub("[^0-9]", "", value)]
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
            "card": 14 <= len(digits) <= 19 and total % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def test_personal_data(spark):
    """Addresses and numbers are made up for the test, many of them broken on purpose."""
    rnd = random.Random(6)
    pieces = ["a@b.cc", "x.y@mail-1.example.com", "@", "é@b.c", "a@b", ".", "..", "-", " ", "  ", "+", "(", ") ", "_", "%x", "\n", "😀", "word ",
              "1.2.3.4", "300.1.1.1", "001.02.3.4.5", "4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1112", "7", "12",
              "+1 (523) 555-1055", "+49 30 1234567", "+1", "555", "a@b.c@d.e"]
    texts = [(i, "".join(rnd.choices(pieces, k=rnd.randint(1, 30)))) for i in range(400)]
    texts += [(500, None), (501, ""), (502, "1" * 50_000), (503, "a." * 30_000 + "@" + "b." * 30_000), (504, "1.1.1.1 " * 3000),
              (505, "x" * 50_000 + "@"), (7, texts[7][1]), (None, "a@b.cc")]
    expected = Counter()
    for doc_id, text in texts:
        spans = sorted((m.start(), place, kind, m.end()) for place, kind in enumerate(KINDS, 1)
                       for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0]))
        expected[doc_id, tuple(spans)] += 1
    found = personal_data(table(spark, texts)).collect()
    strict = Counter((r["doc_id"], tuple((s["start"], s["place"], s["kind"], s["end"]) for s in r["spans"] if s["strict"])) for r in found)
    assert strict == expected
    assert personal_data(table(spark, [])).isEmpty()


def test_trees_add_what_strict_patterns_miss(spark):
    """Made-up cards: a card number beside other digits is part of a match that fails, and the trees find it."""
    def card(i):
        digits = f"4{i:014d}"
        last = next(d for d in range(10) if valid("card", f"{digits}{d}"))
        return f"{digits}{last}", f"{digits}{(last + 5) % 10}"
    texts = [(i, f"number {card(i * 7919)[i % 2]} end") for i in range(400)] + [(900, f"both 8382889437 {card(5)[0]} end"),
                                                                               (901, f"both 8382889437 {card(5)[1]} end")]
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["strict"]) for s in r["spans"]] for r in personal_data(table(spark, texts)).collect()}
    assert spans[900] == [("card", 16, False)] and spans[901] == []
    assert spans[0] == [("card", 7, True)] and spans[1] == []


def test_trees_and_limits_come_from_all_proposals(spark):
    """The made-up addresses come last in the order in which proposals are drawn, behind 21,000 cards."""
    features = [F.lit(1.0).alias(name) for name in FEATURES if name != "digits"]
    rows = spark.range(100_000).select(F.col("id").alias("row"), F.lit(0).alias("start"), (F.col("id") % 2 == 0).alias("confirmed"),
                                       (F.col("id") % 2).cast("double").alias("digits"), *features)
    draw = F.xxhash64("row", "kind", "start")
    cards = rows.where("row < 42000").withColumn("kind", F.lit("card")).where(draw < 0)
    addresses = rows.withColumn("kind", F.lit("ip")).where(draw > 2**63 - 2**58)
    assert cards.count() > 20_000
    assert set(train_spans(cards.union(addresses), trees=1).limits) == {"card", "ip"}


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "", None), (3, None, None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        model = train(rows)
        assert {(r["lang_pred"], r["score"]) for r in identify(rows, model).collect()} <= {("und", 0.0)}
        assert keep_known_languages(rows, model).columns == rows.columns
    assert [r["doc_id"] for r in keep_known_languages(docs, train(docs)).collect()] == [1]


def test_repeated_lines_compare_every_pair(spark):
    """Removed are exactly the lines that plain Python finds within one edit for ten words of an earlier line."""
    rnd = random.Random(2)
    base = [[f"w{rnd.randint(0, 30)}" for _ in range(rnd.choice([3, 10, 12, 21]))] for _ in range(25)]
    lines = []
    for _ in range(150):
        words = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = f"w{rnd.randint(0, 30)}"
        lines.append(words)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    removed = [any(distance(b, a) <= min(len(a), len(b)) // 10 for b in lines[:i]) for i, a in enumerate(lines)]
    docs = table(spark, [(i // 5, "\n".join(" ".join(w) for w in lines[i:i + 5])) for i in range(0, 150, 5)])
    found = {r["doc_id"]: r["n_removed"] for r in drop_repeated_lines(docs).collect()}
    assert found == {i // 5: sum(removed[i:i + 5]) for i in range(0, 150, 5)}
