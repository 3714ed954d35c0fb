"""Cases in which an operator once gave a wrong answer."""

import random

import pytest

from streamgrid.llm.benchmark_leaks import benchmark_leaks
from streamgrid.llm.licences import licence_notices, train
from streamgrid.llm.mixing import mix_sources
from streamgrid.llm.page_text import main_text

PROSE = "It is the text of the page and it is as long as the others are in this test."


@pytest.mark.parametrize("page,text", [
    (f"<div>{PROSE}</div><aside><article>Teaser</article></aside>", PROSE),
    (f"<nav><article>Teaser</article></nav><p>{PROSE}", PROSE),
    (f"<div class='sidebar'><article>Teaser</article></div><article>{PROSE}</article>", PROSE),
    (f"<html><head><title>T</title><p>{PROSE}", PROSE),
    (f"<button>Menu<p>{PROSE}</p>", PROSE),
    (f"<div><div><button>Menu</div><div>{PROSE}</div></div>", PROSE),
    (f"<div><noscript><div>a</div>b</noscript><div>{PROSE}</div></div>", PROSE),
    (f"<article><p class='advert'>Buy<p>{PROSE}</article>", PROSE),
    (f"<article><p class='advert'>Buy</p>{PROSE}</article>", PROSE),
])
def test_main_text_of_untidy_pages(page, text):
    assert main_text(page) == text


def test_a_source_of_weight_zero_takes_no_budget(spark):
    rows = [(i, "w " * 10, "ab"[i % 2], "xyz"[i % 3] if i % 2 else "x") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    mix = mix_sources(docs, ["domain", "source"], {"source": {"x": 1, "y": 1, "z": 0}}, total_tokens=3000, max_epochs=3)
    sums = {r["domain"]: r["sum(copies)"] for r in mix.groupBy("domain").sum("copies").collect()}
    # Domain b has 40 texts left, which give at most 120 copies; a takes the rest.
    assert sums == {"a": 180, "b": 120}


def test_short_items_and_all_their_edits_are_found(spark):
    words = "one two three four five six seven eight nine ten".split()
    changed = ["other" if i in (2, 6) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(["before", *changed, "after"])), (2, "red green blue"), (3, "red green")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "Green, blue"), (3, "..."), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1, 2), (2, 2, 0)}


def test_similar_licences_are_told_apart(spark):
    stated = {
        "lgpl": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "agpl": "This program is licensed under the GNU Affero General Public License, version 3.",
        "gpl": "This program is licensed under the GNU General Public License, version 3.",
        "cc-by-nd": "This book is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "cc-by-nc-nd": "Licensed under CC BY-NC-ND 4.0.",
        "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "cc-by": "Licensed under CC BY 4.0.",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "mit": "// SPDX-License-Identifier: MIT",
        "apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
    }
    denied = "This work is not licensed under the GNU General Public License, version 3."
    ordinary = [" ".join(random.Random(i).choices("kabar lofol mihut nujas pebar raden sogim".split(), k=20)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([*stated.values(), denied, *ordinary])), "doc_id long, text string")
    found = {r["doc_id"]: r["licence"] for r in licence_notices(docs, train(docs)).collect()}
    assert found == dict(enumerate(stated))
