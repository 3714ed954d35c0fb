"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over words and word pairs tells the licence families
apart and has one more class for ordinary text. It learns from known notices
and from a bounded sample of the corpus's own paragraphs. How sure it must be
is set on paragraphs it hasn't seen, and a prediction only counts if the
paragraph also holds most of one of the family's notices. A notice may stand on
one line or be wrapped over several.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgrid.llm.storage import stored

# Wordings of the notices by which documents name their licence.
NOTICES: dict[str, list[str]] = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL, version 2 or later.",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Released under the LGPL, version 2.1 or later.",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Released under the AGPL, version 3 or later.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "public-domain": ["This work has been released into the public domain.", "Dedicated to the public domain under CC0 1.0."],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
}
# Identifiers by which source files name their licence in one line.
SPDX = {
    "apache-2.0": ["Apache-2.0"], "mit": ["MIT"], "isc": ["ISC"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "mpl-2.0": ["MPL-2.0"],
    "gpl": ["GPL-2.0", "GPL-3.0"], "lgpl": ["LGPL-2.1", "LGPL-3.0"], "agpl": ["AGPL-3.0"],
}
for _family, _identifiers in SPDX.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {identifier}" for identifier in _identifiers]
# Word pairs that deny a licence.
DENIALS = [f"{no} {verb}" for no in ("not", "never") for verb in ("licensed", "released", "dedicated", "subject", "under", "in")]
ORDINARY = "none"


def _terms(text: str) -> Column:
    """Words and pairs of neighbouring words, in lower case."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


@dataclass
class LicenceModel:
    """A fitted classifier with the certainty it needs and the notices that confirm it."""

    features: CountVectorizerModel
    classifier: LogisticRegressionModel
    families: list[str]
    certainty: float
    notices: DataFrame

    def scored(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` (with ``terms``) with ``licence`` and ``certainty`` of the likeliest family."""
        known = self.classifier.transform(self.features.transform(paragraphs))
        chances = vector_to_array("probability")
        names = F.array(*map(F.lit, self.families))
        best = F.array_max(F.slice(chances, 2, len(self.families)))
        return (known.withColumn("certainty", best)
                .withColumn("licence", F.element_at(names, F.array_position(F.slice(chances, 2, len(self.families)), best).cast("int")))
                .drop("features", "rawPrediction", "probability", "prediction"))


def _paragraphs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "line"))
    return rows.where(F.col("line").rlike(r"\p{L}"))


def train(docs: DataFrame, text: str = "text", notices: Mapping[str, Sequence[str]] = NOTICES,
          ordinary_rows: int = 4000, false_share: float = 0.001) -> LicenceModel:
    """Fit the classifier on ``notices`` and about ``ordinary_rows`` documents of ordinary text.

    Paragraphs that hold most of a notice aren't ordinary. Half of the sample
    sets the certainty above which at most ``false_share`` of ordinary
    paragraphs are taken for a notice.
    """
    spark = docs.sparkSession
    families = sorted(notices)
    rows = [(float(i), family, notice) for i, family in enumerate(families, 1) for notice in notices[family]]
    known = stored(spark.createDataFrame(rows, "label double, licence string, line string")
                   .select("label", "licence", _terms("line").alias("terms")), "notices")
    count = max(1, docs.count())
    draw = F.pmod(F.xxhash64(F.col(text)), F.lit(1_000_000))
    sample = docs.select(F.col(text).alias("text")).where(draw < F.lit(1e6 * ordinary_rows / count))
    sample = _paragraphs(sample.withColumn("id", F.lit(0)), "id", "text").select(_terms("line").alias("terms"))
    notice_like = known.select(F.col("terms").alias("notice")).agg(F.collect_list("notice").alias("notices"))
    sample = stored(sample.join(F.broadcast(notice_like)).where(
        ~F.exists("notices", lambda n: _held(n, F.col("terms")) >= 0.5)).select("terms", F.rand(1).alias("draw")), "ordinary-text")
    features = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=1.0).fit(known)
    ordinary = sample.where("draw < 0.5").select(F.lit(0.0).alias("label"), F.lit(ORDINARY).alias("licence"), "terms")
    # A text without any known term is ordinary too; it also keeps the class when the sample is empty.
    nothing = spark.createDataFrame([(0.0, ORDINARY, [""])], "label double, licence string, terms array<string>")
    weight = F.when(F.col("label") > 0, 20.0).otherwise(1.0)
    learnt = features.transform(known.unionByName(ordinary).unionByName(nothing)).withColumn("weight", weight)
    classifier = LogisticRegression(family="multinomial", regParam=0.001, maxIter=40, weightCol="weight").fit(learnt)
    model = LicenceModel(features, classifier, families, 0.5, known.select("licence", F.col("terms").alias("notice")))
    seen = model.scored(sample.where("draw >= 0.5")).approxQuantile("certainty", [1 - false_share], 0.0001)
    model.certainty = min(0.9, max(0.5, *seen)) if seen else 0.5
    return model


def _held(notice: Column, terms: Column) -> Column:
    """Share of a notice's terms that a paragraph has."""
    return F.size(F.array_intersect(notice, terms)) / F.size(F.array_distinct(notice))


def _may_state(text: str, notices: Sequence[Sequence[str]], similarity: float) -> Column:
    """Whether a whole text holds enough of any notice; if not, none of its paragraphs does."""
    seen = F.array_intersect(_terms(text), F.array(*map(F.lit, sorted({t for n in notices for t in n}))))
    return F.exists(F.array(seen), lambda s: reduce(or_, (_held(F.array(*map(F.lit, n)), s) >= similarity for n in notices)))


def _stated(paragraphs: DataFrame, model: LicenceModel, similarity: float) -> DataFrame:
    """The ``paragraphs`` (with ``terms``) that state a licence."""
    likely = model.scored(paragraphs).where(F.col("certainty") >= model.certainty)
    notices = model.notices.groupBy("licence").agg(F.collect_list("notice").alias("notices"))
    every = model.notices.agg(F.collect_list("notice").alias("every"))

    def closest(among: str) -> Column:
        return F.array_max(F.transform(among, lambda n: _held(n, F.col("terms"))))

    # Another family's notice that fits better has the words that tell the two apart.
    return (likely.where(~F.arrays_overlap("terms", F.array(*map(F.lit, DENIALS))))
            .join(F.broadcast(notices), "licence").withColumn("similarity", closest("notices")).where(F.col("similarity") >= similarity)
            .join(F.broadcast(every)).where(F.col("similarity") >= closest("every")).drop("notices", "every", "terms"))


def _wrapped(texts: DataFrame, longest: int) -> DataFrame:
    """``row, doc_id, paragraph, terms``: each line with the next ``longest`` words before a blank line."""
    lines = texts.select("row", "doc_id", "lines", F.posexplode("lines").alias("paragraph", "line")).where(F.col("line").rlike(r"\p{L}"))
    after = F.slice("lines", F.col("paragraph") + 2, F.lit(longest))
    blank = F.array_position(F.transform(after, lambda x: F.trim(x) == ""), True)
    after = F.when(blank > 0, F.slice(after, F.lit(1), (blank - 1).cast("int"))).otherwise(after)
    words = F.split(F.trim(F.regexp_replace(F.array_join(after, " "), r"[^\p{L}\p{N}]+", " ")), " ")
    following = F.array_join(F.slice(words, 1, longest), " ")
    return (lines.withColumn("following", following).where("following != ''")
            .withColumn("joined", F.concat_ws(" ", "line", "following"))
            .select("row", "doc_id", "paragraph", _terms("joined").alias("terms")))


def licence_notices(docs: DataFrame, model: LicenceModel, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = 0.8) -> DataFrame:
    """``doc_id, paragraph, licence, certainty, similarity``: every paragraph that states a licence.

    Paragraphs are lines, counted from 0; a notice wrapped over neighbouring
    lines is reported at its first. ``similarity`` is the share of the closest
    notice's words and word pairs that the paragraph must hold. Null
    texts have no paragraphs, repeated rows give repeated results, a null id
    stays null, and other columns are ignored.
    """
    notices = [r["notice"] for r in model.notices.select("notice").collect()]
    texts = stored(docs.where(_may_state(text, notices, similarity)).select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
        F.split(F.col(text), "\n").alias("lines")), "licence-texts")
    lines = texts.select("row", "doc_id", F.posexplode("lines").alias("paragraph", "line")).where(F.col("line").rlike(r"\p{L}"))
    single = stored(_stated(lines.select("row", "doc_id", "paragraph", _terms("line").alias("terms")), model, similarity), "licence-lines")
    # A line that is a notice by itself ends the paragraph before it.
    found = single.groupBy("row").agg(F.collect_set("paragraph").alias("found"))
    rest = texts.join(found, "row", "left").withColumn("lines", F.when(F.col("found").isNull(), F.col("lines")).otherwise(
        F.transform("lines", lambda line, i: F.when(F.array_contains("found", i), "").otherwise(line))))
    several = _stated(_wrapped(rest, max(len(n) for n in notices) // 2 + 1), model, similarity)
    # Neighbouring starts see the same notice; the closest one, and of equals the last, is its first line.
    order = Window.partitionBy("row", "licence").orderBy("paragraph")
    several = several.withColumn("run", F.col("paragraph") - F.row_number().over(order))
    best = F.max_by(F.struct("paragraph", "certainty", "similarity"), F.struct("similarity", "paragraph")).alias("best")
    several = several.groupBy("row", "doc_id", "licence", "run").agg(best).select("doc_id", "licence", "best.*")
    columns = ["doc_id", "paragraph", "licence", "certainty", "similarity"]
    return single.select(columns).unionByName(several.select(columns))
