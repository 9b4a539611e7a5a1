"""Licence notices in documents, by a trained paragraph classifier and comparison with templates.

A sparse logistic regression over words and word pairs names the licence
family of a paragraph. It learns from the templates below with words left
out, against fragments of them and all ordinary paragraphs of the documents as
the unknown class. Paragraphs are alike if they hold the same of the templates'
grams, and are learned from once with their number.
A finding is confirmed if the paragraph holds most words of a template of its
family, and fits no other family's templates as well.
All of it is DataFrame operations and Spark's own ML, with no Python on the
executors.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.rows import saved

#: Common notices by licence family.
TEMPLATES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "Licensed under the GNU AGPL, version 3 or later."],
    "apache": ["Licensed under the Apache License, Version 2.0."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.", "Released under the BSD License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "epl": ["Licensed under the Eclipse Public License, Version 2.0.", "This program is made available under the terms of the Eclipse Public License 2.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL, version 2 or later."],
    "isc": ["Released under the ISC License.", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.", "Licensed under the GNU LGPL, version 2.1 or later."],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["Licensed under the Mozilla Public License, Version 2.0.", "This source code is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This work is dedicated to the public domain.", "Released under CC0 1.0 Universal."],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
}
UNKNOWN = "unknown"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Paragraphs with one of these are listed even if no family is probable enough.
TERMS = "licen[cs]e|rights reserved|public domain|permission|cc0|redistribution"
#: Documents with one of these may hold a notice, so the unknown class isn't learned from them.
NAMES = TERMS + r"|\b(gnu|[al]?gpl|apache|bsd|mit|mozilla|mpl|isc|spdx|copyright|creative commons|cc[ -]by|warrant)"
#: What all ordinary paragraphs weigh together against the templates' variants, at most; each weighs the same.
ORDINARY = 2_000
#: Share of a template's distinct words that a paragraph needs to confirm its family.
AGREEMENT = 0.8


def _paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of the first line and the ``words`` of every paragraph, and whether its document is ``ordinary``.

    One ends at a line without letters or digits, and at a line's end that also
    ends a sentence; any other line break is taken for a wrapped line.
    """
    lines = docs.where("text IS NOT NULL").select("doc_id", F.split("text", "\n").alias("lines"), (~F.lower("text").rlike(NAMES)).alias("ordinary"))
    line = lambda i: F.get("lines", i)
    blank = lambda i: ~line(i).rlike(r"[\p{L}\p{N}]")
    begins = lambda i: (i == 0) | blank(i - 1) | line(i - 1).rlike(r"""[.!?:]["')\]]*\s*$""")
    starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: ~blank(i) & begins(i))
    found = lines.select("doc_id", "ordinary", "lines", starts.alias("starts"))
    until = lambda k: F.coalesce(F.get("starts", k + 1), F.size("lines"))
    text = lambda start, k: F.array_join(F.slice("lines", start + 1, until(k) - start), " ")
    parts = F.transform("starts", lambda start, k: F.struct(start.alias("paragraph"), text(start, k).alias("text")))
    return found.select("doc_id", "ordinary", F.inline(parts)).select("doc_id", "paragraph", _words(F.col("text")).alias("words"), "ordinary")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _grams(words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    first = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.concat(words, F.transform(first, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))))


def templates(spark: SparkSession) -> DataFrame:
    """``family`` and ``words`` of every template."""
    rows = [F.struct(F.lit(k).alias("family"), F.lit(t).alias("notice")) for k, notices in TEMPLATES.items() for t in notices]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.family", _words(F.col("t.notice")).alias("words"))


def _features(rows: DataFrame) -> DataFrame:
    """``rows`` with ``features``: which of the templates' grams their ``words`` hold."""
    grams = templates(rows.sparkSession).select(F.explode(_grams(F.col("words"))).alias("gram")).distinct()
    table = CountVectorizerModel.from_vocabulary(sorted(r.gram for r in grams.collect()), inputCol="grams", outputCol="features")
    return table.setBinary(True).setMinTF(1.0).transform(rows.withColumn("grams", _grams(F.col("words")))).drop("grams")


def _fit(notice: str) -> Column:
    """The share of a notice's distinct words that ``words`` holds; 0 without any that names its family alone."""
    split = lambda text: set(re.findall(WORD, text.lower()))
    (family,) = (k for k, notices in TEMPLATES.items() if notice in notices)
    others = set().union(*(split(t) for k, notices in TEMPLATES.items() if k != family for t in notices))
    own, telling = split(notice), sorted(split(notice) - others)
    share = F.size(F.array_intersect(F.array(*map(F.lit, sorted(own))), "words")) / len(own)
    return F.when(F.arrays_overlap(F.array(*map(F.lit, telling)), "words"), share).otherwise(0.0) if telling else share


def read_paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph of ``docs`` with its ``features``, the templates' ``words`` in it and whether it has a licence ``term``; saved."""
    rows = _features(_paragraphs(docs))
    known = sorted({word for notices in TEMPLATES.values() for notice in notices for word in re.findall(WORD, notice.lower())})
    shared = F.array_intersect("words", F.array(*map(F.lit, known))).alias("words")
    term = F.array_join("words", " ").rlike(TERMS).alias("term")
    return saved(rows.select("doc_id", "paragraph", "ordinary", "features", shared, term), "license-paragraphs")


def fit_licenses(paragraphs: DataFrame) -> tuple[LogisticRegressionModel, list[str], float]:
    """The classifier, its classes, and the probability from which a class other than unknown counts.

    That bound is the highest probability that one in a hundred of the
    ordinary ``paragraphs`` reaches, in steps of a ten-thousandth.
    """
    known = templates(paragraphs.sparkSession)
    size = F.size("words")
    without = known.select("family", F.explode(F.sequence(F.lit(0), size)).alias("i"), "words")
    variants = without.select("family", F.filter("words", lambda w, k: k + 1 != F.col("i")).alias("words"))
    parts = known.where(size > 3).select(F.lit(UNKNOWN).alias("family"), F.explode(F.array(F.slice("words", 1, F.ceil(size / 3).cast("int")), F.slice("words", 2, 2))).alias("words"))
    plain = saved(paragraphs.where("ordinary").groupBy("features").agg(F.count("*").alias("n")), "ordinary-paragraphs")
    share = F.lit(min(1.0, ORDINARY / (plain.agg(F.sum("n")).first()[0] or 1)))

    classes = [UNKNOWN, *sorted(TEMPLATES)]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    taught = _features(variants.unionByName(parts)).select(label.alias("label"), "features", F.lit(1.0).alias("weight"))
    examples = taught.coalesce(1).unionByName(plain.select(F.lit(0.0).alias("label"), "features", (F.col("n") * share).alias("weight")))
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=30, weightCol="weight").fit(examples)
    strays = model.transform(plain).select("n", F.ceil((1 - vector_to_array("probability")[0]) * 10_000).alias("p"))
    bound = strays.groupBy("p").agg(F.sum("n").alias("n")).agg(F.percentile("p", 0.99, F.col("n"))).first()[0]
    return model, classes, max(0.5, (bound or 0) / 10_000)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph``, ``family``, ``probability`` and ``confirmed`` for every notice in ``docs (doc_id, text)``.

    A paragraph has the number of its first line, counted from 0. All are
    judged. Where no family is probable enough, one with a licence term is
    ``unknown``, and any other one has no row. Repeated rows repeat theirs, a
    null text has none, and a missing id stays missing.
    """
    rows = read_paragraphs(docs)
    model, classes, bound = fit_licenses(rows)
    judged = model.transform(rows).select("doc_id", "paragraph", "words", "term", vector_to_array("probability").alias("chances"))
    best = F.array_max(F.slice("chances", 2, len(TEMPLATES)))
    # A generated row keeps later filters from running the model once more for each of their columns.
    verdict = F.struct(best.alias("probability"), F.array_position("chances", best).cast("int").alias("at"))
    judged = judged.select("doc_id", "paragraph", "words", "term", F.inline(F.array(verdict)))
    family = F.when(F.col("probability") >= bound, F.element_at(F.array(*map(F.lit, classes)), F.col("at"))).otherwise(UNKNOWN)

    fits = F.create_map(*(x for k, notices in TEMPLATES.items() for x in (F.lit(k), F.greatest(F.lit(0.0), *map(_fit, notices)))))
    own = fits[F.col("family")]
    others = F.array_max(F.map_values(F.map_filter(fits, lambda k, _: k != F.col("family"))))
    confirmed = F.coalesce((own >= AGREEMENT) & (own > others), F.lit(False))
    listed = (F.col("family") != UNKNOWN) | F.col("term")
    return judged.withColumn("family", family).where(listed).select("doc_id", "paragraph", "family", "probability", confirmed.alias("confirmed"))
