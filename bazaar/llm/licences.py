"""Licence notices in texts: a paragraph classifier, confirmed by templates.

Every paragraph (line) gets a probability for each licence family and for being
no notice at all, from a logistic regression over hashed words and word pairs.
It learns from the templates below, also with words left out, and from a bounded
sample of the corpus' own paragraphs as the unknown class.  A prediction counts
when a template of its family has enough word pairs in common with the
paragraph.  Everything runs as DataFrame functions and JVM-side transformers.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import cut

UNKNOWN = "unknown"
# Usual wordings of public licence notices, by family.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all rights reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}
FAMILIES = [UNKNOWN, *TEMPLATES]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it stands there."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}\-]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """The different pairs of neighbouring words; a single word counts as a pair."""

    def join(w: Column) -> Column:
        most = F.greatest(F.size(w) - 1, F.lit(0))
        both = F.zip_with(F.slice(w, F.lit(1), most), F.slice(w, F.lit(2), most), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.when(F.size(w) > 1, both).otherwise(w))

    return _once(words, join)


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, paragraph from 0, text) of every line with a letter."""
    lines = docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"\p{L}"))


def _with_grams(lines: DataFrame) -> DataFrame:
    grams = _once(_words(F.col("text")), lambda w: F.concat(w, _pairs(w)))
    return lines.withColumn("grams", grams)


def templates(spark: SparkSession) -> DataFrame:
    """(label, text) of all templates; label counts from 1 in the order of FAMILIES."""
    rows = [F.struct(F.lit(float(FAMILIES.index(f))).alias("label"), F.lit(t).alias("text")) for f, texts in TEMPLATES.items() for t in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def template_pairs() -> dict[int, list[list[str]]]:
    """The word pairs of every template by its label."""

    def pairs(text: str) -> list[str]:
        words = [w for w in re.split(r"[^\w\-]+", text.lower()) if w]
        return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})

    return {FAMILIES.index(f): [pairs(t) for t in texts] for f, texts in TEMPLATES.items()}


def anchors(least: float) -> list[str]:
    """Long words of which a text has one if it has the share ``least`` of any template's word pairs."""
    found: set[str] = set()
    for pairs in [p for texts in template_pairs().values() for p in texts]:
        every = {w for pair in pairs for w in pair.split()}
        for word in sorted(every, key=lambda w: (-len(w), w)):
            if sum(found.isdisjoint(pair.split()) for pair in pairs) < least * len(pairs):
                break
            found.add(word)
    return sorted(found)


def likeness(text: Column) -> Column:
    """Per family: the largest share of a template's word pairs that occur in a text."""
    known = template_pairs()
    every = sorted({p for texts in known.values() for pairs in texts for p in pairs})
    literal = lambda pairs: F.array(*[F.lit(p) for p in pairs])

    def shares(common: Column) -> Column:
        found = [[F.size(F.array_intersect(common, literal(p))) / len(p) for p in known[i]] for i in range(1, len(FAMILIES))]
        return F.array(F.lit(0.0), *[F.greatest(*f, F.lit(0.0)) for f in found])

    return _once(F.array_intersect(_pairs(_words(text)), literal(every)), shares)


def fit(lines: DataFrame, examples: int = 4000) -> PipelineModel:
    """Train on the templates and about ``examples`` unlike paragraphs of the corpus."""
    spark = lines.sparkSession
    count = max(1, lines.count())
    chance = F.pmod(F.xxhash64("key", "paragraph"), F.lit(1 << 30)) / (1 << 30)
    others = lines.where(chance < examples / count).select(F.lit(0.0).alias("label"), "text")
    others = _with_grams(others.where(F.array_max(likeness(F.col("text"))) < 0.5))
    # Notices are rarely word for word: leave out one word of each template in turn.
    known = templates(spark).withColumn("w", F.split("text", " "))
    known = known.withColumn("gap", F.explode(F.sequence(F.lit(0), F.size("w"))))
    text = F.array_join(F.filter("w", lambda _, i: i + 1 != F.col("gap")), " ")
    known = _with_grams(known.select("label", text.alias("text"))).where(F.size("grams") > 2)
    # Written once: every pass of the training would search the corpus again.
    rows = cut(known.unionByName(others), "examples").coalesce(1)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weight = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 1.0 / n)]), F.col("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60, family="multinomial", probabilityCol="raw_shares", predictionCol="first"),
        # A second regression on the first one's output calibrates its shares.
        VectorAssembler(inputCols=["raw_shares"], outputCol="shares"),
        LogisticRegression(featuresCol="shares", weightCol="weight", regParam=1e-3, maxIter=60, family="multinomial", rawPredictionCol="raw2"),
    ]).fit(rows.withColumn("weight", weight))


def find_notices(docs: DataFrame, key: str, text: str = "text", least_probability: float = 0.5, least_likeness: float = 0.6) -> DataFrame:
    """(key, paragraph, family, probability, likeness) of every confirmed notice.

    Paragraphs are a text's lines, counted from 0.  Null and empty texts have
    none; repeated rows are reported each.
    """
    lines = paragraphs(docs, key, text)
    # Without any word pair of a template no prediction could be confirmed; most
    # lines have not even a word that this takes.
    likely = lines.where(F.lower("text").rlike("|".join(map(re.escape, anchors(least_likeness)))))
    likely = likely.withColumn("shares_of", likeness(F.col("text"))).where(F.array_max("shares_of") > 0)
    judged = fit(lines).transform(_with_grams(likely))
    shares = vector_to_array("probability")
    best = F.col("prediction").cast("int")
    found = judged.where(best > 0).select(
        F.col("key").alias(key), "paragraph", best.alias("best"),
        F.element_at(shares, best + 1).alias("probability"),
        F.element_at("shares_of", best + 1).alias("likeness"))
    names = F.array(*[F.lit(f) for f in FAMILIES])
    found = found.withColumn("family", F.element_at(names, F.col("best") + 1))
    return found.where((F.col("probability") >= least_probability) & (F.col("likeness") >= least_likeness)).select(
        key, "paragraph", "family", "probability", "likeness")


def document_notices(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_notices(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), "doc_id")
