"""Licence notices in documents: a trained classifier, confirmed against templates."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.linear_text import WORDS, LinearTextModel, score_texts, train_text_model
from shopframe.llm.storage import cut_lineage

#: Customary notices of each licence family.
NOTICES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "Released under the Apache 2.0 license."],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Released under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Released under the GPL license."],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0.",
            "under the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. No part of this publication may be reproduced without permission."],
    "public-domain": ["This work is dedicated to the public domain.", "This is free and unencumbered software released into the public domain.",
                      "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal."],
}
#: Words that name each family, or open a text that only it has; notices of different families may share all others.
NAMES = {
    "agpl": "affero|agpl",
    "apache": "apache",
    "bsd": "bsd|redistribution and use in source and binary forms",
    "cc-by": "(cc by|creative commons attribution)(?! (nc|nd|sa|non|noncommercial|no|noderivatives|noderivs|share|sharealike)\\b)",
    "cc-by-nc": "cc by nc|attribution non ?commercial",
    "cc-by-sa": "cc by sa|attribution share ?alike",
    "gpl": "gnu general public|gpl",
    "lgpl": "(lesser|library) general public|lgpl",
    "mit": "mit|permission is hereby granted free of charge",
    "mpl": "mozilla|mpl",
    "proprietary": "rights reserved|reproduced without permission",
    "public-domain": "public domain|cc0",
}
UNKNOWN = "unknown"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, size: int = 3) -> Column:
    """Hashes of runs of ``size`` words, or of all words if there are fewer."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(F.col(words), i + 1, F.lit(size)))))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    return spark.createDataFrame(rows, "family string, notice string").withColumn("words", _words("notice"))


def _placed_words(text: str) -> Column:
    """Words of a whole text in order, each with the number of its line."""
    def of_line(line: Column, number: Column) -> Column:
        words = F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")
        return F.transform(words, lambda w: F.struct(w.alias("word"), number.alias("line")))

    return F.flatten(F.transform(F.split(text, "\n"), of_line))


def _runs(rows: DataFrame) -> DataFrame:
    """One row per place ``at`` in the array ``words``, with the hash ``run`` of the three words from there."""
    places = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3))
    # An outer explode, since Spark puts a filter before a plain one that would split every text twice.
    placed = rows.withColumn("at", F.explode_outer(places))
    return placed.withColumn("run", F.xxhash64(*[F.get("words", F.col("at") + i)["word"] for i in range(3)])).where("at is not null")


def notice_passages(docs: DataFrame, least_overlap: float) -> DataFrame:
    """Passages of whole texts that hold ``least_overlap`` of the three-word runs of a customary notice.

    Line breaks do not matter. Runs count together within overlapping windows of three
    times the notice's length, so a few inserted words do not hide it. Returns ``doc_id``,
    ``family``, ``overlap``, ``paragraph`` (the line where it begins, from 0) and ``passage``, the
    words in the notice's place.
    """
    notices = _runs(_templates(docs.sparkSession).select("family", "notice", _placed_words("notice").alias("words")))
    notices = notices.select("run", "family", "notice", F.size("words").alias("length"), F.col("at").alias("notice_at"))
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _placed_words("text").alias("words"))
    start = F.greatest(F.lit(0), F.col("at") - F.col("notice_at"))
    around = F.slice("words", start + 1, (F.col("length") * 9 / 8).cast("int"))
    window = F.floor(F.col("at") / (F.col("length") * 1.5))
    notice = ["row", "doc_id", "family", "notice", "length", "window"]
    hits = (_runs(texts).join(F.broadcast(notices), "run")
            .select("row", "doc_id", "family", "notice", "length", "notice_at", start.alias("start"), F.get("words", start)["line"].alias("paragraph"),
                    F.array_join(F.transform(around, lambda w: w["word"]), " ").alias("passage"), F.explode(F.array(window, window - 1)).alias("window")))
    aligned = hits.groupBy(*notice, "start", "paragraph", "passage").agg(F.collect_set("notice_at").alias("runs"))
    best = F.max(F.struct(F.size("runs"), -F.col("start"), "paragraph", "passage")).alias("best")
    fitting = aligned.groupBy(*notice).agg(F.size(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"), best)
    return (fitting.select("doc_id", "family", (F.col("runs") / (F.col("length") - 2)).alias("overlap"), "best.paragraph", "best.passage")
            .where(F.col("overlap") >= least_overlap))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Non-blank lines of whole texts: ``doc_id``, ``paragraph`` (place in the text) and ``text``."""
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.where(r"text rlike '\\S'")


class LicenceModel:
    """Paragraph classifier with a calibrated probability that a paragraph is a notice at all."""

    def __init__(self, families: LinearTextModel, slope: float, offset: float):
        self.families, self.slope, self.offset = families, slope, offset

    def notice_margin(self, logits: str) -> Column:
        """Log odds of the likeliest family against the unknown class, before calibration."""
        unknown = self.families.classes.index(UNKNOWN)
        known = F.array(*[F.col(logits)[k] for k in range(len(self.families.classes)) if k != unknown])
        return F.array_max(known) - F.col(logits)[unknown]

    def family(self, logits: str) -> Column:
        """The likeliest family, the unknown class aside."""
        known = [F.struct(F.col(logits)[k].alias("logit"), F.lit(c).alias("family")) for k, c in enumerate(self.families.classes) if c != UNKNOWN]
        return F.array_max(F.array(*known))["family"]

    def notice_probability(self, logits: str) -> Column:
        return 1 / (1 + F.exp(-(self.notice_margin(logits) * self.slope + self.offset)))


def train_licence_model(docs: DataFrame, background: int = 20_000) -> LicenceModel:
    """Learn licence families from notices and the unknown class from ordinary paragraphs.

    Positive examples are all parts of the notices that keep at least two thirds of
    their words. The unknown class is an evenly hashed sample of about
    ``background`` documents' paragraphs that share no three words with a notice. A quarter
    of the examples is held back and calibrates the probability.
    """
    spark = docs.sparkSession
    size = F.size("words")
    runs = F.explode(F.sequence(F.ceil(size * 2 / 3).cast("int"), size)).alias("length")
    parts = (_templates(spark).select("family", "words", runs).where("length > 1")
             .select("family", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
             .select(F.col("family").alias("label"), F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("text")).distinct())
    known = [r[0] for r in _templates(spark).select(F.explode(_shingles("words"))).distinct().collect()]
    share = min(1.0, background / 20 / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # Stored first, or Spark would split the text anew for every run of words that the filter looks at.
    lines = cut_lineage(paragraphs(sample).select("text", _words("text").alias("words")))
    plain = (lines.where("size(words) > 0")
             .where(~F.arrays_overlap(_shingles("words"), F.lit(known))).select(F.lit(UNKNOWN).alias("label"), "text").distinct())
    examples = cut_lineage(parts.unionByName(plain).withColumn("held", F.pmod(F.xxhash64("text", F.lit("held")), F.lit(4)) == 0))
    families = train_text_model(examples.where("not held"), "label", pairs=True, token=WORDS, least_texts=1.0, penalty=1e-4, max_rows=10 * background)
    if UNKNOWN not in families.classes:  # no ordinary paragraph to learn from
        classes = [*families.classes, UNKNOWN]
        families = LinearTextModel(classes, [*families.intercepts, 0.0], {g: [*w, 0.0] for g, w in families.weights.items()}, WORDS)
    model = LicenceModel(families, 1.0, 0.0)
    held = score_texts(examples.where("held"), families, ["label", "text"])
    held = held.select((F.col("label") != UNKNOWN).cast("double").alias("label"), array_to_vector(F.array(model.notice_margin("logits"))).alias("features"))
    if held.select("label").distinct().count() == 2:
        fitted = LogisticRegression(regParam=1e-3).fit(held)
        if math.isfinite(fitted.intercept) and fitted.coefficients[0] > 0:
            model = LicenceModel(families, float(fitted.coefficients[0]), float(fitted.intercept))
    return model


def scan_licences(docs: DataFrame, model: LicenceModel, least_probability: float = 0.5, least_overlap: float = 0.6) -> DataFrame:
    """Licence notices in whole texts, one row per document and family.

    The classifier tells whether a passage is a notice and of which family. It is
    confirmed if the passage holds ``least_overlap`` of the three-word runs of a notice of
    that same family and the words that name it. Only such passages can be confirmed, so only they are classified.
    Returns ``doc_id``, ``licence``, ``probability``, ``overlap`` and the first ``paragraph``
    (line, from 0). Texts without a notice, null and empty texts included, give no row;
    rows that repeat an id are read as one document.
    """
    named = reduce(or_, [(F.col("family") == family) & F.col("passage").rlike(rf"\b({name})\b") for family, name in NAMES.items()])
    passages = cut_lineage(notice_passages(docs, least_overlap).where(named)).withColumn("row", F.monotonically_increasing_id())
    scored = score_texts(passages, model.families, ["row", "doc_id", "family", "overlap", "paragraph"], "passage")
    confirmed = (scored.withColumn("probability", model.notice_probability("logits"))
                 .where((F.col("probability") >= least_probability) & (F.col("family") == model.family("logits"))))
    return (confirmed.groupBy("doc_id", F.col("family").alias("licence"))
            .agg(F.max("probability").alias("probability"), F.max("overlap").alias("overlap"), F.min("paragraph").alias("paragraph")))
