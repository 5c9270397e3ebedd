"""Licence scan: a trained paragraph classifier over word n-grams.

A sparse multinomial logistic regression, trained on short notices and on ordinary
paragraphs of the corpus, scores every paragraph by its words and word pairs. A paragraph for which no
family reaches a limit, set on examples held out from training, is of no known licence. A prediction counts only if the paragraph also
holds most of the word pairs of one of the family's templates, and the words that set the family apart. Scoring is plain DataFrame work.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.storage import stored

#: Notices by licence family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 2",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 2.1",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
}
#: What sets a family apart from related ones, in lower case; a notice without it is not of the family.
SIGNS = {
    "Apache-2.0": r"apache\W+license\W+(version\W+)?2(\.0)?\b(?!\.\d)",
    "GPL-3.0": r"gnu\W+general\W+public\W+license\b.*\bversion\W+3\b(?!\.[1-9])",
    "GPL-2.0": r"gnu\W+general\W+public\W+license\b.*\bversion\W+2\b(?!\.[1-9])",
    "LGPL-3.0": r"gnu\W+lesser\W+general\W+public\W+license\b.*\bversion\W+3\b(?!\.[1-9])",
    "LGPL-2.1": r"gnu\W+lesser\W+general\W+public\W+license\b.*\bversion\W+2\.1\b",
    "AGPL-3.0": r"gnu\W+affero\W+general\W+public\W+license\b.*\bversion\W+3\b(?!\.[1-9])",
    "CC-BY-NC-4.0": r"\bby-nc\W+4\.0|attribution\W+non-?commercial\W+4\.0",
    "CC-BY-SA-4.0": r"\bby-sa\W+4\.0|attribution\W+share-?alike\W+4\.0",
    "CC-BY-4.0": r"\bby\W+4\.0|attribution\W+4\.0",
}
#: Each template holds one of these, so a paragraph without them can't be confirmed.
MARKS = "licen[sc]e|permission|redistribut"
#: Part of a template's n-grams that must be there.
CONFIRMED = 0.7


#: A paragraph ends at an empty line, and at the end of a line that closes a sentence or is too long to have been
#: wrapped. Other lines go on in the next one.
_PARAGRAPH_END = r"\n[ \t\r]*\n\s*|(?:(?<=[.!?])|(?<=[^\n]{100}))[ \t\r]*\n+"


def _plain(text: Column) -> Column:
    """Lower case, in one spelling of licence."""
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _grams(text: Column) -> Column:
    """Distinct words and word pairs, in lower case and without punctuation around words."""
    words = F.filter(F.split(_plain(text), r"[^\p{L}\p{N}.-]+|\.(?=\s|$)"), lambda w: w != "")
    # Zipped rather than looked up word by word, which would cut the text again for each word.
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda w, following: F.concat_ws(" ", w, following))
    return F.array_distinct(F.concat(words, pairs))


def _templates(spark) -> DataFrame:
    return spark.createDataFrame([(family, text, SIGNS.get(family, "")) for family, texts in TEMPLATES.items() for text in texts], "family string, template string, sign string")


def _paragraphs(docs: DataFrame) -> DataFrame:
    cut = docs.select("doc_id", F.posexplode(F.split("text", _PARAGRAPH_END)).alias("paragraph", "text"))
    return cut.withColumn("text", F.regexp_replace("text", r"\s*\n\s*", " "))


def _weights(rows: DataFrame) -> DataFrame:
    """Per family and n-gram its weight against ordinary text; the n-gram null has the bias."""
    spark, classes = rows.sparkSession, ["", *TEMPLATES]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    # The sample is bounded, so one partition holds it and each fitting step is one short task.
    rows = rows.select(label.alias("label"), "grams", F.when(F.col("family") != "", 20.0).otherwise(1.0).alias("weight")).coalesce(1).cache()
    # Only n-grams of notices can speak for a family; the bias stands for ordinary text.
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", minDF=2, binary=True).fit(rows.where("label > 0"))
    fitted = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=40, weightCol="weight", standardization=False).fit(vocabulary.transform(rows))
    rows.unpersist()
    bias, weights = fitted.interceptVector.toArray(), fitted.coefficientMatrix.toArray()
    found = []
    for i, family in enumerate(classes[1:], 1):
        found.append((family, None, float(bias[i] - bias[0])))
        found += [(family, gram, float(w)) for gram, w in zip(vocabulary.vocabulary, weights[i] - weights[0]) if w]
    return spark.createDataFrame(found, "family string, gram string, weight double")


def _scores(paragraphs: DataFrame, weights: DataFrame) -> DataFrame:
    """``text``, ``family`` and log-odds against ordinary text, for families that share an n-gram with the paragraph."""
    bias = weights.where("gram is null").select("family", F.col("weight").alias("bias"))
    return (
        paragraphs.select("text", F.explode("grams").alias("gram")).join(F.broadcast(weights.where("gram is not null")), "gram")
        .groupBy("text", "family").agg(F.sum("weight").alias("score")).join(F.broadcast(bias), "family")
        .select("text", "family", (F.col("score") + F.col("bias")).alias("score"))
    )


def _fit(docs: DataFrame, max_ordinary: int) -> tuple[DataFrame, float]:
    """The model's weights, and the log-odds from which on a paragraph isn't unknown.

    The limit lies between the scores of ordinary paragraphs and of notices that the model wasn't fitted to.
    """
    share = max_ordinary / max(1, docs.count())
    sample = _paragraphs(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    ordinary = sample.where(~F.lower("text").rlike(MARKS) & (F.length("text") > 0)).groupBy("doc_id").agg(F.min("text").alias("text"))
    ordinary = ordinary.select(F.lit("").alias("family"), "text", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held_out"))
    # Each notice also stands within ordinary words, and with its end cut off.
    line = F.col("template")
    forms = [line, F.concat(F.lit("copyright notice "), line), F.concat(line, F.lit(" see the file for details")), F.expr("substring(template, 1, int(0.8 * length(template)))")]
    unseen = F.concat(F.lit("please note: "), line, F.lit(" all other rights stay with their owners"))
    forms = F.array(*(F.struct(f.alias("text"), F.lit(f is unseen).alias("held_out")) for f in [*forms, unseen]))
    notices = _templates(docs.sparkSession).select("family", F.inline(forms))
    rows = stored(notices.unionByName(ordinary).withColumn("grams", _grams(F.col("text"))), "licence-examples")
    weights = _weights(rows.where("not held_out"))
    tried = rows.where("held_out").select("text", (F.col("family") != "").alias("notice"), "grams").dropDuplicates(["text"])
    best = tried.join(_scores(tried, weights).groupBy("text").agg(F.max("score").alias("score")), "text", "left")
    limits = best.agg(F.expr("percentile(score, 0.05) filter (where notice)").alias("low"), F.expr("percentile(score, 0.999) filter (where not notice)").alias("high")).first()
    return weights, (limits["low"] + limits["high"]) / 2 if limits["high"] is not None else 0.0


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_ordinary: int = 2_000) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``paragraph`` (from 0), ``family``, ``probability`` and ``overlap``.

    ``family`` is ``unknown`` for a paragraph that speaks of a licence but of none that the model knows, or
    that no template confirms. Wrapped lines are joined, so a notice may run over several. Null and empty texts have none. At
    most about ``max_ordinary`` documents give ordinary paragraphs for training; all are scanned.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    weights, limit = _fit(docs, max_ordinary)
    marked = _paragraphs(docs.where(F.lower("text").rlike(MARKS))).where(F.lower("text").rlike(MARKS))
    # Notices are the same in many documents: each different paragraph is judged once.
    different = marked.select("text").distinct().withColumn("grams", _grams(F.col("text")))
    templates = _templates(docs.sparkSession).select("family", "sign", _grams(F.col("template")).alias("wanted"))
    judged = (
        _scores(different, weights).where(F.col("score") >= limit).withColumn("probability", 1 / (1 + F.exp(-F.col("score")))).join(different, "text").join(F.broadcast(templates), "family")
        .withColumn("overlap", F.size(F.array_intersect("grams", "wanted")) / F.size("wanted")).where((F.col("overlap") >= CONFIRMED) & F.rlike(_plain(F.col("text")), F.col("sign")))
        .groupBy("text").agg(F.max(F.struct("overlap", "probability", "family")).alias("best"))
    )
    return marked.join(judged, "text", "left").select(
        "doc_id", "paragraph", F.coalesce("best.family", F.lit("unknown")).alias("family"), F.col("best.probability").alias("probability"), F.col("best.overlap").alias("overlap")
    )
