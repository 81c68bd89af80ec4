"""License scan: find known license phrases and notices in documents by voting on diagonals.

Every pair of neighbouring words of a document is joined to the places where license templates have it.
Matches of one copy of a template lie on one diagonal (document position minus template position), so
counting matches for each diagonal finds copies wherever they stand. A word added or left out moves the
rest of a notice to a neighbouring diagonal; such diagonals are merged, and the merged span is verified by
how much of the template it holds and how long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.common import row_key, staged
from ordermill.llm.words import gram_hits, grams, word_count, words

# Short phrases that name a license; every place counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License"
CREATIVE = "This work is licensed under a Creative Commons {} License"

# Openings of well-known license notices. Most of the words must be there, and those that tell a license from its kin.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": ("mit", None),
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": ("apache", None),
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": ("bsd", None),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": ("mpl", None),
    GNU.format("General Public"): ("gpl", "gnu general"),
    GNU.format("Lesser General Public"): ("lgpl", "lesser general"),
    GNU.format("Affero General Public"): ("agpl", "affero general"),
}
# Label, terms, and their last two words that no other choice of terms has; VERSION stands for the number that follows.
for _label, _terms, _telling in [
    ("cc-by", "Attribution", "attribution VERSION"), ("cc-by-nc", "Attribution-NonCommercial", "noncommercial VERSION"),
    ("cc-by-sa", "Attribution-ShareAlike", "attribution sharealike"), ("cc-by-nd", "Attribution-NoDerivatives", "attribution noderivatives"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike", "noncommercial sharealike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives", "noncommercial noderivatives")]:
    for _version in ("3.0 Unported", "4.0 International"):
        NOTICES[CREATIVE.format(f"{_terms} {_version}")] = (_label, _telling.replace("VERSION", _version[0]))


def templates(spark: SparkSession) -> DataFrame:
    """Word pairs of all templates: ``w0, w1, template, label, exact, offset, pairs, telling``."""
    notices = {text: (label, None) for text, label in PHRASES.items()} | NOTICES
    rows = [(i, text, label, telling, text in PHRASES) for i, (text, (label, telling)) in enumerate(notices.items())]
    split = spark.createDataFrame(rows, "template int, text string, label string, telling string, exact boolean").withColumn("words", words(F.col("text")))
    pairs = split.select("template", "label", "exact", "telling", (F.size("words") - 1).alias("pairs"),
                         F.posexplode(grams("words", 2)).alias("offset", "gram")).select("*", "gram.*").drop("gram")
    # A template without telling words has them everywhere.
    return pairs.withColumn("telling", F.coalesce(F.col("telling") == F.concat_ws(" ", "w0", "w1"), F.lit(True)))


def license_scan(docs: DataFrame, least_share: float = 0.6, drift: int = 2) -> DataFrame:
    """License phrases and notices in each document.

    ``docs`` needs ``doc_id`` and ``text``. Returns a row for each document: ``row_key``, ``n_words``,
    ``starts`` (sorted word positions, from 0, where a phrase of ``PHRASES`` stands), ``phrase_labels``,
    ``labels`` (also those of notices of which at least ``least_share`` is there, with the words that tell the
    license from its kin; neighbouring diagonals up to ``drift`` words apart count together) and ``score``, the largest share of a template found.
    Missing and empty texts have no words and no labels.
    """
    # The templates are a few hundred word pairs fixed in this module.
    hits = gram_hits(docs, F.broadcast(templates(docs.sparkSession)), 2)
    votes = staged(hits.groupBy("row", "template", "label", "exact", "pairs", (F.col("pos") - F.col("offset")).alias("diagonal"))
                   .agg(F.collect_set("offset").alias("offsets"), F.max("telling").alias("told"), F.min("pos").alias("first"), F.max("pos").alias("last"))
                   .where("not exact or size(offsets) = pairs"))
    phrases = votes.where("exact").select("row", "label", F.lit(True).alias("phrase"), F.col("diagonal").alias("start"),
                                          F.lit(1.0).alias("share"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    runs = (votes.where("not exact")
            .withColumn("opens", (F.col("diagonal") - F.lag("diagonal").over(order) > drift).cast("int"))
            .withColumn("run", F.sum(F.coalesce("opens", F.lit(0))).over(order)))
    notices = (runs.groupBy("row", "template", "label", "pairs", "run")
               .agg(F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("found"),
                    (F.max("last") - F.min("first") + 1).alias("span"), F.max("told").alias("told"))
               .withColumn("share", F.col("found") / F.col("pairs"))
               .where(F.col("told") & (F.col("share") >= least_share) & (F.col("span") <= 1.5 * F.col("pairs")))
               .select("row", "label", F.lit(False).alias("phrase"), F.lit(None).cast("int").alias("start"), "share"))
    found = phrases.union(notices).groupBy("row").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    none = F.array().cast("array<string>")
    return (docs.select(row_key().alias("row"), word_count(F.col("text")).alias("n_words"))
            .join(staged(found), "row", "left")
            .select(F.col("row").alias("row_key"), "n_words", F.coalesce("starts", F.array().cast("array<int>")).alias("starts"),
                    F.coalesce("phrase_labels", none).alias("phrase_labels"), F.coalesce("labels", none).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
