"""Find licence notices in documents, paragraph by paragraph.

A logistic regression over pairs of words, trained on the names and notices of
licences, names the family of a paragraph, or none where it is not sure enough.
A comparison with the closest known wordings of all families then confirms the
finding.  Training and scoring are DataFrame operations throughout.

Every paragraph of every text is looked at.  Most share no pair of words with any
known wording and are ruled out where they are read, so that only the few others
are shuffled and classified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.frames import checkpointed, packed
from flowlake.sources.files import read_table

UNKNOWN = "unknown"
#: What each family's licences are called.
NAMES = {
    "agpl": ("GNU Affero General Public License", "Affero GPL", "GNU AGPL", "AGPL", "AGPLv3"),
    "apache": ("Apache License", "Apache Software License", "Apache"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause", "BSD"),
    "cc-by": ("Creative Commons Attribution", "CC BY", "Creative Commons Attribution International License"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "CC BY-NC", "Creative Commons Attribution Non-Commercial"),
    "cc-by-nc-nd": ("Creative Commons Attribution-NonCommercial-NoDerivatives", "CC BY-NC-ND"),
    "cc-by-nc-sa": ("Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA", "Creative Commons Attribution Share Alike"),
    "cc0": ("Creative Commons Zero", "CC0", "CC0 Public Domain Dedication"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2"),
    "isc": ("ISC License", "ISC"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv3"),
    "mit": ("MIT License", "MIT", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL"),
    UNKNOWN: ("publisher", "license of its own", "another license", "driving license", "company license", "general public"),
}
#: Sentences in which a licence is named; a number stands for any version.
FRAMES = ("{}", "{} 1", "License: {}", "{} v1", "{}, version 1", "Licensed under the {} 1", "Released under the {}",
          "distributed under the terms of the {}, version 1", "available under a {} license")
#: Openings of full notices that may not give the name, and phrases about rights that name no licence.
NOTICES = {
    "apache": ("you may not use this file except in compliance with the Apache License",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met",),
    "cc0": ("has waived all copyright and related or neighboring rights to this work",),
    "gpl": ("redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
            "Software Foundation",),
    "agpl": ("redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
             "Free Software Foundation",),
    "lgpl": ("redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
             "Free Software Foundation",),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted",),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction",),
    "mpl": ("subject to the terms of the Mozilla Public License",),
    UNKNOWN: ("Copyright by the authors, all rights reserved", "Permission is required for any use of this work",
              "Redistribution of this text is not permitted", "free software for the general public"),
}
#: Phrases that name no family and are not trained on; they set how sure a finding has to be.
CALIBRATION = ("Released under the terms of the author", "Licensed under a contract, version 2.0", "Creative work in common use",
               "Permission to copy this page is not granted", "This software is distributed by the public library",
               "a license for commercial use, version 4.0", "modify the source and use it under your own license")
#: A finding that is not confirmed is only reported for a paragraph with one of these words.
CUES = r"(?i)licen[sc]e|copyright|redistribut|permission"
#: A paragraph ends at an empty line, or at a line's end that is also a sentence's.
BREAK = r"(?<=[.!?])\s*\n|\n\s*\n"
#: Words that are skipped, so that pairs join the words that matter.
_FILLERS = ("the", "of", "a", "an", "to", "in", "and", "or", "is", "are", "for", "this", "that", "it", "be", "with", "as")
STEPS, RATE = 15, 1.0
#: Share of a known wording's pairs that a paragraph must have.
CONFIRMED = 0.75


def _terms(text: Column) -> Column:
    """Hashes of pairs of neighbouring words, in lower case; every number counts as 0."""
    words = F.regexp_extract_all(F.regexp_replace(F.lower(text), r"\d+(\.\d+)*", "0"), F.lit(r"[\p{L}0]+"), F.lit(0))
    words = F.filter(words, lambda w: ~w.isin(*_FILLERS))
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.hash(a, b))


def _listed(phrases: dict[str, tuple[str, ...]]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(family).alias("family"), F.lit(phrase).alias("notice"))
                              for family, all_ in phrases.items() for phrase in all_]))


def notices(spark: SparkSession) -> DataFrame:
    """``family`` and ``notice``: every name in every frame, and the openings of full notices."""
    frames = F.explode(F.array(*[F.lit(f) for f in FRAMES])).alias("frame")
    named = spark.range(1).select(_listed(NAMES)).select("family", "notice", frames)
    return (named.select("family", F.replace("frame", F.lit("{}"), "notice").alias("notice"))
            .union(spark.range(1).select(_listed(NOTICES))))


def _exploded(texts: DataFrame) -> DataFrame:
    """``notice`` and ``term``, once for each distinct term of the text and for 0, which every text has."""
    return texts.select("notice", F.explode(F.array_distinct(F.concat(F.array(F.lit(0)), _terms(F.col("notice"))))).alias("term"))


def _probabilities(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """``notice``, ``family`` and ``p``, from rows of ``notice`` and ``term``."""
    sums = terms.join(F.broadcast(weights), "term").groupBy("notice", "family").agg(F.exp(F.sum("weight")).alias("e"))
    total = sums.groupBy("notice").agg(F.sum("e").alias("all"))
    return sums.join(total, "notice").select("notice", "family", (F.col("e") / F.col("all")).alias("p"))


def train(spark: SparkSession) -> DataFrame:
    """``term``, ``family``, ``weight``: softmax regression on the notices, by gradient steps.

    A term's step is divided by the root of how many notices have it.  The table
    has one row per term of a notice and family, so it is small whatever is scanned.
    """
    known = checkpointed(notices(spark))
    terms = checkpointed(_exploded(known).coalesce(1))
    common = terms.groupBy("term").agg(F.sqrt(F.count("*")).alias("root"))
    truth = known.select("notice", F.col("family").alias("true_family"))
    weights = checkpointed(common.select("term", "root", F.explode(F.array(*[F.lit(f) for f in NAMES])).alias("family"),
                                         F.lit(0.0).alias("weight")).coalesce(1))
    for _ in range(STEPS):
        error = (_probabilities(terms, weights).join(truth, "notice")
                 .select("notice", "family", (F.col("p") - (F.col("family") == F.col("true_family")).cast("int")).alias("error")))
        slope = terms.join(error, "notice").groupBy("term", "family").agg(F.sum("error").alias("slope"))
        weights = checkpointed(weights.join(slope, ["term", "family"]).select(
            "term", "root", "family", (F.col("weight") - RATE * F.col("slope") / F.col("root")).alias("weight")).coalesce(1))
    return weights.select("term", "family", "weight")


def _worth_judging(known: DataFrame) -> Callable[[Column], Column]:
    """Test of a paragraph: does it speak of licences, or share a pair of words with the wording of any family?

    Others cannot be confirmed.  There are a few hundred pairs, whatever is scanned.
    """
    pairs = known.where(F.col("family") != UNKNOWN).select(F.explode(_terms(F.col("notice"))).alias("term")).distinct()
    terms = [r["term"] for r in pairs.collect()]
    return lambda notice: notice.rlike(CUES) | F.exists(_terms(notice), lambda t: t.isin(terms))


def _confirmed(terms: DataFrame, known: DataFrame) -> DataFrame:
    """``notice`` and ``closest``: the family of the known wording that the text holds most fully, the longest of these."""
    wordings = _exploded(known.where(F.col("family") != UNKNOWN)).where("term != 0").join(
        known.withColumnRenamed("notice", "wording"), F.col("notice") == F.col("wording")).select("wording", "family", "term")
    sizes = wordings.groupBy("wording").agg(F.count("*").alias("size"))
    shared = (terms.join(F.broadcast(wordings), "term").groupBy("notice", "wording", "family").agg(F.count("*").alias("n"))
              .join(F.broadcast(sizes), "wording").where(F.col("n") >= CONFIRMED * F.col("size")))
    return shared.groupBy("notice").agg(F.max(F.struct("n", F.col("n") / F.col("size"), "family"))["family"].alias("closest"))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the input row as a struct), ``paragraph`` (from 0), ``licence``, ``probability`` and ``confirmed``.

    One row for each paragraph that speaks of licences or rights, or that is
    confirmed to name a licence without such a word; documents without one, NULL or empty ones included, have no rows,
    and repeated documents have theirs each.  ``licence`` is the likeliest
    family, or "unknown" where no family is likelier than any was for phrases
    that name none (a half at least).  ``confirmed`` tells whether the closest
    known wording is one of that family.  Equal paragraphs are classified once.
    """
    spark = docs.sparkSession
    weights, known = train(spark), notices(spark)
    phrases = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in CALIBRATION])).alias("notice"))
    unsure = _probabilities(_exploded(phrases), weights).where(F.col("family") != UNKNOWN).agg(F.max("p")).first()[0]
    sure = max(0.5, unsure)
    worth_judging = _worth_judging(known)
    paragraphs = F.transform(F.split(F.col(text), BREAK), lambda p, i: F.struct(i.alias("paragraph"), p.alias("notice")))
    found = packed(docs, found=F.filter(paragraphs, lambda p: worth_judging(p["notice"])))
    # The outer form keeps Spark from testing the costly array for emptiness in a filter of its own.
    found = checkpointed(found.select("doc", F.inline_outer("found")).where(F.col("notice").isNotNull()))
    terms = checkpointed(_exploded(found.select("notice").distinct()))
    best = (_probabilities(terms, weights).groupBy("notice").agg(F.max(F.struct("p", "family")).alias("best"))
            .select("notice", F.col("best.p").alias("probability"),
                    F.when(F.col("best.p") > sure, F.col("best.family")).otherwise(UNKNOWN).alias("licence")))
    judged = best.join(_confirmed(terms, known), "notice", "left").select(
        "notice", "licence", "probability", F.coalesce(F.col("closest") == F.col("licence"), F.lit(False)).alias("confirmed"))
    return (found.join(judged, "notice").where(F.col("confirmed") | F.col("notice").rlike(CUES))
            .select("doc", "paragraph", "licence", "probability", "confirmed"))


def run_licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that names a licence or speaks of one, with the family it names."""
    found = scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "paragraph", "licence", "probability", "confirmed")
