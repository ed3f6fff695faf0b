"""Licences of files: notices in their text, or else the licence file of the nearest folder above.

Every line is compared with known notices by the cosine of their TF-IDF weights, where a term counts once.  Files without
a notice of their own take the licence that a licence file declares for their folder or, failing
that, for the closest folder around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.session import materialize

# Notices by SPDX licence identifier, in the wording that files usually carry.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0 1.0)."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "All rights reserved."),
]
MIN_COSINE = 0.75
# Function words say nothing about a licence and are left out of notices and texts.
FUNCTION_WORDS = ("a an and any are as be by can for from if in into is it may no not of on or that the this to under use "
                  "with without you your").split()
_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([-._].*)?$"


def notice_weights(notices: list[tuple[str, str]] = NOTICES) -> tuple[dict[str, float], list[dict[str, float]]]:
    """How much a term says about which notice it is from, and the weights of each notice at length 1."""
    present = [sorted(set(re.findall(_TERM, text.lower())) - set(FUNCTION_WORDS)) for _, text in notices]
    rarity = {term: math.log(1 + len(present) / n) for term, n in Counter(t for terms in present for t in terms).items()}
    vectors = []
    for terms in present:
        length = math.sqrt(sum(rarity[term] ** 2 for term in terms))
        vectors.append({term: rarity[term] / length for term in terms})
    return rarity, vectors


def required_terms(vectors: list[dict[str, float]], min_cosine: float) -> list[str]:
    """Terms of which every text close enough to some notice holds at least one.

    What a notice's remaining terms can add to a cosine is at most their length.  Among terms of
    equal weight, longer ones are required, as they are rarer in other text.
    """
    required = set()
    for vector in vectors:
        rest = 1.0
        for term, weight in sorted(vector.items(), key=lambda item: (-round(item[1], 9), -len(item[0]), item[0])):
            if rest < min_cosine**2 - 1e-9:
                break
            required.add(term)
            rest -= weight**2
    return sorted(required)


def find_notices(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The closest notice in each file that holds one: path, license, cosine."""
    spark = files.sparkSession
    rarity, vectors = notice_weights()
    unknown = math.log(1 + len(vectors))
    terms = spark.createDataFrame([(t, r) for t, r in rarity.items()], "term string, rarity double")
    weights = spark.createDataFrame([(k, NOTICES[k][0], t, w) for k, v in enumerate(vectors) for t, w in v.items()],
                                    "notice int, license string, term string, weight double")
    required = F.array(*map(F.lit, required_terms(vectors, min_cosine)))
    function_words = F.array(*map(F.lit, FUNCTION_WORDS))
    lines = materialize(files.select("path", F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .select("path", "line", F.array_except(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)), function_words).alias("terms"))
             .where(F.arrays_overlap("terms", required)))
    weighed = (lines.select("path", "line", F.explode("terms").alias("term")).join(F.broadcast(terms), "term", "left")
               .select("path", "line", "term", F.coalesce("rarity", F.lit(unknown)).alias("value")))
    lengths = weighed.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    products = (weighed.join(F.broadcast(weights), "term").groupBy("path", "line", "notice", "license")
                .agg(F.sum(F.col("value") * F.col("weight")).alias("product")))
    cosine = F.round(F.col("product") / F.col("length"), 6)
    best = F.max(F.struct(cosine.alias("cosine"), "license"))
    return (products.join(lengths, ["path", "line"]).where(cosine >= min_cosine).groupBy("path").agg(best.alias("best"))
            .select("path", "best.license", "best.cosine"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row for each path: license, cosine, and the path that ``declared_by`` it.

    Reads path and text; other columns are ignored and rows without a path are left out.  Rows
    of one path are one file.  A file's own notice comes first; then the licence file of the
    nearest folder counts, the one closest to a known notice if there are several.  Without
    either, and for empty files in folders without a licence, the columns are null.
    """
    files = files.where("path is not null")
    own = materialize(find_notices(files, min_cosine))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    declared = (own.where(name.rlike(_LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("above"))
                .agg(F.max(F.struct("cosine", "license", "path")).alias("declared")))
    folders = files.select(_folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    around = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("above")))
    inherited = (folders.select("folder", F.explode(around).alias("around")).select("folder", "around.*").join(declared, "above")
                 .groupBy("folder").agg(F.max_by("declared", "depth").alias("declared")))
    known = files.select("path", _folder(F.col("path")).alias("folder")).distinct().join(own, "path", "left").join(inherited, "folder", "left")
    has_own = F.col("license").isNotNull()
    return known.select(
        "path", F.coalesce("license", "declared.license").alias("license"), F.coalesce("cosine", "declared.cosine").alias("cosine"),
        F.when(has_own, F.col("path")).otherwise(F.col("declared.path")).alias("declared_by"))
