"""Licence notices in documents, found by MinHash over overlapping windows.

A notice is a template of words. Texts are cut into windows of twice a
template's shingles, each overlapping the next by half, so a notice lies whole
in one of them. Window and template are retrieved together if any of 64
MinHash values agree (bands of one row): a window that holds 80% of a template
agrees in each with a probability over 0.3, and misses all with one under
1e-9. Exact containment of the template's shingles then decides. Windows
without any template shingle cannot agree and are skipped beforehand.

All of it are DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 64

#: Notices, usual file headers and lines of full licence texts, by SPDX identifier. ``BSD`` stands for
#: the opening that all BSD licences share; the clause that tells them apart is a notice of its own.
#: Those of related licences have one length and end alike, so that only the best of them is reported.
NOTICES = [
    ("0BSD", "for any purpose with or without fee is hereby granted. The software is provided as is"),
    ("AGPL-3.0", "Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    ("AGPL-3.0", "Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "Affero General Public License v3.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("Apache-2.0", "License shall mean the terms and conditions for use, reproduction, and distribution "
                   "as defined by Sections 1 through 9 of this document"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-2-Clause", "materials provided with the distribution. This software is provided by the"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-3-Clause", "contributors may be used to endorse or promote products derived from this software "
                     "without specific prior written permission"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GFDL-1.2", "under the terms of the GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "under the terms of the GNU Free Documentation License, Version 1.3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License"),
    ("GPL-2.0", "GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "GNU General Public License v2.0"),
    ("GPL-2.0", "Public License is intended to guarantee your freedom to share and change free software--to make sure"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"),
    ("GPL-3.0", "GNU General Public License version 3 as published by the Free Software Foundation"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "GNU General Public License v3.0"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("LGPL-2.0", "Library General Public License as published by the Free Software Foundation; "
                 "either version 2 of the License"),
    ("LGPL-2.0", "Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    ("LGPL-2.1", "Lesser General Public License v2.1"),
    ("LGPL-3.0", "Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "Lesser General Public License v3.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy "
            "of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Covered Software is provided under this License on an as is basis, without warranty of any kind"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event "
             "will the authors be held liable for any damages arising from the use of this software"),
]

#: Short names need a word before "under the", since a notice has five words or more.
NOTICES += [(name, f"{verb} under the {name} License") for name in ("MIT", "ISC")
            for verb in ("available", "distributed", "licensed", "provided", "published", "released")]


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; words are lower-cased runs of letters and digits."""
    split = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    # The one-element array binds the words, which would else be split again for every run.
    return F.transform(F.array(split), lambda words: F.when(
        F.size(words) >= SHINGLE, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
            lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))
        .otherwise(F.array().cast("array<long>")))[0]


def _min_hashes(shingles: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(
        F.transform(shingles, lambda h: F.xxhash64(h, band))))


def standard_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "license string, notice string")


def license_matches(docs: DataFrame, notices: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    containment: float = 0.8) -> DataFrame:
    """One row per document and licence found: doc_id, license, containment, first_word.

    ``notices`` has one row (license, notice) per template; a notice needs five
    words. ``containment`` is the largest share of a template's shingles found
    in and next to one window, ``first_word`` where that window begins (from 0). Of
    templates of one length there, those with the largest share are reported. Documents
    without a notice, NULL texts and blank ones have no row. Rows that agree in
    doc_id and text are reported once. Further columns of ``docs`` are ignored.
    """
    templates = (notices.select("license", F.array_distinct(_shingles(F.col("notice"))).alias("template"))
                 .filter(F.size("template") > 0).withColumn("count", F.size("template")).checkpoint())
    sizes = sorted(row[0] for row in templates.select("count").distinct().collect())
    known = [row[0] for row in templates.select(F.explode("template")).distinct().collect()]
    if not known:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, license string, containment double, first_word int")
    of_templates = F.array(*map(F.lit, known))

    # The only documents that go on are those with a shingle of some template.
    found = (docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_id"),
                         _shingles(docs[text]).alias("shingles"))
             .filter(F.arrays_overlap("shingles", of_templates)))
    windows = (found.withColumn("count", F.explode(F.array(*map(F.lit, sizes))))
               .withColumn("first_word", F.explode(F.expr(
                   "sequence(0, greatest(size(shingles) - count, 0), count)")))
               .withColumn("window", F.slice("shingles", F.col("first_word") + 1, 2 * F.col("count")))
               .filter(F.arrays_overlap("window", of_templates))
               # The window and half as much text on either side: a notice that it cuts is whole in there.
               .withColumn("around", F.slice("shingles", F.greatest(
                   F.col("first_word") - F.col("count"), F.lit(0)) + 1, 4 * F.col("count")))
               .select("doc_id", "text_id", "count", "first_word", "around",
                       F.posexplode_outer(_min_hashes(F.col("window"))).alias("band", "value")))
    bands = templates.select("license", "template", "count",
                             F.posexplode(_min_hashes(F.col("template"))).alias("band", "value"))
    share = F.size(F.array_intersect("template", "around")) / F.col("count")
    # The driver holds every template above, so their bands are small enough to broadcast.
    matches = (windows.join(F.broadcast(bands), ["count", "band", "value"])
               .select("doc_id", "text_id", "count", "first_word", "license", share.alias("share"))
               .filter(F.col("share") >= containment)
               .groupBy("doc_id", "text_id", "count", "first_word")
               .agg(F.max("share").alias("share"), F.collect_set(F.struct("license", "share")).alias("all")))
    # Templates that share most of their words: the one that fits the window best counts.
    best = F.filter("all", lambda match: match["share"] == F.col("share"))
    return (matches.select("doc_id", "text_id", "first_word", "share",
                           F.explode(F.transform(best, lambda match: match["license"])).alias("license"))
            .groupBy("doc_id", "text_id", "license")
            .agg(F.max("share").alias("containment"),
                 F.min_by("first_word", F.struct(-F.col("share"), F.col("first_word"))).alias("first_word"))
            .drop("text_id"))
