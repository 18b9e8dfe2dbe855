"""Which licence each file stands under, from notices and directories.

Notice lines of a file (or all of a licence file) are compared with the texts
of known licences and the notices usual for them by the cosine of sparse
TF-IDF vectors; an SPDX line names the licence itself. A file without a
notice inherits the licence of the nearest directory above it that holds a
licence file. All work is done by DataFrame operations.
"""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtide.llm.common import durable

#: Notices by which files name their licence, with SPDX identifiers.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it under the terms of the GNU General Public License, "
                "version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Released under the BSD License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the "
                   "NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
                   "licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
                        "License."),
]
#: The header of files under a GNU licence, and what differs in it: the kind of work, the licence's name and its version.
GNU_HEADER = """This {0} is free software: you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation, either version {2} of the License, or
(at your option) any later version.
This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {1}General Public License for more details.
You should have received a copy of the GNU {1}General Public License
along with this {0}. If not, see <https://www.gnu.org/licenses/>."""
GNU_WORKS = {"GPL-1.0": ("program", "", "1"), "GPL-2.0": ("program", "", "2"), "GPL-3.0": ("program", "", "3"),
             "LGPL-2.0": ("library", "Library ", "2"), "LGPL-2.1": ("library", "Lesser ", "2.1"),
             "LGPL-3.0": ("library", "Lesser ", "3"), "AGPL-3.0": ("program", "Affero ", "3")}
#: Full texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).with_name("licences")
_NONCOMMERCIAL = """
NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. The
exchange of the Licensed Material for other material by digital file-sharing or similar means is NonCommercial provided
there is no payment of monetary compensation in connection with the exchange. For NonCommercial purposes only."""
_NETWORK = """
Remote Network Interaction. If you modify the Program, your modified version must prominently offer all users interacting
with it remotely through a computer network an opportunity to receive the Corresponding Source of your version by providing
access to the Corresponding Source from a network server at no charge."""
#: Licences whose words are those of another one but for a name and a passage: (other one, its name, own name, passage).
VARIANTS = {
    "AGPL-3.0": ("GPL-3.0", "GNU General", "GNU Affero General", _NETWORK),
    "CC-BY-NC-4.0": ("CC-BY-4.0", "Attribution 4.0", "Attribution-NonCommercial 4.0", _NONCOMMERCIAL),
    "CC-BY-NC-SA-4.0": ("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike", _NONCOMMERCIAL),
}
#: Cosine from which a notice counts as the template's.
LEAST_COSINE = 0.5
#: A text that consists of notices to this share is a licence file whatever its name.
NOTICE_SHARE = 0.3
#: Lines that may belong to a notice.
NOTICE = (r"licen[cs]e|redistribut|public domain|creative commons|permission is hereby|all rights reserved|spdx"
          r"|permission to use|neither the name|(general|mozilla) public|free software foundation|version [0-9.]+ of the$")
#: An SPDX line; the group is its licence expression.
SPDX = (r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
        r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*)*)")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def _templates(spark: SparkSession) -> DataFrame:
    """(template, license, notice): notices, headers and full texts. Those of
    several lines come whole and as the lines that a file's notice is made of."""
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in sorted(TEXTS.glob("*.txt"))}
    texts |= {k: re.sub(name, own, texts[other], flags=re.IGNORECASE) + more
              for k, (other, name, own, more) in VARIANTS.items()}
    long = [*((k, GNU_HEADER.format(*v)) for k, v in GNU_WORKS.items()), *texts.items()]
    lines = [(k, "\n".join(s for s in v.split("\n") if re.search(NOTICE, s.lower()))) for k, v in long]
    every = [(k, v) for k, v in dict.fromkeys([*TEMPLATES, *long, *lines]) if v]
    return spark.createDataFrame(pa.table({"template": range(len(every)), "license": [k for k, _ in every],
                                           "notice": [v for _, v in every]}))


def _vectors(texts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """(key, term, weight) of unit length for each text in ``notice``."""
    weights = (texts.select(key, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(key, "term")
               .agg(F.count("*").alias("tf")).join(idf, "term").withColumn("weight", (1 + F.log("tf")) * F.col("idf")))
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weights.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """Per row of ``files`` (path, text): path, ``license`` (SPDX identifier
    or null), ``score`` (cosine to its template, null if inherited) and
    ``found_in`` (``notice``, a directory's path, or null).

    A null text reads as empty, and a null path lies in no directory. A notice
    like no template gives no licence. SPDX lines count as they are written,
    whatever else the notice says, with a score of 1; several different ones
    are joined by AND. If licence files of one directory
    disagree, the one with the highest score counts, then the first by name.
    Repeated rows are kept.
    """
    text = F.coalesce("text", F.lit(""))
    by_name = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    lines = F.filter(F.split(text, "\n"), lambda s: F.lower(s).rlike(NOTICE))
    marked = F.lower(text).rlike(NOTICE)
    notice = F.when(by_name, text).when(marked, F.array_join(lines, "\n")).otherwise("")
    slim = files.select("path", notice.alias("notice"), by_name.alias("by_name"), F.length(text).alias("size"))
    slim = durable(slim.select("path", "notice", F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"),
                               (F.col("by_name") | (F.length("notice") >= F.col("size") * NOTICE_SHARE)
                                & (F.length("notice") > 0)).alias("governs")))

    # Equal notices are compared once; their number of files still counts for term frequencies.
    notices = durable(slim.where("notice != ''").groupBy("notice").agg(F.count("*").alias("files")))
    templates = _templates(files.sparkSession)
    said = F.array_distinct(F.regexp_extract_all("notice", F.lit(SPDX), F.lit(1)))
    said = F.when(F.size(said) > 1, F.transform(said, lambda s: F.when(s.contains(" OR "), F.concat(F.lit("("), s, F.lit(")")))
                                                .otherwise(s))).otherwise(said)
    declared = (notices.where(F.col("notice").contains("SPDX-License-Identifier:"))
                .select(F.sha2("notice", 256).alias("key"), F.lit(1.0).alias("score"), F.lit(True).alias("declared"),
                        F.array_join(said, " AND ").alias("license")).where("license != ''"))
    every = notices.select("notice", "files").union(templates.select("notice", F.lit(1).cast("long")))
    total = every.agg(F.sum("files")).first()[0]
    idf = (every.select("files", F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term")).groupBy("term")
           .agg(F.sum("files").alias("df"))
           .select("term", (F.log((total + 1) / (F.col("df") + 1)) + 1).alias("idf")))
    left = _vectors(notices.withColumn("key", F.sha2("notice", 256)), "key", idf)
    right = (_vectors(templates, "template", idf).withColumnRenamed("weight", "other")
             .join(templates.select("template", "license"), "template"))
    cosines = (left.join(right, "term").groupBy("key", "template", "license")
               .agg(F.sum(F.col("weight") * F.col("other")).alias("score")))
    alike = cosines.where(F.col("score") >= LEAST_COSINE).select("key", "score", F.lit(False).alias("declared"), "license")
    best = (alike.unionByName(declared).groupBy("key")
            .agg(F.max(F.struct("declared", "score", "license")).alias("best")).select("key", "best.score", "best.license"))
    named = durable(slim.withColumn("key", F.when(F.col("notice") != "", F.sha2("notice", 256))).drop("notice")
                    .join(best, "key", "left").drop("key"))

    governed = (named.where("governs and license is not null and path is not null").groupBy("folder")
                .agg(F.min(F.struct(-F.col("score"), "path", "license")).alias("by"))
                .select(F.col("folder").alias("above"), F.col("by.license").alias("inherited")))
    parts = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above"))))
    nearest = (named.where("license is null and path is not null").select("folder").distinct()
               .select("folder", above.alias("a")).select("folder", "a.*").join(governed, "above")
               .groupBy("folder").agg(F.max(F.struct("depth", "above", "inherited")).alias("near"))
               .select("folder", "near.above", "near.inherited"))
    return (named.join(nearest, "folder", "left")
            .select("path", F.coalesce("license", "inherited").alias("license"), "score",
                    F.when(F.col("license").isNotNull(), "notice").otherwise(F.col("above")).alias("found_in")))
