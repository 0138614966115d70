"""Licences of files, from their notices or from the nearest licensed directory.

Passages of file headers and licence files that mention a licence are compared with
``TEMPLATES`` by the cosine of sparse TF-IDF vectors.  A passage is a run of lines
between blank ones, since headers name the licence and its version on different lines;
lines that mention a licence are also compared alone, as others may stand beside them.
Document frequencies are counted over all passages; words that no template has weigh
like an average template word, so a verdict does not depend on the size of the collection.
A file takes the licence of its most similar passage.  A file without one inherits from
the licence file in its nearest ancestor directory, the top one included, found by
joining the distinct directories with their ancestors.

Odd rows: null or empty texts have no notice; a null path inherits nothing; equal
similarities go to the first template in the list, several licence files in one
directory to the first path; repeated rows get equal results; time grows in
proportion to the length of a text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREE_SOFTWARE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
# SPDX identifiers, and the titles, first terms and usual notices of their licences.
TEMPLATES = {
    "MIT": (
        "MIT License", "Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004", "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at"),
    "GPL-2.0": (
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "This work is licensed under the GNU General Public License, version 2",
        FREE_SOFTWARE.format("General Public License", 2)),
    "GPL-3.0": (
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "This work is licensed under the GNU General Public License, version 3",
        FREE_SOFTWARE.format("General Public License", 3)),
    "LGPL-2.1": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", FREE_SOFTWARE.format("Lesser General Public License", 2.1)),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "Licensed under the GNU Lesser General Public License, version 3",
        FREE_SOFTWARE.format("Lesser General Public License", 3)),
    "AGPL-3.0": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", "Licensed under the GNU Affero General Public License, version 3",
        FREE_SOFTWARE.format("Affero General Public License", 3)),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0, Creative Commons Attribution",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike",),
}
MIN_SIMILARITY = 0.4
_CUE = re.compile(r"licen[sc]e|permission is hereby|redistribution and use|spdx", re.IGNORECASE)
_TERM = re.compile(r"[^\W_]+(?:\.\d+)*")
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"


def terms(text: str) -> Counter:
    """Words and version numbers with their counts."""
    return Counter(_TERM.findall(text.lower()))


def passages(text: str | None) -> list[str]:
    """Runs of lines that mention a licence, and each such line of a longer run."""
    if not text or not _CUE.search(text):
        return []
    found = []
    for has_words, lines in groupby(text.splitlines(), key=lambda line: bool(_TERM.search(line))):
        run = list(lines) if has_words else []
        mentions = [line for line in run if _CUE.search(line)]
        if mentions:
            found += ["\n".join(run), *mentions] if len(run) > 1 else mentions
    return found


def _vector(counts: Counter, rarity: dict[str, float], unseen: float) -> dict[str, float]:
    weights = {term: (1 + math.log(n)) * rarity.get(term, unseen) for term, n in counts.items()}
    length = math.sqrt(sum(w * w for w in weights.values())) or 1.0
    return {term: w / length for term, w in weights.items()}


def _all_templates() -> list[tuple[str, Counter]]:
    return [(name, terms(t)) for name, texts in TEMPLATES.items() for t in (*texts, f"SPDX-License-Identifier: {name}")]


def term_rarity(files: DataFrame, text: str) -> tuple[dict[str, float], float]:
    """Inverse document frequency of the template terms over all passages, and their average."""
    vocabulary = {term for _, counts in _all_templates() for term in counts}

    def found(texts: pa.Array) -> pa.Array:
        rows = [[term for passage in passages(t) for term in ["", *sorted(vocabulary.intersection(terms(passage)))]]
                for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.string()))

    counts = files.select(F.explode(F.arrow_udf(found, "array<string>")(text)).alias("term")).groupBy("term").count()
    seen = {row.term: row["count"] for row in counts.collect()}  # one row for each term of the templates
    total = seen.pop("", 0)
    rarity = {term: math.log((total + 1) / (seen.get(term, 0) + 1)) + 1 for term in sorted(vocabulary)}
    return rarity, sum(rarity.values()) / len(rarity)


def file_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """Per file: ``path``, ``license``, its ``similarity`` and ``inherited_from``, null if it is the file's own."""
    rarity, unseen = term_rarity(files, text)
    templates = [(name, _vector(counts, rarity, unseen)) for name, counts in _all_templates()]

    def best(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            scores = [(sum(w * template.get(term, 0.0) for term, w in vector.items()), name)
                      for vector in (_vector(terms(passage), rarity, unseen) for passage in passages(t))
                      for name, template in templates]
            score, name = max(scores, key=lambda s: s[0], default=(0.0, None))
            rows.append({"license": name, "similarity": score} if score >= MIN_SIMILARITY else None)
        return pa.array(rows, pa.struct([("license", pa.string()), ("similarity", pa.float64())]))

    directory = F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)
    own = files.select(F.col(path).alias("path"), directory.alias("directory"),
                       F.arrow_udf(best, "license string, similarity double")(text).alias("own")).checkpoint()

    is_license_file = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    licensed = own.where(is_license_file & F.col("own").isNotNull()).groupBy("directory").agg(
        F.min(F.struct("path", "own")).alias("source")).withColumnRenamed("directory", "ancestor")
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (own.where("own is null").select("directory").distinct()
               .select("directory", F.explode(ancestors).alias("ancestor")).join(licensed, "ancestor")
               .groupBy("directory").agg(F.max_by("source", F.length("ancestor")).alias("source")))
    joined = own.join(nearest, "directory", "left")
    result = F.coalesce("own", "source.own")
    return joined.select("path", result["license"].alias("license"), result["similarity"].alias("similarity"),
                         F.when(F.col("own").isNull(), F.col("source.path")).alias("inherited_from"))
