"""Find license notices in documents.

Texts and license templates are read as runs of five words. MinHash signatures
of short overlapping windows, compared band by band, retrieve the templates that
a place in a document may quote; the share of the template's word runs found
around that place then decides.

Every template gives a window at each of its word runs, and document windows are
laid at every other one, so an unchanged quotation has a window in common with
its template whatever its position, and equal windows collide in every band. A
template with a share ``MIN_SHARE`` of its runs intact has windows that still
overlap by half or more, each of which collides in some band with a probability
of over 93 %. Templates too short for a window are retrieved by single runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.llm.words import ascii_lower, let, read_table, runs_of_words, words

SHINGLE_WORDS = 5
WINDOW = 4
BANDS = 4
MIN_SHARE = 0.8
#: What stands before the first or after the last letter or digit of a word.
SIGNS = r"(?<![^\x20\x09-\x0D])[^\p{L}\p{N}\x20\x09-\x0D]++|[^\p{L}\p{N}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"
#: Notices by which texts declare their license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

GRANTS = ("licensed", "released", "distributed", "available", "published", "provided")
#: Names too short to tell a notice by: they count after one of ``GRANTS`` and "under the".
SHORT_NAMES = {
    "AGPL-3.0": ("AGPLv3 license", "AGPL v3", "AGPL-3.0 license"),
    "Apache-2.0": ("Apache-2.0 license",),
    "BSD": ("BSD license", "BSD-2-Clause license", "BSD-3-Clause license"),
    "GPL-2.0": ("GPLv2 license", "GPL v2", "GPL-2.0 license"),
    "GPL-3.0": ("GPLv3 license", "GPL v3", "GPL-3.0 license"),
    "ISC": ("ISC license",),
    "LGPL-3.0": ("LGPLv3 license", "LGPL v3", "LGPL-3.0 license"),
    "MIT": ("MIT license",),
}
GNU = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: Cut so that the notice of another license or version of the family keeps less than ``MIN_SHARE`` of the runs.
GNU_NOTICES = (
    "the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License",
    "terms of the GNU {} version {} as published",
    "terms of the GNU {} as published by the Free Software Foundation, version {} of the",
    "under the GNU {}, version {}",
    "under the GNU {} v{}",
    "under the GNU {} v{}.0",
    "of the GNU {}, version {}",
    "of the GNU {} v{}",
    "of the GNU {} v{}.0",
)
#: Further wordings by which texts declare their license.
WORDINGS = {
    "Apache-2.0": ("under the Apache License, Version 2.0", "of the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 license"),
    "BSD": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file", "under the BSD 2-Clause License",
        "under the BSD 3-Clause License", "under the 2-Clause BSD License", "under the 3-Clause BSD License", "the terms of the BSD license",
    ),
    "BSL-1.0": ("under the Boost Software License, Version 1.0",),
    "CC-BY-4.0": ("licensed under CC BY 4.0", "under the Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "under the Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-SA-4.0": ("licensed under CC BY-SA 4.0", "under the Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC0-1.0": (
        "waived all copyright and related or neighboring rights to", "dedicated all copyright and related and neighboring rights to",
        "under the CC0 1.0 Universal", "under CC0 1.0 Universal license", "under the Creative Commons CC0 1.0",
    ),
    "EPL-2.0": ("terms of the Eclipse Public License 2.0", "terms of the Eclipse Public License v. 2.0", "under the Eclipse Public License 2.0"),
    "ISC": ("for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "MIT": ("the terms of the MIT license", "governed by an MIT-style license that can be found in the LICENSE file"),
    "MPL-2.0": ("under the Mozilla Public License 2.0", "of the Mozilla Public License 2.0", "under the Mozilla Public License, version 2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}


def all_templates() -> dict[str, list[str]]:
    """Every known wording of each license's notice."""
    known = {name: [text] for name, text in TEMPLATES.items()}
    for name, texts in WORDINGS.items():
        known.setdefault(name, []).extend(texts)
    for name, title in GNU.items():
        known.setdefault(name, []).extend(n.format(*title) for n in GNU_NOTICES)
    for name, short in SHORT_NAMES.items():
        known.setdefault(name, []).extend(f"{grant} under the {n}" for grant in GRANTS for n in short)
    return known


def shingles(text: Column) -> Column:
    """Keys of all runs of five words, compared without case and the signs around words.

    Words of signs only, such as comment markers at line starts, do not count.
    """
    plain = F.regexp_replace(ascii_lower(text), SIGNS, "")
    return runs_of_words(words(plain), SHINGLE_WORDS)


def _band(keys: Column, band: int) -> Column:
    """One MinHash value per window of ``WINDOW`` runs; every band orders the runs by another hash."""
    mixed = keys if not band else F.transform(keys, lambda k: F.xxhash64(k, F.lit(band)))
    pairs = let(mixed, lambda m: F.transform(m, lambda x, i: F.least(x, F.get(m, i + F.lit(1)))))
    return let(pairs, lambda p: F.transform(p, lambda x, i: F.least(x, F.get(p, i + F.lit(WINDOW // 2)))))


def _template_keys(spark: SparkSession, templates: Mapping[str, Sequence[str]]) -> list[tuple[str, list[int], list[list[int]]]]:
    """Name, word runs, and band values of all windows of each template."""
    table = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("text")) for n, texts in templates.items() for t in texts])).alias("t"))
    keyed = table.select("t.name", shingles(F.col("t.text")).alias("keys"))
    return [tuple(r) for r in keyed.select("name", "keys", F.array(*[_band(F.col("keys"), b) for b in range(BANDS)])).collect()]


def find_licenses(
    docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, text: str = "text", min_share: float = MIN_SHARE
) -> DataFrame:
    """``docs`` with ``licenses``: an array of ``(license, word, share)`` sorted by name.

    ``templates`` holds one or several wordings per license, by default all known
    ones. ``share`` is the part of a wording's word runs found near ``word``, the
    place in the text, counted in words from 0, at which it was retrieved; each
    license is listed once, at its best place. Null and empty texts have none.
    Templates need five words at least.
    """
    wordings = {n: [t] if isinstance(t, str) else t for n, t in (templates or all_templates()).items()}
    known = _template_keys(docs.sparkSession, wordings)
    full = [t for t in known if len(t[1]) >= 2 * WINDOW - 1]
    short = [t for t in known if len(t[1]) < 2 * WINDOW - 1]
    table = F.array(*[F.struct(F.lit(n).alias("license"), F.lit(sorted(set(runs))).alias("runs"), F.lit(len(runs)).alias("reach")) for n, runs, _ in known])

    def places(values: Column, wanted: list[int], every: int = 1) -> Column:
        """Positions whose value is one of a template's."""
        at = F.transform(values, lambda v, i: F.when((i % every == 0) & v.isin(wanted), i))
        return F.filter(at, lambda i: i.isNotNull())

    def retrieved(keys: Column) -> Column:
        """Positions in a text at which some template may be quoted."""
        found = [places(keys, sorted({k for t in short for k in t[1]}))] if short else []
        for band in range(BANDS if full else 0):
            found.append(places(_band(keys, band), sorted({v for t in full for v in t[2][band]}), WINDOW // 2))
        return F.array_distinct(F.concat(*found))

    def best(keys: Column, at: Column, template: Column) -> Column:
        """The place around which most of a template's word runs are found."""
        runs, reach = template["runs"], template["reach"]

        def share(place: Column) -> Column:
            near = F.slice(keys, F.greatest(place - reach + 1, F.lit(0)) + 1, 2 * reach + WINDOW)
            return F.size(F.array_intersect(runs, near)) / F.size(runs).cast("double")

        found = F.array_max(F.transform(at, lambda place: F.struct(share(place).alias("share"), (-place).alias("before"))))
        return let(found, lambda m: F.struct(template["license"].alias("license"), (-m["before"]).alias("word"), m["share"].alias("share")))

    none = F.array().cast("array<struct<license:string,word:int,share:double>>")

    def checked(keys: Column, at: Column) -> Column:
        """The best match of every license of which enough is found."""
        around = F.flatten(F.transform(at, lambda place: F.slice(keys, place + 1, F.lit(WINDOW))))
        likely = let(around, lambda a: F.filter(table, lambda t: F.arrays_overlap(t["runs"], a)))
        found = F.filter(F.transform(likely, lambda t: best(keys, at, t)), lambda m: m["share"] >= min_share)

        def beaten(m: Column, all_: Column) -> Column:
            return F.exists(all_, lambda o: (o["license"] == m["license"]) & ((o["share"] > m["share"]) | ((o["share"] == m["share"]) & (o["word"] < m["word"]))))

        alone = let(found, lambda all_: F.array_sort(F.array_distinct(F.filter(all_, lambda m: ~beaten(m, all_)))))
        in_text = F.filter(F.transform(words(F.col(text)), lambda w, i: F.when(w.rlike(r"[\p{L}\p{N}]"), i)), lambda i: i.isNotNull())
        placed = let(in_text, lambda real: F.transform(alone, lambda m: F.struct(m["license"].alias("license"), F.get(real, m["word"]).alias("word"), m["share"].alias("share"))))
        return F.when(F.size(at) == 0, none).otherwise(placed)

    return docs.withColumn("licenses", let(shingles(F.col(text)), lambda keys: let(retrieved(keys), lambda at: checked(keys, at))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, one row per document and license."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    # An outer inline: the plain one would also test the array's size in a filter of its own, and so compute it twice.
    return found.select("doc_id", F.inline_outer("licenses")).where("license is not null")
