"""Find license notices in texts with minwise hashing of overlapping windows.

The steps are SQL functions over one row at a time: words, two-word
shingles, windows of shingles, one minwise value per band and window. A window whose
value equals a template's in any band retrieves that template; it is reported if
the window holds enough of the template's shingles, and all that tell its license from others.
"""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = (("GPL", "2"), ("GPL", "3"), ("LGPL", "3"), ("AGPL", "3"))
#: Wording by which texts state their license, and by which license texts begin, under the license's usual short name.
#: What stands in braces tells the license from others and must be there word for word.
NOTICES = (
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    ("Apache-2.0", "Licensed under the {Apache License 2.0}"),
    ("Apache-2.0", "Licensed under the {Apache 2.0} license"),
    ("BSD", "{Redistribution and use in source and binary forms}, with or without modification"),
    ("BSD", "Licensed under the {BSD License}"),
    ("MIT", "Licensed under the {MIT License}"),
    ("MIT", "Permission is hereby granted, free of charge, to any {person obtaining a copy}"),
    ("MPL-2.0", "subject to the terms of the {Mozilla Public License, v. 2.0}"),
    ("MPL-2.0", "Licensed under the {Mozilla Public License, version 2.0}"),
    ("MPL-2.0", "Licensed under the {Mozilla Public License 2.0}"),
    *((f"{k}-{v}.0", w) for k, v in _GNU_VERSIONS for w in (
        f"licensed under the {{{_GNU[k]}}}, {{version {v}}}", f"licensed under the {{{_GNU[k]} v{v}}}", f"licensed under the {{{k} v{v}}}",
        f"under the terms of the {{{_GNU[k]}}} as published by the Free Software Foundation, either {{version {v}}}")),
    *((f"CC-{k}-{v}", w) for k, name in _CREATIVE_COMMONS.items() for v in ("3.0", "4.0") for w in (
        f"Licensed under {{CC {k} {v}}}", f"{{Creative Commons {name} {v}}} License")),
    *((k, f"{{SPDX-License-Identifier: {k}}}") for k in (
        "Apache-2.0", "BSD", "MIT", "MPL-2.0", *(f"{k}-{v}.0" for k, v in _GNU_VERSIONS), *(f"CC-{k}-{v}" for k in _CREATIVE_COMMONS for v in ("3.0", "4.0")))),
)
#: Shingles between the beginnings of two windows.
STEP = 4
#: Largest chance that no band retrieves a template of which a window holds enough.
MISS = 0.0001
#: Share of a template's shingles that a window must hold.
CONTAINED = 0.6
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _shingles(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words; words are letters, digits and what is outside ASCII."""
    words = F.filter(F.split(F.lower(text), _BETWEEN), lambda w: w != "")
    next_words = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    # The last word has no neighbour and gets a shingle that no template has.
    return F.zip_with(words, next_words, lambda a, b: F.xxhash64(a, F.coalesce(b, F.lit(""))))


def _bands(shingles: Column, bands: int) -> Column:
    """One value per band: the shingle that comes first in the band's own order."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda k: F.xxhash64(k, F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, k)))))


def find_notices(texts: DataFrame, notices=NOTICES, text: str = "text", contained: float = CONTAINED, miss: float = MISS) -> DataFrame:
    """Add ``notices`` to ``texts``: an array of ``license``, ``first_word`` (of the window, from 0) and ``share``.

    ``notices`` are (license, wording) pairs of three words or more. Each notice is listed once per window that holds
    at least ``contained`` of its shingles and all of those in braces (two words or more; without braces, all
    of the wording); A-Z count as a-z and punctuation doesn't count. The number of
    bands follows from ``miss``, ``contained`` and the lengths of wordings. A null text, and one without words,
    has no notices. A column named ``notices`` is replaced.
    """
    spark = texts.sparkSession
    keys = [re.findall(r"\{(.*?)\}", w) or [w] for _, w in notices]
    wordings = spark.createDataFrame([(name, w, k) for (name, w), k in zip(notices, keys)], "license string, wording string, keys array<string>")
    pairs = lambda x: F.transform(F.array(_shingles(x)), lambda s: F.slice(s, F.lit(1), F.size(s) - 1))[0]
    known = wordings.select("license", F.array_distinct(pairs(F.col("wording"))).alias("shingles"), F.array_distinct(F.flatten(F.transform("keys", pairs))).alias("keys")).collect()
    width = max(len(r.shingles) for r in known) + STEP - 1  # so that every notice lies completely in some window
    needed = [(len(r.shingles), max(len(r["keys"]), math.ceil(contained * len(r.shingles)))) for r in known]
    bands = math.ceil(math.log(miss) / math.log(1 - min(n / (width + size - n) for size, n in needed)))
    first = spark.createDataFrame([tuple(r) for r in known], "license string, shingles array<long>, keys array<long>").select("*", _bands(F.col("shingles"), bands).alias("bands")).collect()
    longs = lambda values: F.expr(f"array({','.join(f'{v}L' for v in values)})")
    templates = F.array(*[F.struct(F.lit(r.license).alias("license"), longs(r.shingles).alias("shingles"), longs(r["keys"]).alias("keys"), longs(r.bands).alias("bands")) for r in first])
    # A notice needs all its key shingles, so a window without any template's first one need not be looked at.
    firsts = longs(sorted({r["keys"][0] for r in first}))
    # Nor does a text without the longest word of any key; short words are looked for with their neighbour.
    signs = set()
    for key in keys:
        split = [w for w in re.split(_BETWEEN, key[0].lower()) if w]
        longest = max(split, key=len)
        signs.add(re.escape(longest) if len(longest) > 5 else _BETWEEN.join(map(re.escape, split[:2])))
    sign = "|".join(sorted(signs))

    def search(shingles: Column) -> Column:
        def window(start: Column) -> Column:
            part = F.slice(shingles, start + 1, F.lit(width))
            share = lambda t: F.size(F.array_intersect(t["shingles"], part)) / F.size(t["shingles"])
            values = F.array(_bands(part, bands))  # held in an array of one, so that it is worked out once a window
            hits = F.flatten(F.transform(values, lambda v: F.filter(templates, lambda t: F.arrays_overlap(t["bands"], v))))
            return F.transform(F.filter(hits, lambda t: (share(t) >= contained) & (F.size(F.array_except(t["keys"], part)) == 0)), lambda t: F.struct(
                t["license"].alias("license"), start.alias("first_word"), share(t).alias("share")))

        starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(shingles) - 1, F.lit(0)), F.lit(STEP)), lambda s: F.arrays_overlap(F.slice(shingles, s + 1, F.lit(width)), firsts))
        return F.flatten(F.transform(starts, window))

    rest = [F.col(f"`{c}`") for c in texts.columns if c.lower() != "notices"]
    none = F.array().cast("array<struct<license:string,first_word:int,share:double>>")
    held = F.transform(F.array(_shingles(F.col(text))), lambda s: F.when(F.arrays_overlap(s, firsts), search(s)).otherwise(none))
    found = F.when(F.lower(F.col(text)).rlike(sign), F.get(held, F.lit(0)))
    return texts.select(*rest, F.coalesce(found, none).alias("notices"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that each document states, and where."""
    found = find_notices(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
