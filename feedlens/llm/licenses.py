"""Finding license notices in whole texts.

Every text is cut into overlapping windows of six words, two five-word shingles
each. A window's MinHash bands retrieve the notices that have one of them, and only
these are compared with the text: a notice is found where at least 90% of its
shingles occur in it. Notices that are nearly the same for two licenses, such as
those of the GNU family, must occur with all of them.

A band is the least of a window's shingles after all their bits are xored with a
mask. Two masks with opposite bits order shingles in opposite ways, so each of a
window's two shingles is the least once. In a notice every shingle is a window of
its own, and the least under both masks. So a text that shares any shingle with a
notice always collides with it in a band. Null and empty texts hold no notice.

A notice of fewer than five words is one shingle of its own length, looked up among
the text's shingles of that length.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table

SHINGLE = 5
MASKS = (0, -1)
CONTAINED = 0.9

#: The GNU licenses: identifier, name, version and what follows the version at the top of the full text.
GNU = (
    ("GPL-2.0", "General", "2", "June 1991 Copyright (C) 1989"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)

#: The Creative Commons licenses of version 4.0: short name and full name.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Notices by which texts name their license, by SPDX identifier. They are passages that
#: other licenses of the family lack: the license's name with its version, or words that
#: run on only where another member has a clause in between.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    *(("BSD-3-Clause", f"with the distribution. {mark} {clause}")
      for mark in ("", "3.", "4.", "c.") for clause in ("Neither the name", "The name of the author may not")),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "for any purpose with or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((key, f"licensed under the GNU {name} Public License, version {version}") for key, name, version, _ in GNU),
    *((key, f"terms of the GNU {name} Public License version {version} as published") for key, name, version, _ in GNU),
    *((key, f"the GNU {name} Public License as published by the Free Software Foundation, {either}version {version} {end}")
      for key, name, version, _ in GNU for either in ("either ", "") for end in ("of", "or")),
    *((key, f"GNU {name} Public License Version {version}, {top}") for key, name, version, top in GNU),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{key}-4.0", f"Licensed under CC {key} 4.0.") for key, _ in CREATIVE_COMMONS),
    *((f"CC-{key}-4.0", f"Creative Commons {name} 4.0 International") for key, name in CREATIVE_COMMONS),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def _shingles(n_words: int) -> Column:
    """Hashes of the shingles of ``n_words`` words in a row's ``words``, in order."""
    starts = F.when(F.size("words") >= n_words, F.sequence(F.lit(0), F.size("words") - n_words))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(n_words)]),
    )


def _with_words(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with ``words``: letters and digits of ``text`` in lower case.

    Words get a column of their own, since an expression used inside a lambda
    would be computed again for every element.
    """
    return texts.withColumn("words", F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), ""))


def _bands() -> Column:
    """The MinHash bands of the two-shingle windows that a row's ``shingles`` are cut into."""

    def of_window(i: Column) -> Column:
        pair = (F.get("shingles", i), F.get("shingles", i + 1))  # least() skips a missing second one
        return F.array(*[F.least(*[s.bitwiseXOR(F.lit(mask).cast("long")) for s in pair]) for mask in MASKS])

    starts = F.when(F.size("shingles") > 0, F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(2)))
    return F.flatten(F.transform(F.coalesce(starts, F.array().cast("array<int>")), of_window))


def _longs(values: Iterable[int]) -> Column:
    """A constant array, sent as one literal."""
    text = ",".join(map(str, sorted(values)))
    return (F.split(F.lit(text), ",") if text else F.array()).cast("array<bigint>")


def _notice_bands(row: Row) -> set[int]:
    """The bands of a notice, each of whose shingles is a window."""
    return {shingle ^ mask for shingle in row["shingles"] for mask in MASKS}


def _least_contained(row: Row, known: list[Row]) -> float:
    """How many shingles of the notice ``row`` a text needs: all, if another license has half of them in one of its own."""
    own = set(row["shingles"])
    alike = any(2 * len(own.intersection(other["shingles"])) >= len(own) for other in known if other["license"] != row["license"])
    return len(own) if alike else CONTAINED * len(own)


def license_notices(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``(license, notice, n_words, shingles)``: the known notices with their shingles of ``n_words`` words."""
    table = _with_words(spark.createDataFrame(list(notices), "license string, notice string"), "notice")
    shingles = F.coalesce(*[F.when(F.size("words") == n, _shingles(n)) for n in range(1, SHINGLE)], _shingles(SHINGLE))
    return table.select("license", "notice", F.least(F.size("words"), F.lit(SHINGLE)).alias("n_words"), shingles.alias("shingles"))


def find_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``(doc_id, licenses, n_notices)`` for every document: the distinct licenses named, sorted.

    ``notices`` is a small table of :func:`license_notices`; it travels to every task inside the plan.
    """
    known = notices.where("n_words > 0").select("license", "n_words", "shingles").collect()
    long = [row for row in known if row["n_words"] == SHINGLE]
    short = [row for row in known if row["n_words"] < SHINGLE]
    # Of the short shingles, only those that are a notice are kept.
    held = [
        F.array_intersect(_shingles(n), _longs({row["shingles"][0] for row in short if row["n_words"] == n}))
        for n in sorted({row["n_words"] for row in short})
    ]
    shingled = _with_words(docs.select("doc_id", "text"), "text").select(
        "doc_id", _shingles(SHINGLE).alias("shingles"), F.concat(_longs(()), *held).alias("short")
    )
    every_band = _longs(set().union(*map(_notice_bands, long)))
    banded = shingled.withColumn("hits", F.array_intersect(_bands(), every_band))

    def named_by(row: Row, shingles: str) -> Column:
        """The license of the notice ``row`` where it is contained in a text's ``shingles``."""
        contained = F.size(F.array_intersect(shingles, _longs(row["shingles"]))) >= _least_contained(row, known)
        return F.when(contained, F.lit(row["license"]))

    def licenses_of(found: list[Column]) -> Column:
        return F.array_compact(F.array(*found).cast("array<string>"))

    retrieved = [F.when(F.arrays_overlap("hits", _longs(_notice_bands(row))), named_by(row, "shingles")) for row in long]
    nothing = F.array().cast("array<string>")
    named = F.concat(
        F.when(F.size("hits") > 0, licenses_of(retrieved)).otherwise(nothing),
        licenses_of([named_by(row, "short") for row in short]),
    )
    return banded.select("doc_id", named.alias("named")).select(
        "doc_id", F.array_sort(F.array_distinct("named")).alias("licenses"), F.size("named").cast("long").alias("n_notices")
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return find_licenses(read_table(spark, base_dir, "documents"), license_notices(spark))
