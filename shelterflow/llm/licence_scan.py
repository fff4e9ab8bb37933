"""Find licence texts and notices in documents by comparing word pairs.

Each line of a document, each paragraph and the whole text are compared with licence
templates. Both are normalised to lower-case words, and the similarity is the Dice
coefficient of their sets of word pairs: twice the common pairs over all pairs. A
template can only reach the threshold if its number of pairs is near enough, so the
others are left out before any pair is compared.

A notice can also stand among other words. Where a word pair from the beginning of a
template occurs, the words from there on are compared with that template: as many as it
has, those up to its last word pair, and those up to the end of the sentence.

Versions of a licence differ in few words, so each compared part counts only for the
licence most like it. A part that is equally like several, such as a line that ends
before the version, counts for them only if no other part tells which one it is.

Every part that is similar to a template holds a word pair from its beginning, so texts
without any such pair are not compared at all.

Everything is one pass over the documents without a shuffle. Null and empty texts have
no licence, as have templates of fewer than two words. Repeated rows each get their
result.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {} General Public License as published by the Free Software Foundation, either version
    {} of the License, or (at your option) any later version."""

#: Short notices and licence texts, by name. Several entries may share a licence. BSD is
#: what all its versions have in common.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation;
        either version 2 of the License, or (at your option) any later version."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version."""),
    ("AGPL-3.0", GNU.format("Affero", "3")),
    ("LGPL-3.0", GNU.format("Lesser", "3")),
    ("LGPL-2.1", GNU.format("Lesser", "2.1")),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:"""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior
        written permission."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies."""),
    ("CC0-1.0", "To the extent possible under law, all copyright has been waived under CC0 1.0."),
    ("Proprietary", "All rights reserved."),
]
NOTICES += [(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.")
            for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
            for version in ("2.0", "2.5", "3.0", "4.0")]
#: The notices, and for each licence the line that names it by its identifier.
TEMPLATES = NOTICES + [(name, f"SPDX-License-Identifier: {name}")
                       for name in dict.fromkeys([*dict(NOTICES), "BSD-2-Clause"])
                       if name not in ("BSD", "Proprietary")]

DICE = 0.8

GAP = r"[^\p{L}\p{N}_]+"
#: Pairs of these words are too frequent to look for.
FREQUENT = frozenset("a and any as by in is it of on or that the this to you".split())


def word_pairs(text: str) -> set[str]:
    words = re.findall(r"\w+", text.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def first_pairs(text: str, dice: float) -> list[str]:
    """Word pairs of a template, in order, of which any text similar enough has one."""
    words = re.findall(r"\w+", text.lower())
    pairs = list(dict.fromkeys(zip(words, words[1:])))
    spare = len(pairs) - math.ceil(len(pairs) * dice / (2 - dice))
    rare = [p for p in pairs if not FREQUENT.issuperset(p)] or pairs
    return [" ".join(p) for p in rare[:spare + 1]]


def windows(text: F.Column, starts: set[str], words: int) -> F.Column:
    """The text from each of the word pairs on, up to a number of words; windows overlap."""
    seconds: dict[str, list[str]] = {}
    for start in sorted(starts):
        first, second = start.split(" ")
        seconds.setdefault(first, []).append(second)
    pairs = "|".join(f"{first}{GAP}(?:{'|'.join(then)})" for first, then in seconds.items())
    return F.regexp_extract_all(text, F.lit(
        rf"(?<![\p{{L}}\p{{N}}_])(?=((?:{pairs})(?![\p{{L}}\p{{N}}_])"
        rf"(?:[^\p{{L}}\p{{N}}_]++[\p{{L}}\p{{N}}_]++){{0,{words - 2}}}+[.!?]*+))"), F.lit(1))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, text: str = "text",
         dice: float = DICE) -> DataFrame:
    """The documents with ``licences``, an array of (licence, dice), best match of each licence.

    An existing column of that name is replaced.
    """
    pairs = [(name, sorted(word_pairs(t)), first_pairs(t, dice), re.findall(r"\w+", t.lower()))
             for name, t in templates if word_pairs(t)]
    known = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(len(p)).alias("size"),
                               F.array(*map(F.lit, p)).alias("pairs"),
                               F.array(*map(F.lit, starts)).alias("starts"),
                               F.lit(len(words) - 1).alias("length"),
                               F.lit(" ".join(words[-2:])).alias("last"))
                      for name, p, starts, words in pairs])
    # Equal sets have a coefficient of 1; sets of sizes n < m reach 2n / (n + m) at most.
    reach = (2 - dice) / dice
    fewest = min(len(p) for _, p, *_ in pairs) / reach
    # A text repeats pairs at times, so it may have more words than distinct pairs.
    most = 2 * max(len(p) for _, p, *_ in pairs) * reach + 1

    longest = int(reach * max(len(words) for *_, words in pairs)) + 1
    lower = F.lower(F.coalesce(text, F.lit("")))
    begun = F.array_distinct(windows(lower, {p for _, _, starts, _ in pairs for p in starts}, longest))
    plain = F.regexp_replace("lower", r"[^\p{L}\p{N}_\n]+", " ")
    parts = F.concat(F.split(plain, "\n"), F.split(plain, r"\n\s*\n"), F.array(plain))
    # Texts with more spaces than a template's match can have are not split into words.
    words = F.transform(
        F.array_distinct(F.filter(
            parts, lambda p: F.length(F.substring_index(p, " ", int(most) + 1)) == F.length(p))),
        lambda p: F.split(F.trim(F.translate(p, "\n", " ")), " +"))
    close = F.filter(words, lambda w: (F.size(w) > fewest) & (F.size(w) <= most))

    def paired(w: F.Column) -> F.Column:
        return F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)),
                          lambda a, b: F.concat_ws(" ", a, b))

    def similar(own: F.Column, t: F.Column) -> F.Column:
        return 2 * F.size(F.array_intersect(own, t["pairs"])) / (F.size(own) + t["size"])

    def compared(own: F.Column) -> F.Column:
        candidates = F.filter(known, lambda t: (t["size"] <= reach * F.size(own))
                              & (F.size(own) <= reach * t["size"]))
        return F.transform(candidates, lambda t: F.struct(
            t["licence"].alias("licence"), similar(own, t).alias("dice")))

    def split(window: F.Column) -> F.Column:
        return F.split(F.trim(F.regexp_replace(window, GAP, " ")), " ")

    def compared_from_start(window: F.Column) -> F.Column:
        candidates = F.filter(known, lambda t: F.array_contains(t["starts"], window["pairs"][0]))
        return F.transform(candidates, lambda t: F.struct(
            t["licence"].alias("licence"),
            F.array_max(F.transform(
                F.array(t["length"], F.array_position(window["pairs"], t["last"]).cast("int"),
                        window["sentence"]),
                lambda n: similar(F.array_distinct(F.slice(window["pairs"], 1, n)), t)))
            .alias("dice")))

    starting = F.transform(
        "begun", lambda w: F.struct(
            paired(split(w)).alias("pairs"),
            (F.size(split(F.split(w, r"[.!?]+(?:\s|$)", 2)[0])) - 1).alias("sentence")))
    matches = F.transform(
        F.concat(F.transform(F.transform(close, lambda w: F.array_distinct(paired(w))), compared),
                 F.transform(starting, compared_from_start)),
        lambda part: F.filter(part, lambda m: m["dice"] >= dice))
    matches = F.transform(F.filter(matches, lambda part: F.size(part) > 0), lambda part: F.filter(
        part, lambda m: m["dice"] == F.array_max(F.transform(part, lambda o: o["dice"]))))

    def licences(part: F.Column) -> F.Column:
        return F.array_distinct(F.transform(part, lambda m: m["licence"]))

    certain = F.flatten(F.filter(F.transform("matches", licences), lambda names: F.size(names) == 1))
    found = F.flatten(F.filter("matches", lambda part: (F.size(licences(part)) == 1)
                               | ~F.arrays_overlap(licences(part), "certain")))
    names = F.array_sort(F.array_distinct(F.transform("found", lambda m: m["licence"])))
    best = F.transform(names, lambda n: F.struct(n.alias("licence"), F.array_max(F.transform(
        F.filter("found", lambda m: m["licence"] == n), lambda m: m["dice"])).alias("dice")))
    none = F.array().cast("array<struct<licence: string, dice: double>>")
    others = [c for c in docs.columns if c.lower() != "licences"]
    return (docs.select(F.struct(*others).alias("document"), lower.alias("lower"),
                        begun.alias("begun"))
            .select("document", F.when(F.size("begun") > 0, matches).alias("matches"))
            .select("document", "matches", certain.alias("certain"))
            .select("document", found.alias("found"))
            .select("document.*", F.coalesce(best, none).alias("licences")))
