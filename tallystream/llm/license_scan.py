"""Licence statements in texts, found by likeness to templates.

Texts and templates are lower-cased and reduced to letters and digits. A window of each
template's length slides over the whole text, and both are compared by the Dice coefficient
of their word pairs, counted as often as they occur. A window can only reach the threshold
with a certain number of the template's pairs, so a text meets only the templates of which it
holds enough, and only where enough stand close together. All of it is built-in column
expressions on the document's own row; nothing is shuffled but what was found.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statements by which texts name their licence, and the notices of common licences.
TEMPLATES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL", "GNU Lesser General Public License"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL", "GNU General Public License"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def _pairs(text: str) -> list[str]:
    words = re.findall("[a-z0-9]+", text.lower())
    return [" ".join(pair) for pair in zip(words, words[1:])]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _windows(template: Column, hits: Column, n_pairs: Column) -> Column:
    """Windows that hold enough of the template's pairs, with their Dice coefficient."""
    length, need = template.length, template.need

    def compared(own: Column, i: Column) -> Column:
        start = own[i].at
        size = F.least(length, n_pairs - start)

        def dice(window: Column) -> Column:
            common = F.aggregate(
                template.pairs,
                F.lit(0),
                lambda sum_, p: sum_
                + F.least(p.n, F.size(F.filter(window, lambda hit: hit.pair == p.pair))),
            )
            return 2 * common / (size + length)

        within = F.filter(F.slice(own, i + 1, length), lambda hit: hit.at < start + length)
        return F.struct(
            _with(within, dice).alias("dice"),
            size.alias("size"),
            template.license.alias("license"),
            start.alias("start"),
        )

    def close_together(own: Column) -> Column:
        firsts = F.when(F.size(own) >= need, F.sequence(F.lit(0), F.size(own) - need))
        near = F.filter(firsts, lambda i: own[i + need - 1].at - own[i].at < length)
        return F.coalesce(F.transform(near, lambda i: compared(own, i)), F.array())

    own = F.filter(hits, lambda hit: F.exists(template.pairs, lambda p: p.pair == hit.pair))
    return _with(own, close_together)


def _best(windows: Column) -> Column:
    """The windows that overlap no better one: more alike, then longer, then first by name."""

    def order(w: Column) -> Column:
        return F.struct(-w.dice, -w.size, w.license, w.start)

    def beaten(w: Column) -> Column:
        return F.exists(
            windows,
            lambda other: (other.start <= w.start + w.size)
            & (w.start <= other.start + other.size)
            & (order(other) < order(w)),
        )

    return F.filter(windows, lambda w: ~beaten(w))


def find_licenses(docs: DataFrame, templates=TEMPLATES, least: float = 0.8) -> DataFrame:
    """``doc_id, license, dice, passages`` for each licence that a document states.

    A passage is a window of words, as long as a template or cut at the end of the text, whose
    coefficient is at least ``least`` and that shares no word with a better one. ``dice`` is
    the licence's best coefficient, ``passages`` its number of passages. Documents without
    a match, null and empty texts give no row. Rows that share a ``doc_id`` are counted
    together. Other columns are not read. Templates need two words or more.
    """
    known = []
    for license_, template in templates:
        pairs = _pairs(template)
        # Even a window that the text's end cuts short needs so many of the pairs.
        need = ceil(len(pairs) * least / (2 - least) - 1e-9)
        known.append((license_, len(pairs), need, list(Counter(pairs).items())))
    known_pairs = sorted({pair for *_, pairs in known for pair, _ in pairs})
    schema = (
        "array<struct<license:string, length:int, need:int, pairs:array<struct<pair:string, n:int>>>>"
    )
    written = json.dumps(
        [
            {"license": a, "length": b, "need": c, "pairs": [{"pair": p, "n": n} for p, n in d]}
            for a, b, c, d in known
        ]
    )

    words = F.split(F.trim(F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " ")), " ")
    pairs = F.zip_with(
        "words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    hits = F.filter(
        F.transform(pairs, lambda pair, at: F.struct(at.alias("at"), pair.alias("pair"))),
        lambda hit: hit.pair.isin(known_pairs),
    )
    possible = F.filter(
        F.from_json(F.lit(written), schema), lambda template: F.size("hits") >= template.need
    )
    windows = F.flatten(
        F.transform(possible, lambda template: _windows(template, F.col("hits"), F.col("n_pairs")))
    )
    # An inner explode would make the optimizer compute the windows a second time, to filter.
    return (
        docs.select("doc_id", words.alias("words"))
        .select("doc_id", (F.size("words") - 1).alias("n_pairs"), hits.alias("hits"))
        .select("doc_id", F.filter(windows, lambda w: w.dice >= least).alias("windows"))
        .select("doc_id", F.explode_outer(_best(F.col("windows"))).alias("found"))
        .where("found is not null")
        .groupBy("doc_id", F.col("found.license").alias("license"))
        .agg(F.max("found.dice").alias("dice"), F.count("*").alias("passages"))
    )
