"""Find license notices in whole texts by patience alignment with templates.

Places to look at are where a template's rarest word occurs. Around each, words that are
unique in both the text and the template anchor the alignment; the longest increasing
subsequence of the anchors is kept, and the gaps between them are aligned in the same way.
The share of the template's words that are aligned is its coverage. Words that tell licenses
apart, such as version numbers, must all be aligned, with no other such word between them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from basketry.llm.batches import pieces
from basketry.llm.decontamination import normal_words

#: The name of a notice that grants nothing.
RESERVED = "All-Rights-Reserved"


def gnu_notices(kind: str, version: str) -> tuple[str, str]:
    """The short and the long notice of a GNU license."""
    return (
        f"This work is licensed under the GNU {kind} License, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}"
        f" License as published by the Free Software Foundation, either version {version} of the License, or (at your"
        " option) any later version.",
    )


#: Creative Commons licenses: the parts of their short names, and of their long ones.
CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def cc_notices(version: str, region: str) -> dict[str, tuple[str, str]]:
    """The short and the long notice of each Creative Commons license of a version."""
    return {
        f"CC-{short}-{version}": (
            f"Licensed under CC {short} {version}.",
            f"This work is licensed under a Creative Commons {long} {version} {region} License.",
        )
        for short, long in CC_KINDS.items()
    }


#: Notices of common licenses: a name, and texts that state it.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "GPL-2.0": gnu_notices("General Public", "2"),
    "GPL-3.0": gnu_notices("General Public", "3"),
    "LGPL-2.0": gnu_notices("Library General Public", "2"),
    "LGPL-2.1": gnu_notices("Lesser General Public", "2.1"),
    "LGPL-3.0": gnu_notices("Lesser General Public", "3"),
    "AGPL-3.0": gnu_notices("Affero General Public", "3"),
    **cc_notices("4.0", "International"),
    **cc_notices("3.0", "Unported"),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice,"
        " this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the"
        " above copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
        " other materials provided with the distribution.",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice,"
        " this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the"
        " above copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
        " other materials provided with the distribution. Neither the name of the copyright holder nor the names of"
        " its contributors may be used to endorse or promote products derived from this software without specific"
        " prior written permission.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
}

#: All texts to look for. Source files often name a license by its identifier alone.
TEMPLATES = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in NOTICES.items()}
TEMPLATES[RESERVED] = ("All rights reserved.",)

#: Words that tell licenses with similar notices apart.
TELLING = frozenset(
    b"0 1 2 3 4 5 apache mozilla eclipse gnu lesser library affero cc creative nc noncommercial sa sharealike nd"
    b" noderivatives noderivs".split()
)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first value, whose second values increase."""
    tails: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (_, second) in enumerate(pairs):
        at = bisect_left(tails, second)
        tails[at : at + 1] = [second]
        piles[at : at + 1] = [k]
        before.append(piles[at - 1] if at else -1)
    chain, k = [], piles[-1] if piles else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Aligned positions (in text, in template), in order."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        places = {w: k for k, w in enumerate(template[c:d], c) if in_template[w] == 1}
        anchors = increasing([(k, places[w]) for k, w in enumerate(text[a:b], a) if in_text[w] == 1 and w in places])
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges[:-1], edges[1:], strict=True)]
    return sorted(found)


def same_license(text: list[bytes], template: list[bytes], pairs: list[tuple[int, int]]) -> bool:
    """Whether all telling words of the template are aligned and the text has no other between them."""
    told = [i for i, j in pairs if template[j] in TELLING]
    if len(told) < sum(w in TELLING for w in template):
        return False
    return not told or sum(w in TELLING for w in text[told[0] : told[-1] + 1]) == len(told)


def notices(text: str | None, templates: list[tuple[str, list[bytes]]], coverage: float) -> list[dict]:
    """Notices in a text, in order: license, coverage, and positions of the first and last word."""
    words = normal_words(text)
    counts = Counter(words)
    found = []
    for name, template in templates:
        if sum(w in counts for w in template) < coverage * len(template):
            continue
        rare = sorted(set(template), key=lambda w: (counts[w], w))
        # So many of the template's words may be missing that one of the others must be there.
        missing = int(len(template) * (1 - coverage))
        seeds = [w for w in rare if counts[w]][: missing + 1]
        more, end = len(template) // 4, 0
        reach = len(template) + more
        # Where a notice around a seed begins at the earliest and ends at the latest, from the seed.
        around = {w: (template[::-1].index(w) + 1 - reach, reach - template.index(w)) for w in seeds}
        for at in (k for k, w in enumerate(words) if w in around):
            if at < end:
                continue
            before, after = around[words[at]]
            begin = max(end, at + before)
            near = words[begin : at + after]
            pairs = align(near, template)
            if len(pairs) >= coverage * len(template) and same_license(near, template, pairs):
                first, last = begin + pairs[0][0], begin + pairs[-1][0]
                if last - first <= reach:
                    found.append((len(pairs) / len(template), len(pairs), first, last, name))
                    end = last + 1
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda n: (-n[1], -n[0], n[2], n[4])):
        if all(notice[3] < k[2] or notice[2] > k[3] for k in kept):
            kept.append(notice)
    kept.sort(key=lambda n: n[2])
    return [{"license": n[4], "coverage": n[0], "first": n[2], "last": n[3]} for n in kept]


def _scan(
    batches: Iterator[pa.RecordBatch], text_index: int, templates: list[tuple[str, list[bytes]]], coverage: float
) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first", pa.int64()), ("last", pa.int64())]))
    for piece in pieces(batches, text_index):
        found = pa.array([notices(t, templates, coverage) for t in piece.column(text_index).to_pylist()], kind)
        yield pa.RecordBatch.from_arrays([*piece.columns, found], [*piece.schema.names, "notices"])


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    coverage: float = 0.85,
    text_column: str = "text",
) -> DataFrame:
    """All columns of ``docs`` and ``notices``: the license notices in each text, in order.

    A notice has its ``license``, the ``coverage`` of the template (at least the one asked
    for) and the positions of its ``first`` and ``last`` word. Of notices that overlap, the one
    with the most aligned words stays, then the one with the best coverage. A null or empty text has
    none. A ``notices`` column is replaced. Repeated rows are kept; an empty table gives an
    empty result.
    """
    docs = docs.drop("notices")
    words = [(name, normal_words(text)) for name, texts in templates.items() for text in texts]
    notice = [StructField("license", StringType()), StructField("coverage", DoubleType())]
    notice += [StructField("first", LongType()), StructField("last", LongType())]
    schema = StructType([*docs.schema.fields, StructField("notices", ArrayType(StructType(notice)))])
    work = partial(_scan, text_index=docs.columns.index(text_column), templates=words, coverage=coverage)
    return docs.mapInArrow(work, schema)
