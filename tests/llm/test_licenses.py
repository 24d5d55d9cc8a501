"""License notices in texts made up for the test."""

from __future__ import annotations

import random

from basketry.llm.decontamination import normal_words
from basketry.llm.licenses import TEMPLATES, align, find_licenses, increasing, notices
from basketry.llm.queries import license_notices

FILLER = "the work of a notice under which words may be used and copied "


def test_exact_edited_and_absent_notices(spark):
    mit = TEMPLATES["MIT"][1]
    words = mit.split()
    words[10:12] = ["changed"]
    words.insert(40, "extra")
    rows = [
        (1, FILLER * 50 + "\n// released under\n * the MIT license. " + FILLER * 50, ["MIT"]),
        (2, FILLER * 9 + " ".join(words) + FILLER, ["MIT"]),
        (3, TEMPLATES["Apache-2.0"][0] + FILLER * 3 + TEMPLATES["CC-BY-NC-4.0"][0] * 2, ["Apache-2.0"] + ["CC-BY-NC-4.0"] * 2),
        (4, FILLER * 100, []), (5, None, []), (6, "", []), (6, "", []), (7, "Licensed under the Foo License.", []),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").selectExpr("*", "1 notices")
    got = sorted((r.doc_id, [n.license for n in r.notices]) for r in find_licenses(df).collect())
    assert got == [(k, names) for k, _, names in rows]
    assert find_licenses(df.limit(0)).count() == 0


def found(text):
    templates = [(name, normal_words(t)) for name, texts in TEMPLATES.items() for t in texts]
    return [n["license"] for n in notices(text, templates, 0.85)]


def test_a_missing_or_extra_word_that_names_the_license_counts():
    assert "CC-BY-NC-4.0" not in found("Licensed under CC BY 4.0.")
    assert "GPL-3.0" not in found("This work is licensed under the GNU General Public License, version 2.")
    long = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    assert "CC-BY-4.0" not in found(long.format("-ShareAlike"))
    assert found(long.format("")) == ["CC-BY-4.0"] and found(long.format("-NonCommercial")) == ["CC-BY-NC-4.0"]
    assert "Apache-2.0" not in found("Licensed under the Eclipse License, Version 2.0.")
    assert found("This has 2 parts. " + TEMPLATES["GPL-3.0"][0] + " It has 4 pages.") == ["GPL-3.0"]


def test_every_template_is_found_as_its_own_license():
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert found(f"{FILLER}. {text} {FILLER}") == [name]
    assert found("(c) A. Writer. All rights reserved.") == ["All-Rights-Reserved"]
    assert found("Licensed under CC BY 4.0.") == ["CC-BY-4.0"]
    assert found("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]


def test_a_license_counts_before_reserved_rights(spark, tmp_path):
    rows = [(1, "All rights reserved. " + TEMPLATES["BSD-3-Clause"][0]), (2, "All rights reserved."), (3, "none")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.license for r in license_notices(spark, str(tmp_path)).collect()}
    assert got == {1: "BSD-3-Clause", 2: "All-Rights-Reserved", 3: None}


def test_alignment_increases_and_matches():
    pick = random.Random(8)
    for _ in range(200):
        a, b = ([b"%d" % pick.randrange(30) for _ in range(pick.randrange(40))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))
        assert len(align(a, a)) == len(a)


def test_longest_increasing_subsequence():
    pairs = list(enumerate([5, 1, 4, 2, 3, 9, 0, 7, 8]))
    assert [s for _, s in increasing(pairs)] == [1, 2, 3, 7, 8]
    assert increasing([]) == []


def test_common_short_notices():
    assert found("Licensed under the MIT License.") == found("// SPDX-License-Identifier: MIT") == ["MIT"]
    assert found("# SPDX-License-Identifier: GPL-2.0-or-later") == ["GPL-2.0"]
    assert found("This work is licensed under CC BY-SA 3.0.") == ["CC-BY-SA-3.0"]
    assert found("CC0 1.0 Universal") == ["CC0-1.0"]
