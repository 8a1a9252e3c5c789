"""Notices are found whole, changed a little, in long texts and more than once; near relatives are told apart."""

import random

import pytest

from vitrine.llm.license_scan import Scanner, scan_licences
from vitrine.llm.license_texts import NOTICES


@pytest.fixture(scope="module")
def filler():
    rng = random.Random(1)
    return lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_each_notice_is_found_where_it_is(number, filler):
    licence, notice = NOTICES[number]
    before = filler(200) + "\n"
    found = Scanner(NOTICES, 0.8).scan(before + notice + "\n" + filler(100))
    assert [(f[0], f[2]) for f in found] == [(licence, 1.0)]
    start, end = found[0][3:]
    assert start == len(before) and notice.rstrip(".)/").endswith((before + notice)[start:end][-9:])


def test_changed_notices_need_most_of_their_words(filler):
    rng = random.Random(2)
    words = NOTICES[2][1].split()
    for share, expected in ((0.1, ["MIT"]), (0.5, [])):
        changed = [filler(1) if rng.random() < share else w for w in words]
        assert [f[0] for f in Scanner(NOTICES, 0.8).scan(" ".join([filler(50), *changed, filler(50)]))] == expected


@pytest.mark.parametrize(
    "text, licence",
    [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("Licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("Licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        ("This work is licensed under the GNU Affero General Public License, version 3.0.", "AGPL-3.0"),
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
        ("Released under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
        ("This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.", "CC-BY-SA-3.0"),
        ("Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0.", "CC-BY-SA-4.0 CC-BY-4.0"),
        ("SPDX-License-Identifier: LGPL-3.0-or-later", "LGPL-3.0"),
        ("Released under the BSD 2-Clause License.", "BSD-2-Clause"),
        ("Licensed under the Sample License.", ""),
    ],
)
def test_relatives_are_told_apart(text, licence, filler):
    found = Scanner(NOTICES, 0.8).scan(f"{filler(20)} {text} {filler(20)}")
    assert " ".join(f[0] for f in found) == licence


@pytest.mark.parametrize(
    "text, count",
    [
        ("Released under the MIT License.\nReleased under the MIT License.", 2),
        ("Licensed under an MIT License.\nLicensed under the MIT License.\nLicensed under the MIT License.", 3),
        ("Licensed under an MIT License", 1),
    ],
)
def test_short_notices_are_found_each(text, count, filler):
    for before in range(20):
        found = Scanner(NOTICES, 0.8).scan(f"{filler(before)} {text} {filler(9)}")
        assert [f[0] for f in found] == ["MIT"] * count


def test_headers_of_the_gnu_licences_are_told_apart():
    headers = [(licence, text) for licence, text in NOTICES if text.startswith("This") and "WARRANTY" in text]
    assert {licence for licence, _ in headers} == {"GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"}
    for licence, text in headers:
        changed = text.replace("it will be useful", "somebody needs it")
        assert [f[0] for f in Scanner(NOTICES, 0.8).scan(changed)] == [licence]
        others = [h for h in headers if h[0] != licence]
        assert Scanner(others, 0.8).scan(changed) == []


def test_table_with_repeats_nulls_and_long_texts(spark, filler):
    text = f"{filler(30)} {NOTICES[0][1]} {filler(40)} {NOTICES[3][1]} {filler(5)} {NOTICES[0][1]}"
    rows = [(1, text), (1, text), (2, None), (3, ""), (4, "license"), (None, NOTICES[12][1]), (5, filler(100_000) + NOTICES[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as licence")
    got = sorted((str(r["doc_id"]), r["licence"]) for r in scan_licences(docs, NOTICES).collect())
    assert got == sorted([("1", "MIT")] * 4 + [("1", "Apache-2.0")] * 2 + [("None", "CC-BY-NC-4.0"), ("5", "GPL-3.0")])
    assert scan_licences(docs.limit(0), NOTICES).count() == 0
