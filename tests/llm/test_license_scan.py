import random
import re

import pytest

from quadro.llm.license_scan import licence_family, read_expression, scan_licenses

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for p, label in BASE.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_notices_equal_a_plain_version(spark):
    rng = random.Random(4)
    parts = ["MIT", "mit", "License", "license,", "Apache", "\n", " ", "general", "Public", "GNU", "é", "licensé", "x1", "-", "\0", "İ", "ſ"]
    texts = [None, "", "  ", "MIT License", "MIT\nLicense. Apache license", "mit license license", "xmit license", "mit licenses", "mit license " * 20000]
    texts += [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    df = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = [tuple(r)[:6] for r in scan_licenses(df).collect()]
    assert sorted(got, key=str) == sorted([(i // 2, *plain(t)) for i, t in enumerate(texts)], key=str)
    assert scan_licenses(df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("MIT", {"mit"}, 0.2),
        ("GPL-3.0-or-later OR MIT */", {"gpl", "mit"}, 0.2),
        ("GPL-3.0+ AND MIT", {"gpl", "mit"}, 0.7),
        ("MIT OR GPL-2.0 AND AGPL-3.0", {"gpl", "mit", "agpl"}, 0.2),
        ("(MIT OR GPL-2.0) AND AGPL-3.0", {"gpl", "mit", "agpl"}, 0.8),
        ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.5),
        ("GPL-2.0 AND (MIT OR Apache-2.0", {"gpl", "mit", "apache"}, 0.7),
        ("MIT and see the file", {"mit"}, 0.2),
        ("MIT AND (", {"mit"}, 0.2),
        ("MIT) OR GPL-2.0", {"mit"}, 0.2),
        ("((MIT))", {"mit"}, 0.2),
        ("LicenseRef-own OR AGPL-3.0", {"licenseref-own", "agpl"}, 0.6),
    ],
)
def test_expressions(text, labels, score):
    assert read_expression(text.encode()) == (labels, score)


@pytest.mark.parametrize("text", ["", "OR MIT", "()", "see below", ") MIT", "é"])
def test_no_expression(text):
    assert read_expression(text.encode()) is None


def test_own_labels_and_score(spark):
    texts = {
        0: ("# SPDX-License-Identifier: Apache-2.0 OR GPL-2.0\ncode", "apache,gpl", 0.2),
        1: ("the GNU Lesser General Public License", "gpl,lgpl", 0.5),
        2: ("Licensed under CC BY-NC 4.0.", "cc-by-nc", 0.9),
        3: ("SPDX license identifier without a value", "", 0.0),
        4: ("é SPDX-License-Identifier: MIT\nSPDX-License-Identifier: ISC\nAll rights reserved.", "isc,mit,proprietary", 1.0),
        5: ("nothing here", "", 0.0),
    }
    df = spark.createDataFrame([(i, t) for i, (t, *_) in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(df).collect()} == {i: (b, c) for i, (_, b, c) in texts.items()}


def test_families():
    assert [licence_family(x) for x in ("BSD-3-Clause", "GPL-3.0+", "CC0-1.0", "CC-BY-NC-4.0", "Unlicense")] == ["bsd", "gpl", "cc0", "cc-by-nc", "unlicense"]
