import random
from collections import Counter

import numpy as np

from quadro.llm.near_duplicates import keep_first_of_each_class, near_duplicate_classes, throw_darts, unit_cells
from quadro.llm.common import connected

SCHEMA = "doc_id long, text string, label string, band int"


def similarity(a, b):
    grams = lambda t: (lambda w: Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))))((t or "").lower().split())
    x, y = grams(a), grams(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def brute_force(rows):
    label = {i: i for i, _ in rows}
    with_words = [(i, t) for i, t in rows if (t or "").split()]
    links = [(a, b) for a, s in with_words for b, t in with_words if a < b and similarity(s, t) >= 0.8]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_signature_agreement_estimates_weighted_jaccard():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 600).astype(np.uint64)
    b = np.concatenate([a[:400], a[:50], rng.integers(0, 2**63, 100).astype(np.uint64)])
    cells = [unit_cells(a), unit_cells(b)]
    ranks = throw_darts(np.concatenate(cells), np.repeat([0, 1], [len(a), len(b)]), 2, 4000)
    assert np.isfinite(ranks).all()
    true = 400 / (600 + 550 - 400)
    assert abs((ranks[0] == ranks[1]).mean() - true) < 0.04


def test_classes_equal_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows, n = [], 0
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 60, 150]))]
        for edits in (0, 0, 1, 2, 3, 8, 30):
            t = list(base)
            for _ in range(edits):
                t[rng.randrange(len(t))] = word()
            rows.append((n, " ".join(t)))
            n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "word"), (n + 4, "WORD"), (n + 5, "x y " * 3000), (n + 6, "x y " * 3100)]
    df = spark.createDataFrame([(i, t, "z", 1) for i, t in rows] + [(None, "word", "z", 1), (0, rows[0][1], "again", 2)], SCHEMA)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()}
    assert got == brute_force(rows)
    kept = keep_first_of_each_class(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {None} | {i for i, c in got.items() if i == c}


def test_large_group_of_near_copies_stays_linear(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(base[:i % 70] + [f"n{i}"] + base[i % 70 + 1 :]), "", 0) for i in range(1500)]
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 1500 and {r["class_id"] for r in got} == {0}
    assert sum(r["n_links"] for r in got) < 20 * 1500


def test_large_group_around_the_limit_equals_brute_force(spark):
    rng = random.Random(5)
    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(500):
        text = list(base)
        for place in rng.sample(range(200), rng.randrange(1, 9)):
            text[place] = f"n{i}x{place}"
        rows.append((i, " ".join(text)))
    grams = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for _, t in rows for w in [t.split()]]
    links = [(a, b) for a, x in enumerate(grams) for b in range(a) if len(x & grams[b]) >= 0.8 * len(x | grams[b])]
    label = list(range(500))
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = near_duplicate_classes(spark.createDataFrame([(i, t, "", 0) for i, t in rows], SCHEMA)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(label))
    assert 20 < len(set(label)) < 480


def test_empty_table_and_long_chain(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    assert {(r["node"], r["label"]) for r in connected(chain).collect()} == {(i, 0) for i in range(61)}
