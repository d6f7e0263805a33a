import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quadro.llm import language_model as lm

HELD_OUT = "crc32(cast(doc_id as string)) % 10 = 0"


def tokens(text):
    return [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["\n"]


def check_base(rows, got):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    n = sum(counts.values())
    want = []
    for i, text in rows:
        own = tokens(text)
        score = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (len(counts) + 1))) for t in own)
        want.append((i or -1, held(i), len(own), sum(counts[t] > 0 for t in own), n, round(score, 3)))
    assert sorted(want) == sorted((r["doc_id"] or -1, r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 3)) for r in got)


def test_base_scores_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 1100)
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"W{j}" for j in rng.zipf(1.3, 40) % 4000)) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " \n"), (10, "È É É"), (10, "È É É"), (None, "w1 W2 unseen")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    check_base(rows, lm.language_scores(df, HELD_OUT).collect())
    assert lm.language_scores(df.limit(0), HELD_OUT).collect() == []


def test_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 2000)
    rng = np.random.default_rng(2)
    counts = {f"w{i}".encode(): int(n) for i, n in enumerate(rng.integers(1, 50, 1500))}
    vocabulary = lm.build_vocabulary(spark.createDataFrame(list(counts.items()), "word binary, n long"))
    weights = lm.Weights(rng.normal(0, 1, len(lm.Weights().flat)).astype(np.float32))
    start = len(vocabulary.word_class) - 1
    codes = np.array([x for c in range(len(vocabulary.codes)) for x in (5, 9, c)])  # every word after the same two
    at = np.arange(2, len(codes), 3)
    _, classes, head, _, words = lm.predict(weights, vocabulary, codes, at)
    target = vocabulary.word_class[codes[at]]
    p = classes[np.arange(len(at)), target].astype(float)
    p[head] *= words[np.arange(len(head)), vocabulary.word_slot[codes[at[head]]]]
    tail = target >= lm.HEAD_CLASSES
    p[tail] *= (vocabulary.counts[codes[at[tail]]] + 0.1) / vocabulary.tail_mass[target[tail] - lm.HEAD_CLASSES]
    unseen = (classes[0, lm.HEAD_CLASSES :] * 0.1 / vocabulary.tail_mass).sum()
    assert start == 1500 + lm.TAIL_CLASSES and p.sum() + unseen == pytest.approx(1, abs=1e-4)


def test_beats_word_frequency_on_held_out_texts(spark, data_root):
    got = lm.document_language_scores(spark, os.path.join(data_root, "sf0.01")).where("held_out").selectExpr("sum(score) s", "sum(base_score) b", "sum(n_tokens) n").first()
    print(got)
    assert got["s"] > got["b"] + 0.05 * got["n"]
