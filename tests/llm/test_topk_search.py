import numpy as np
import pytest

from quadro.llm.topk_search import top_k_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, every, k):
    kept = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in kept if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q and len(v) == len(kept[q]))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [16, 1000])
def test_equals_brute_force(spark, block):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]  # ties
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (410, [1.0, 2.0]), (411, [3.0, -1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = top_k_search(df, "vec_id % 10 = 0", items_per_block=block, queries_per_block=block)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 5)


def test_few_and_no_rows(spark):
    assert top_k_search(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []
    two = spark.createDataFrame([(0, [1.0, 0.5], "a"), (0, [1.0, 0.5], "b"), (1, [-1.0, 0.5], "a"), (None, [1.0, 1.0], "a")], SCHEMA)
    assert [tuple(r) for r in top_k_search(two, "vec_id % 10 = 0").collect()] == [(0, 1, 1, -65536 + 16384)]
