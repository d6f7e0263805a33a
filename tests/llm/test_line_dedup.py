import random

from quadro.llm.line_dedup import common_subsequence, patience_align, without_repeated_lines

SCHEMA = "doc_id long, text string, n_chars long, line string"
A, B, C, D = ("a long line with the letter " + x for x in "abcd")


def run(spark, texts):
    df = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in texts], SCHEMA)
    out = without_repeated_lines(df)
    assert out.columns == [*df.columns, "lines_removed"]
    rows = out.collect()
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
    return sorted(((r["doc_id"], r["text"], r["lines_removed"]) for r in rows), key=repr)


def test_alignment_is_increasing_and_complete_on_copies():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        pairs = patience_align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert patience_align(a, a) == [(i, i) for i in range(len(a))]


def test_later_document_loses_the_shared_block(spark):
    texts = [(1, f"{A}\nshort\n{B}\nown 1"), (2, f"new\n{A}\nshort\n{B}\nend"), (3, f"{C}\nshort\nown 3"), (4, f"{D}\n{C}\nshort"), (5, None), (6, ""), (None, "no id")]
    assert run(spark, texts) == sorted([
        (1, texts[0][1], 0), (2, "new\nend", 3), (3, texts[2][1], 0), (4, D, 2), (5, None, 0), (6, "", 0), (None, "no id", 0),
    ], key=repr)


def test_copies_and_odd_rows(spark):
    whole = f"{A}\n\n{B}"
    texts = [(i, whole) for i in range(300)] + [(7, whole), (400, f"{A}\n{A}"), (401, "\n".join(f"{C} {i}" for i in range(5000)))]
    got = run(spark, texts)
    assert len(got) == len(texts)
    assert [r for r in got if r[0] == 0] == [(0, whole, 0)]
    assert all(r[1] == "" and r[2] == 3 for r in got if 0 < r[0] < 300)
    assert [r[2] for r in got if r[0] == 401] == [0]
    assert run(spark, []) == []


def test_stretch_without_unique_lines_gets_a_longest_alignment():
    assert patience_align([1, 2, 1, 2], [2, 1, 2, 1]) in ([(0, 1), (1, 2), (2, 3)], [(1, 0), (2, 1), (3, 2)])
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(20))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        pairs = common_subsequence(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == longest[-1][-1]
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_moved_and_repeated_lines_go(spark):
    texts = [(1, f"{A}\nshort\n{B}\n{C}"), (2, f"{C}\n{A}\nshort\nnew\n{B}"), (3, f"{B}\nx\n{A}\nshort\ny\n{A}"), (4, f"{D}\n{D}")]
    assert run(spark, texts) == [(1, texts[0][1], 0), (2, "new", 4), (3, "x\ny", 4), (4, texts[3][1], 0)]
