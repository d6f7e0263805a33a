import random
from collections import Counter

from quadro.llm import spelling_variants as sv


def near(a, b):
    """Whether exactly one insertion, deletion or replacement turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, min_length, min_count, ratio):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    counts = Counter(w for t in texts for w in sv.LETTER_RUN.findall(lower(t)) if len(w) >= min_length)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    rows = {}
    for w, n in counts.items():
        others = sorted((-counts[x], x) for x in counts if near(w, x))
        form = others[0][1] if others and -others[0][0] >= ratio * n else None
        rows[w] = (form, n, len(others), counts[form] if form else None)

    def root(w):
        return root(rows[w][0]) if rows[w][0] else w

    return {(w, form, root(w), *rest) for w, (form, *rest) in rows.items()}


def check(spark, texts, min_length, ratio=10):
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    got = [tuple(r) for r in sv.spelling_variants(df, min_length, 2, ratio).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(texts, min_length, 2, ratio)
    return got


def test_variants_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(sv, "WORDS_PER_SEARCH", 150)
    monkeypatch.setattr(sv, "STATES_PER_STEP", 1000)
    rng = random.Random(5)
    texts = [None, "", " 12 ", "Éclairs éclairs eclairs ÉCLAIRS", "abcdefg " * 3000 + "abcdefgh " * 200 + "abcdefghi " * 9 + "abcdefgxi abcdefgxi"]
    texts += ["".join(rng.choices("abÀÿ×", k=rng.randrange(6, 10))) + " " for _ in range(700)] * 2
    texts += [w * 12 for w in texts[10:60]]
    got = check(spark, texts, 7)
    assert any(r[1] and r[1] != r[2] for r in got)


def test_short_words_and_empty_tables(spark):
    rng = random.Random(6)
    check(spark, [" ".join("".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(900)), "a" * 3000 + " " + "a" * 3001] * 2, 1, 2)
    check(spark, [None], 7)
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
