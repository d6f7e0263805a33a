import random
import re
from collections import Counter, defaultdict

from quadro.llm import collocations as co


def plain(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in found.items():
            for k in range(2, len(p)):
                covered |= {q for i in range(len(p) - k + 1) if 100 * a >= 80 * found[q := p[i : i + k]]}
        ranked = []
        for p, a in found.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top], 1)]
    return result


def check(spark, rows, min_count=30, top=2000):
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = [tuple(r) for r in co.collocations(df, min_count, top=top).collect()]
    assert sorted(got) == sorted(plain(rows, min_count, top))
    return got


def test_phrases_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(co, "WORDS_HELD", 500)
    rng = random.Random(7)
    words = ["The", "of", "new", "YORK", "city", "a\x01", "a", "é", "É", "x\x1fy", "—", "b c", "𝒳", *(f"w{i}" for i in range(40))]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "!?"]
    text = lambda size: "".join(w + rng.choice(gaps) for w in rng.choices(words, weights=[9] * 13 + [1] * 40, k=size))
    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randrange(300))) for _ in range(150)]
    rows += [("en", None), (None, ""), ("fr", " . "), ("en", "hot pair " * 5000), *[("de", "one fixed line of seven words here")] * 40]
    assert len(check(spark, rows, 8)) > 100
    check(spark, rows, 30, top=5)


def test_empty_tables_and_large_counts(spark):
    check(spark, [("en", None)])
    check(spark, [])
    score = spark.sql(f"select {co.SCORE} as s from values (8000000000000000000L, 4000000000000000000L, 4000000000000000001L) t(a, l, r)")
    assert score.first()["s"] == 1_999_999
