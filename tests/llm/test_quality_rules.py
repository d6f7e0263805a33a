import random
import re
from collections import Counter

from quadro.llm.quality_rules import quality_verdicts


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    repeated = {i + j for i, r in enumerate(runs) if seen[r] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n)


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "a b", "a a a", "a a a a", "x\ny\nx\n\n \nx ", "é ß 𝒳 #*$%&|<> \x0b\x0cz\r\n"]
    texts += ["".join(rng.choices(["a", "b", "c ", " ", "\n", "#", "The "], k=rng.randrange(400))) for _ in range(150)]
    texts += ["the same few words again " * 4000, " ".join(f"w{i}" for i in range(20000))]
    df = spark.createDataFrame([(i % 150, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = [(r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in quality_verdicts(df).collect()]
    assert Counter(got) == Counter(map(counts, texts))
    assert quality_verdicts(df.limit(0)).collect() == []


def test_rules_keep_prose_and_reject_junk(spark):
    rng = random.Random(3)
    prose = " ".join(rng.choice(["the", "of", "and", *(f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz")]) for _ in range(200))
    junk = {"short": "the end", "shouting": prose.upper(), "symbols": prose.replace(" ", " ### "), "stop words": " ".join(f"qx{i}" for i in range(90)), "repeated words": "buy the now " * 60}
    df = spark.createDataFrame([(0, prose), *enumerate(junk.values(), 1)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_verdicts(df).collect()}
    assert got[0]["kept"] and got[0]["failed_rules"] == []
    assert not any(got[i]["kept"] for i in range(1, len(junk) + 1))
    assert all(rule in got[i]["failed_rules"] for i, rule in enumerate(junk, 1) if rule != "short")
