import random

from quadro.llm.fuzzy_passages import chains, repeated_passages

SCHEMA = "doc_id long, text string, seed string"


def text(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_planted_passages_are_found_and_nothing_else(spark):
    rng = random.Random(1)
    passages = [text(rng, n) for n in (51, 60, 120, 400)]
    short = text(rng, 30)
    rows, planted = [], set()
    for i in range(120):
        # Apart from the passage, or the two would be one longer passage.
        words = (short if i % 3 == 0 else []) + text(rng, 20 + rng.randrange(300))
        if i % 2:
            passage = list(passages[i // 2 % 4])
            for at in range(25, len(passage) - 5, 40) if i > 20 else ():  # an edit every 40 words
                passage[at] = "edited"
            words += passage
            if i > 8:
                planted.add((i, 1 + 2 * (i // 2 % 4)))
        rows.append((i, " ".join(words + text(rng, 20)), "x"))
    rows += [(200, None, "x"), (201, "", "x"), (202, "a b", "x"), (203, "again and again " * 30_000, "x"), (None, "a b c", "x"), (5, rows[5][1], "y")]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {(r["doc_id"], r["source_doc_id"]) for r in got}
    assert planted <= found
    assert {i for i, _ in found} == {i for i, _ in planted}
    assert all(abs(r["n_words"] - len(passages[r["doc_id"] // 2 % 4])) <= 3 for r in got if (r["doc_id"], r["source_doc_id"]) in planted)
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_chains_follow_order_and_split_at_gaps():
    here = [(i, 100 + i) for i in range(0, 50, 5)]
    there = [(200 + i, i) for i in range(0, 50, 5)]
    assert sorted(chains(here + there)) == [here, there]
    assert chains([]) == []
    alone = [(0, 900), (300, 600), (600, 300), (900, 0)]
    assert sorted(chains(alone)) == [[m] for m in alone]


def test_inserted_and_deleted_words_near_the_ends(spark):
    rng = random.Random(2)
    rows, lengths = [], {}
    for i in range(0, 80, 2):
        passage = text(rng, 60)
        edited = list(passage)
        for at in (54, 5):  # from the end, so that places stay right
            edited[at : at + 1] = [] if rng.random() < 0.5 else [edited[at], "added"]
        lengths[i + 1] = len(edited)
        rows += [(j, " ".join(text(rng, 40) + words + text(rng, 40)), "x") for j, words in ((i, passage), (i + 1, edited))]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["n_words"] for r in got} == lengths
    assert all((r["source_doc_id"], r["source_words"]) == (r["doc_id"] - 1, 60) for r in got)


def test_passages_whose_parts_all_occur_earlier_elsewhere(spark):
    rng = random.Random(3)
    rows, pairs = [], set()
    for _ in range(10):
        passage = text(rng, 100)
        for at in range(0, 60, 5):  # too short to be passages themselves
            rows.append((len(rows), " ".join(text(rng, 20) + passage[at : at + 45] + text(rng, 20)), "x"))
        pairs.add((len(rows) + 1, len(rows), 100))
        rows += [(len(rows) + i, " ".join(text(rng, 30) + passage + text(rng, 30)), "x") for i in range(2)]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["source_doc_id"], r["n_words"]) for r in got} == pairs


def test_edited_passages_whose_parts_all_occur_earlier_elsewhere(spark):
    rng = random.Random(5)
    rows, pairs = [], set()
    for _ in range(10):
        passage = text(rng, 120)
        for at in range(0, 80, 5):  # too short to be passages themselves
            rows.append((len(rows), " ".join(text(rng, 20) + passage[at : at + 45] + text(rng, 20)), "x"))
        edited = [f"n{rng.random()}" if at % 24 == 12 else word for at, word in enumerate(passage)]
        pairs.add((len(rows) + 1, len(rows)))
        rows += [(len(rows) + i, " ".join(text(rng, 30) + words + text(rng, 30)), "x") for i, words in enumerate((passage, edited))]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["source_doc_id"]) for r in got} == pairs


def test_one_repeated_word_that_an_earlier_document_has_less_often(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(text(rng, 30) + ["the"] * n + text(rng, 30)), "x") for i, n in enumerate((20, 30, 80, 90))]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["source_doc_id"]) for r in got} == {(3, 2)}
    assert max(r["n_words"] for r in got) == 80


def test_copies_of_a_text_name_its_first_document(spark):
    rng = random.Random(4)
    passage = text(rng, 60)
    whole = " ".join(text(rng, 30) + passage)
    rows = [(1, " ".join(passage + text(rng, 30)), "x"), (2, whole, "x"), (3, whole, "x"), (4, whole, "x"), (5, "a b", "x"), (6, "a b", "x")]
    got = {tuple(r) for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(2, 30, 60, 1, 0, 60, 60), (3, 0, 90, 2, 0, 90, 90), (4, 0, 90, 2, 0, 90, 90)}
