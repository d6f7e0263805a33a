import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadro.llm import packing

SCHEMA = "doc_id long, source string, text string, position int"


def check_pieces(pieces, rows, window, tokenizer):
    """Every document is whole, sequences are gapless, and only the last one is short."""
    ids = {(i, t): tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, _, t in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for (i, _), want in ids.items():
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(want)
            assert p["ids_crc32"] == zlib.crc32(np.array(want[at : at + p["length"]], "<u4").tobytes())
            at += p["length"]
        assert at == len(want)
    for s, parts in by_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == window or s == max(by_sequence)


def test_pieces_rebuild_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_BUCKET", 40)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One, two; THREE... it's Ünïcode ß Σας x é <|endoftext|> !?.", None, "", " \n\t ", "word " * 900, "a<|startoftext|>b <|ENDOFTEXT|> 12.5,"]
    rows = [(i, f"s{i % 3}", texts[i % 6] if i < 6 else f"some text {i} " * (i % 40 + 1)) for i in range(200)] + [(None, None, "no id")]
    df = spark.createDataFrame([(*r, 1) for r in [*rows, rows[7]]], SCHEMA)
    pieces = packing.pack_documents(df, file, window=64).collect()
    again = [p for p in pieces if p["doc_id"] == 7]
    assert sum(p["length"] for p in again) == 2 * again[0]["doc_tokens"]  # the repeated row is packed too
    once = packing.pack_documents(df.dropDuplicates(), file, window=64).collect()
    check_pieces(once, rows, 64, Tokenizer.from_file(file))
    assert packing.pack_documents(df.limit(0), file).collect() == []


def test_every_stretch_follows_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_BUCKET", 1000)
    sizes = spark.range(3000).select(
        F.struct("id").alias("doc"), F.when(F.col("id") < 1000, "hot").otherwise(F.concat(F.lit("s"), (F.col("id") % 4).cast("string"))).alias("source"),
        (F.col("id") % 50 + 10).alias("doc_tokens"),
    )
    placed = packing.window_order(sizes, 1000).toPandas().sort_values("position")
    assert (placed["position"].to_numpy()[1:] == placed["doc_tokens"].cumsum().to_numpy()[:-1]).all()
    share = placed.groupby("source")["doc_tokens"].sum() / placed["doc_tokens"].sum()
    tenth = placed["position"] // 10_000
    for _, part in list(placed.groupby(tenth))[:-1]:
        got = part.groupby("source")["doc_tokens"].sum() / part["doc_tokens"].sum()
        assert (got - share).abs().max() < 0.03


def test_a_target_share_holds_until_the_source_runs_out(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_BUCKET", 700)
    sizes = spark.range(5000).selectExpr("struct(id) as doc", "if(id % 5 = 0, 'a', 'b') as source", "id % 7 * 10 + 20 as doc_tokens")
    placed = packing.window_order(sizes, 1000, {"a": 0.5, "b": 0.5}).toPandas().sort_values("position")
    last = placed.loc[placed["source"] == "a", "position"].max()
    for _, part in list(placed[placed["position"] < last].groupby(placed["position"] // 10_000))[:-1]:
        assert abs(part.loc[part["source"] == "a", "doc_tokens"].sum() / part["doc_tokens"].sum() - 0.5) < 0.03
