import os
import random

import sentencepiece

from quadro.llm.word_pieces import encode_texts


def test_ids_equal_the_library_and_decode_to_the_text(spark, data_root):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(1)
    texts = ["", " ", "a", "  two  spaces   and more    ", "line\nbreak\ttab", "é ß 漢字 😀 <s> </s> <0x41>", "x" * 500, "▁ mark", "word " * 5000]
    texts += ["".join(rng.choices("aeinorst  Tl.,\n1é", k=rng.randrange(120))) for _ in range(1500)]
    texts += [r["text"] for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, None])] + [(None, "a", 2)], "doc_id long, text string, ids int")
    got = {r["doc_id"]: r for r in encode_texts(df, model).collect()}
    assert len(got) == len(texts) + 2 and got[len(texts)]["decoded"] is None and got[len(texts)]["ids"] == []
    for i, text in enumerate(texts):
        assert got[i]["ids"] == library.encode(text), text
        assert got[i]["decoded"] == text.replace("▁", " ")
    assert encode_texts(df.limit(0), model).collect() == []
