"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, base_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of `documents`."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import documents, stored
from quadro.llm.line_dedup import without_repeated_lines
from quadro.llm.near_duplicates import keep_first_of_each_class
from quadro.llm.packing import pack_documents
from quadro.llm.surrogates import with_surrogates
from quadro.llm.toxicity import fit_classifier, toxicity_scores
from quadro.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier, trained on labelled ones, doesn't reject.
    Null and empty texts stay; equal rows stay or go together."""
    net = fit_classifier(docs, read_table(spark, base_dir, "labels"))
    scores = toxicity_scores(docs, net).where("rejected").select("doc_id", "text_hash").distinct()
    rejected = stored(scores, "rejected")
    same = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (F.xxhash64(docs["text"]) == rejected["text_hash"])
    return docs.join(rejected, same, "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of whole lines that earlier ones have;
    a document of which nothing is left goes."""
    left = without_repeated_lines(docs)
    return left.where("lines_removed = 0 or btrim(text) <> ''").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first_of_each_class(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data, keyed by the
    environment variable SURROGATE_KEY, or by a random key for this run."""
    return with_surrogates(docs, os.environ.get("SURROGATE_KEY") or token_hex(32)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in turn over `documents`."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
