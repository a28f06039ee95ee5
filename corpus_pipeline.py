"""From raw documents to sampled token ids: the stages of a training corpus, one after the other.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before
it kept.  Between stages the documents are written as Parquet and read again, so
a failure repeats one stage at most.  All stages but the last return the columns of
the documents they were given; the source mix adds their training order.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/pieces")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentvault.llm import exact_copies, mixing, piece_sampling, quality_rules, similarity_join
from sentvault.llm.common import stored


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the base rule and the learned quality rules keep."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rules = quality_rules.fit_quality_rules(docs, labels)
    statistics = quality_rules.statistics().alias(quality_rules.STATS)
    judged = docs.select(F.struct(*_columns(docs)).alias("row"), statistics)
    return judged.filter(~quality_rules.base_failed() & rules.verdict()).select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return similarity_join.drop_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the weight of its source asks, at least once, with its place in the training order."""
    return mixing.mixed(docs).select(*_columns(docs), "mix_epoch", "mix_position")


def sampled_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, drawn anew in every pass over its source."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.encode_documents(docs, model, epoch="mix_epoch", kept=("mix_epoch", "mix_position"))


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("sentence pieces", sampled_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``<tables_dir>/documents.parquet``; returns what the last one gives."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
