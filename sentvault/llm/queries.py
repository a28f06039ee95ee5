"""Jobs over a folder of tables: each applies one operator to a whole table and returns its result.

Every job takes (spark, tables_dir) and reads ``<tables_dir>/<table>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentvault.llm import (
    centroid_clusters,
    dialogue_views,
    exact_copies,
    host_trust,
    mixing,
    page_language,
    personal_data,
    piece_sampling,
    quality_rules,
    similarity_join,
    toxicity,
    vector_codes,
    web_text,
)
from sentvault.llm.common import stored
from sentvault.operators.skew import join_per_key

#: Address rules of the page filter.
PAGE_RULES = [
    host_trust.Rule("com", "/", True),
    host_trust.Rule("example.com", "/en/", False),
    host_trust.Rule("www.example.com", "/en/", True),
    host_trust.Rule("net", "/es/", False),
    host_trust.Rule("net", "/fr/", False),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def speaker_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as each of its speakers would say it, with the spans to learn."""
    return dialogue_views.dialogue_views(_table(spark, tables_dir, "conversations"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line statistics of every document and whether the learned quality rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_quality_rules(docs, _table(spark, tables_dir, "labels"))
    stats = [f"{quality_rules.STATS}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality_rules.judged(docs, rules).select("doc_id", *stats, "base_failed", "kept")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return web_text.page_texts(_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the group of similar texts it belongs to and the number of texts its own is linked to."""
    return similarity_join.similarity_groups(_table(spark, tables_dir, "documents"))


def page_language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page from its text, markup and host."""
    return page_language.page_languages(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page is allowed, by address rules or by its host's links."""
    return host_trust.judged_pages(_table(spark, tables_dir, "pages"), PAGE_RULES)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as sampled SentencePiece ids.

    ``model_file`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.encode_documents(_table(spark, tables_dir, "documents"), model_file)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = personal_data.personal_spans(_table(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[number(k) for k in ("email", "ip", "card", "phone")],
        F.sha2(personal_data.span_list(strict), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its equal texts, and the size of its group."""
    return exact_copies.copy_groups(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as often as the temperature mix of its source asks, with its pass and block."""
    docs = _table(spark, tables_dir, "documents")
    names = ("weight", "epoch", "position", "block")
    return mixing.mixed(docs).select("doc_id", "source", *[F.col(f"mix_{c}").alias(c) for c in names])


def _digest(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, its squared distance from the centroid, and both summed up."""
    found, centroids = centroid_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    found = stored(found, "cluster-members")
    digests = spark.createDataFrame([(i, _digest(c)) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    totals = totals.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row a cluster
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector, its squared error, and the error summed over the vectors of its label."""
    found, books = vector_codes.encode_vectors(_table(spark, tables_dir, "embeddings"))
    keyed = stored(found.withColumn("is_labelled", F.col("label").isNotNull()).fillna(0, ["label"]), "code-members")
    totals = keyed.groupBy("is_labelled", "label").agg(F.sum("error").alias("label_error"))
    return join_per_key(keyed, totals, ["is_labelled", "label"], F.pmod(F.xxhash64("vec_id"), F.lit(256))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, by a machine trained on three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
