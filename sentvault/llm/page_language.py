"""Language of web pages from their text, their markup and their neighbours.

Four kinds of evidence are joined by Bayes' rule.  The text speaks through its
three-byte sequences, whose frequencies by language are learned from labelled
documents.  The language that the markup declares counts as much as it proves
right: how often each language's pages declare what is taken from the pages
themselves.  The host gives the prior: the languages of its pages, smoothed by
those of its parent domain, these by those of the address suffix, and these by
those of all pages.  All such counts are grouped aggregations over every page.

A page's own text does not count in its host's prior.

Pages without text are judged by markup and host alone and count nowhere; null addresses
share one prior; labelled documents without a text or language are left out; without any
language to choose from every page's is null; texts of any length are read whole;
repeated rows are judged each; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentvault.llm.common import stored
from sentvault.llm.host_trust import host_of
from sentvault.llm.web_text import main_text

SLOTS = 1 << 14
#: Sequences of one text overlap and are not independent; their evidence is worth that of this many at most.
EVIDENCE = 60.0
#: Pages that a level of the host prior borrows from the level above.
BORROWED = 10.0


def gram_counts(text: str) -> np.ndarray:
    """How often each slot is hit by the three-byte sequences of the lower-cased text."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(SLOTS, np.int64)
    grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(18), minlength=SLOTS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            totals[lang.as_py()] = totals.get(lang.as_py(), 0) + gram_counts(text.as_py())
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(counts[slots])], names=["lang", "slot", "n"])


def fit_language_model(documents: DataFrame, per_language: int = 2000, min_documents: int = 5) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of their sequences, from about ``per_language`` labelled documents of each at most.

    Languages with fewer than ``min_documents`` in the whole table are left out.
    """
    known = documents.select(F.lower("lang").alias("lang"), "text", "doc_id").filter("lang is not null and length(text) > 0 and doc_id is not null")
    sizes = stored(known.groupBy("lang").count().filter(F.col("count") >= min_documents), "language-sizes")
    langs = sorted(r["lang"] for r in sizes.select("lang").collect())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(sizes), "lang").filter(place * F.col("count") < per_language).select("lang", "text")
    counts = np.full((len(langs), SLOTS), 0.5)
    for r in sample.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[langs.index(r["lang"]), r["slot"]] += r["n"]
    return langs, np.log(counts / counts.sum(1, keepdims=True))


def _scorer(log_p: np.ndarray):
    by_slot = np.ascontiguousarray(log_p.T.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for html in batch.column("html"):
                counts = gram_counts(main_text(html.as_py()))
                n = int(counts.sum())
                hit = np.flatnonzero(counts)
                mean = counts[hit] @ by_slot[hit] / max(n, 1)
                scores.append((mean * min(n, EVIDENCE)).astype(np.float64).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("declared"), pa.array(scores, pa.list_(pa.float64()))],
                names=["page_id", "url", "declared", "evidence"],
            )

    return score


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """page_id, url, host, lang, probability, text_lang (by text alone) and declared_lang of every page."""
    langs, log_p = fit_language_model(documents)
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})\b", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(declared, F.lit("")).alias("declared"), F.col("html").cast("string").alias("html"))
    host = host_of(F.col("url"))
    if not langs:
        none = [F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"), ("text_lang", "string"))]
        return rows.select("page_id", "url", host.alias("host"), *none, F.nullif("declared", F.lit("")).alias("declared_lang"))
    scored = rows.mapInArrow(_scorer(log_p), "page_id long, url string, declared string, evidence array<double>")
    # The log-probabilities of a text are negative; without a text all are 0.
    best = F.when(F.array_max("evidence") < 0, F.array_position("evidence", F.array_max("evidence")).cast("int"))
    scored = stored(
        scored.select(
            "*", host.alias("host"), F.regexp_replace(host, r"^[^.]*\.(?=.*\.)", "").alias("domain"), F.substring_index(host, ".", -1).alias("suffix"), best.alias("best")
        ),
        "page-language-evidence",
    )
    n = len(langs)
    by_lang = [F.sum(F.when(F.col("best") == i + 1, 1.0).otherwise(0.0)).alias(f"n{i}") for i in range(n)]
    total = lambda row: F.aggregate(row, F.lit(0.0), lambda a, b: a + b)

    def counts(*keys: str) -> DataFrame:
        return scored.groupBy(*keys).agg(*by_lang).select(*keys, F.array(*[f"n{i}" for i in range(n)]).alias("counts"))

    def smoothed(others: F.Column, prior: F.Column) -> F.Column:
        return F.zip_with(others, prior, lambda c, p: (c + BORROWED * p) / (total(others) + BORROWED))

    overall = [c or 0.0 for c in counts().first()["counts"]]
    world = F.array(*[F.lit((c + 1) / (sum(overall) + n)) for c in overall])
    suffixes = counts("suffix").withColumnRenamed("counts", "in_suffix")
    domains = counts("suffix", "domain").withColumnRenamed("counts", "in_domain").join(suffixes, "suffix").drop("suffix")
    hosts = counts("domain", "host").withColumnRenamed("counts", "in_host").join(domains, "domain").drop("domain")
    own = F.array(*[F.when(F.col("best") == i + 1, 1.0).otherwise(0.0) for i in range(n)])
    prior = world
    for level in ("in_suffix", "in_domain", "in_host"):
        prior = smoothed(F.zip_with(level, own, lambda c, x: c - x), prior)
    # How often pages of each language declare each two-letter code: at most 677 rows.
    says = F.array(*[F.log((F.element_at("counts", i + 1) + 0.1) / F.lit(overall[i] + 0.1 * 677)) for i in range(n)])
    claims = counts("declared").select("declared", says.alias("claim"))
    joined = scored.join(stored(hosts, "page-language-priors"), "host").join(F.broadcast(claims), "declared")
    joined = joined.withColumn("prior", prior)
    logs = F.zip_with(F.zip_with("evidence", "claim", lambda a, b: a + b), "prior", lambda a, p: a + F.log(p))
    chances = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    # element_at alone does not give null for a null place.
    name = lambda place: F.when(place.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in langs]), place.cast("int")))
    return joined.withColumn("logs", logs).select(
        "page_id",
        "url",
        "host",
        name(F.array_position("logs", F.array_max("logs"))).alias("lang"),
        (1 / total(chances)).alias("probability"),
        name(F.col("best")).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
    )
