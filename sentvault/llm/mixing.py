"""Mixing of sources by temperature: how often each source's documents are seen in training.

A source holding the share p of all words gets the weight p^a / sum(p^a).  The
exponent a lies between 0 (all sources alike) and 1 (as they are) and is found
by bisection: the flattest mix whose most repeated source is passed over at most
``max_repeats`` times, or the mix whose entropy is ``entropy``.

The weights are then realised over blocks.  Each source's documents are dealt by
hash into a fixed number of blocks.  Every pass over a source goes through its
blocks in a new random order, and the last pass ends where the source's word
budget does, to within half a block.  Without a budget the total is chosen so
that the source repeated least is passed over exactly once: no document is lost.

The sources' sizes stay in Spark: each bisection step is one small aggregation,
so there may be any number of them.  Null sources form one source named ``""``;
documents without words take part with their block.  Repeated rows and null ids take part
as rows of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentvault.llm.common import WORD, stored, text_or_empty

BLOCKS = 512
STEPS = 16


def _dealt(docs: DataFrame) -> DataFrame:
    """``docs`` with the source key and block of each row."""
    spot = F.xxhash64(F.lit("block"), F.col("doc_id"), F.length("text"))
    return docs.withColumn("mix_source", F.coalesce(F.col("source").cast("string"), F.lit(""))).withColumn(
        "mix_block", F.pmod(spot, F.lit(BLOCKS)).cast("int")
    )


def _at(sources: DataFrame, exponents: list[float], budget: float | None) -> list[dict]:
    """Entropy, most repeats and total budget of the mix at each exponent, from one aggregation."""
    aggs = []
    for i, a in enumerate(exponents):
        power = F.exp(F.lit(a) * F.col("log_share"))
        aggs += [
            F.sum(power).alias(f"s{i}"),
            F.sum(power * F.lit(a) * F.col("log_share")).alias(f"e{i}"),
            F.max(F.lit(a - 1) * F.col("log_share")).alias(f"most{i}"),
            F.min(F.lit(a - 1) * F.col("log_share")).alias(f"least{i}"),
        ]
    row = sources.agg(F.sum("n_words").alias("total"), *aggs).first()
    out = []
    for i, a in enumerate(exponents):
        if not row[f"s{i}"]:
            out.append({"a": a, "entropy": 0.0, "repeats": 1.0, "scale": 1.0})
            continue
        # A source is passed over share^(a-1) * scale times.
        scale = math.exp(-row[f"least{i}"]) if budget is None else budget / row["total"] / row[f"s{i}"]
        entropy = math.log(row[f"s{i}"]) - row[f"e{i}"] / row[f"s{i}"]
        out.append({"a": a, "entropy": entropy, "repeats": math.exp(row[f"most{i}"]) * scale, "scale": scale})
    return out


def _exponent(sources: DataFrame, max_repeats: float, entropy: float | None, budget: float | None) -> dict:
    """The flattest mix within the limit; several exponents are tried in each step."""
    low, high = 0.0, 1.0
    for _ in range(4):
        tried = _at(sources, [low + (high - low) * k / STEPS for k in range(STEPS + 1)], budget)
        fits = [x["entropy"] <= entropy if entropy is not None else x["repeats"] <= max_repeats * (1 + 1e-9) for x in tried]
        first = fits.index(True) if True in fits else len(fits) - 1
        best = tried[first]
        if first == 0:
            break
        low, high = tried[first - 1]["a"], best["a"]
    return best


def mixing_plan(
    docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, budget: float | None = None, seed: int = 7
) -> DataFrame:
    """Which blocks each pass over each source holds, and in which order.

    Columns: mix_source, mix_block, weight (the source's share of the mix),
    epoch (from 1), position (of the block within its pass, from 1).
    """
    blocks = stored(
        _dealt(docs)
        .groupBy("mix_source", "mix_block")
        .agg(F.sum(F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")).alias("n_words")),
        "mixing-blocks",
    )
    sizes = blocks.groupBy("mix_source").agg(F.sum("n_words").alias("n_words"))
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    shares = sizes.filter("n_words > 0").withColumn("log_share", F.log(F.col("n_words") / F.lit(float(max(total, 1)))))
    mix = _exponent(shares, max_repeats, entropy, budget)
    passes = shares.select(
        "mix_source",
        F.exp(F.lit(mix["a"] - 1) * F.col("log_share")).alias("relative"),
        (F.exp(F.lit(mix["a"] - 1) * F.col("log_share")) * F.lit(mix["scale"])).alias("passes"),
        F.col("n_words").alias("source_words"),
    )
    norm = passes.agg(F.sum(F.col("relative") * F.col("source_words"))).first()[0] or 1.0
    # A source without any words has no share; its documents are passed over once.
    per_source = blocks.join(passes, "mix_source", "left").select(
        "mix_source",
        "mix_block",
        "n_words",
        F.coalesce(F.col("relative") * F.col("source_words") / F.lit(norm), F.lit(0.0)).alias("weight"),
        F.coalesce(F.round("passes", 9), F.lit(1.0)).alias("passes"),
        F.coalesce("source_words", F.lit(0)).alias("source_words"),
    )
    epochs = per_source.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil("passes")).cast("int"))))
    order = Window.partitionBy("mix_source", "epoch").orderBy(F.xxhash64(F.lit(seed), "mix_source", "epoch", "mix_block"), "mix_block")
    before = F.coalesce(F.sum("n_words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = (F.col("passes") - F.col("epoch") + 1) * F.col("source_words")
    return (
        epochs.withColumn("position", F.row_number().over(order))
        .withColumn("before", before)
        .filter((F.col("epoch") <= F.floor("passes")) | (F.col("before") + F.col("n_words") / 2 <= left))
        .select("mix_source", "mix_block", "weight", "epoch", "position")
    )


def mixed(docs: DataFrame, **limits) -> DataFrame:
    """Every document as often as its source's weight asks, with its pass and block.

    Columns: those of ``docs``, then mix_source, mix_block, mix_weight, mix_epoch,
    mix_position; columns of ``docs`` with these names are replaced.  Reading by
    mix_epoch, mix_position and mix_source gives the training order.
    """
    plan = stored(mixing_plan(docs, **limits), "mixing-plan")
    added = [F.col(f"plan.{c}").alias(c if c.startswith("mix_") else f"mix_{c}") for c in plan.columns]
    names = {"mix_source", "mix_block", "mix_weight", "mix_epoch", "mix_position"}
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in names]
    # Each side is one struct, so no names clash.
    rows = _dealt(docs).select("mix_source", "mix_block", F.struct(*kept).alias("row"))
    blocks = plan.select("mix_source", "mix_block", F.struct("*").alias("plan"))
    return rows.join(blocks, ["mix_source", "mix_block"]).select(*[F.col(f"row.{c}") for c in kept], *added)
