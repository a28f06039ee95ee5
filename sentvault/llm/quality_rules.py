"""Quality rules: a decision list learned from labelled documents, written as a Spark condition.

Each document gets statistics of its words and lines.  From labelled statistics
sequential covering learns an ordered list of rules, each a conjunction of
thresholds such as ``symbol_share > 12.5 and mean_word_chars > 9.1`` that
describes poor documents: a rule grows threshold by threshold, is pruned on rows
held back from its growth, and stays when it is precise there; the rows it covers
are then set aside.  The list is one ``CASE WHEN`` that Spark evaluates where it
reads the text.

All statistics are Spark expressions over one row, so a document never leaves
its task and nothing is shuffled.  The learner only sees counts per threshold.

Defined results for odd input: null and empty texts have no words and fail the
base rule; labels that are null or name no document are left out; a document
labelled both ways counts as good; without labels of both kinds the list is empty
and only the base rule decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentvault.llm.common import WHITE_SPACE, WORD, let, stored, text_or_empty

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: The column that holds a text's statistics; named so that no table is likely to have it.
STATS = "text_statistics"

#: What rules may test, each from the statistics of one text.
FEATURES = {
    "symbol_share": "100D * n_symbols / greatest(word_chars, 1)",
    "exclaim_share": "100D * n_exclaims / greatest(n_words, 1)",
    "capital_share": "100D * n_capitals / greatest(word_chars, 1)",
    "repeat_share": "100D * n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "100D * n_dup_lines / greatest(n_lines, 1)",
    "mean_word_chars": "1D * word_chars / greatest(n_words, 1)",
}


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text.

    Each window becomes one 64-bit number: a hash of its words above, its
    position below.  Sorted, equal windows are neighbours.
    """

    def count(hashes: Column) -> Column:
        n = F.size(hashes) - (WINDOW - 1)
        return let(F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n.cast("long")))) - 1, lambda low: let(
            F.sort_array(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(
                *[F.get(hashes, i + k) for k in range(WINDOW)]).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))),
            lambda keys: covered(hashes, keys, low, n)))

    def covered(hashes: Column, keys: Column, low: Column, n: Column) -> Column:
        differs = lambda i: F.get(keys, i - 1).bitwiseXOR(F.get(keys, i)).bitwiseAND(F.bitwise_not(low))
        place = lambda i: F.get(keys, i).bitwiseAND(low).cast("int")
        # In very long texts the position leaves few bits for the hash, so the words decide.
        same = lambda i: (differs(i) == 0) & reduce(and_, [F.get(hashes, place(i - 1) + k) == F.get(hashes, place(i) + k) for k in range(WINDOW)])
        again = F.when(n > 1, F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), same))
        return let(again, lambda pairs: F.when(F.coalesce(F.size(pairs), F.lit(0)) <= 0, F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.concat(
                F.transform(pairs, lambda i: F.get(keys, i - 1).bitwiseAND(low)),
                F.transform(pairs, lambda i: F.get(keys, i).bitwiseAND(low)))),
                lambda at: F.aggregate(
                    F.sequence(F.lit(1), F.size(at) - 1), F.lit(WINDOW).cast("long"),
                    lambda total, i: total + F.least(F.lit(WINDOW).cast("long"), F.get(at, i) - F.get(at, i - 1))))))

    return F.when(F.size(words) > WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), count)).otherwise(F.lit(0).cast("long"))


def statistics() -> Column:
    """The counts of one ``text`` column as a struct."""
    text = text_or_empty()
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(w: Column, x: Column) -> Column:
        fields = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(x) - F.size(F.array_distinct(x)),
            "n_repeat_words": _repeat_words(w),
            "n_lines": F.size(x),
            "n_exclaims": F.regexp_count(text, F.lit("!")),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in fields.items()])

    return let(words, lambda w: let(lines, lambda x: counts(w, x)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column STATS."""
    return docs.withColumn(STATS, statistics())


def feature(name: str, stats: str = STATS) -> Column:
    """One of FEATURES as an expression over the struct column ``stats``."""
    return F.expr(re.sub(r"(n_\w+|word_chars)", rf"{stats}.\1", FEATURES[name]))


def base_failed(stats: str = STATS) -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col(f"{stats}.n_words") < 10) | (100 * F.col(f"{stats}.n_repeat_words") > 20 * F.col(f"{stats}.n_words"))


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def column(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a document that one of them fits is poor."""

    rules: tuple[tuple[Test, ...], ...]

    def verdict(self, stats: str = STATS) -> Column:
        """True where no rule fits, as one conditional expression in the order of the rules."""
        out = None
        for rule in self.rules:
            fits = F.lit(True)
            for test in rule:
                fits = fits & test.column(feature(test.feature, stats))
            out = F.when(fits, F.lit(False)) if out is None else out.when(fits, F.lit(False))
        return F.lit(True) if out is None else out.otherwise(F.lit(True))

    def __str__(self) -> str:
        tests = lambda r: " and ".join(f"{t.feature} {'>' if t.above else '<='} {t.threshold:.6g}" for t in r)
        return "\n".join(f"poor if {tests(r)}" for r in self.rules)


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Features of at most ``max_rows`` labelled documents, chosen by the hash of their id.

    Documents that fail the base rule are left out: no learned rule is needed for them.
    Columns: poor (0 or 1), part (0 to grow rules, 1 to prune them), one column
    per feature.
    """
    sample = (
        labels.filter("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id").agg((1 - F.max("quality")).alias("poor"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by max_rows
    part = (F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)) == 0).cast("int").alias("part")
    return stored(with_statistics(found).filter(~base_failed()).select("poor", part, *[feature(f).alias(f) for f in FEATURES]), "quality-labels")


def learn_rules(
    stats: DataFrame, max_rules: int = 12, max_tests: int = 4, min_precision: float = 0.98, cuts: int = 48
) -> DecisionList:
    """Sequential covering over the columns of :func:`labelled_statistics`.

    Candidate thresholds are ``cuts`` quantiles of each feature among poor and
    among good rows.  A test that makes the rule precise is taken before one that
    only gains.  A rule less than ``min_precision`` precise on the rows it was not
    grown on is dropped, and no later rule uses the feature it began with.
    """
    names = list(FEATURES)
    quantiles = [k / cuts for k in range(cuts + 1)]
    rows = stats.groupBy("poor").agg(*[F.percentile_approx(f, quantiles, 10000).alias(f) for f in names]).collect()
    if len(rows) < 2:
        return DecisionList(())
    edges = {f: sorted({float(x) for r in rows for x in r[f]}) for f in names}
    # Between neighbouring values seen, so that a threshold lies on neither.
    edges = {f: [(a + b) / 2 for a, b in zip(e, e[1:])] or e for f, e in edges.items()}
    place = lambda f: F.size(F.filter(F.array(*[F.lit(t) for t in edges[f]]), lambda t: t < F.col(f)))
    binned = stored(
        stats.select("poor", "part", *[place(f).alias(f) for f in names]).groupBy("poor", "part", *names).count(), "quality-bins"
    )

    def fits(rule: list[tuple[str, bool, int]]) -> Column:
        out = F.lit(True)
        for f, above, k in rule:
            out = out & ((F.col(f) > k) if above else (F.col(f) <= k))
        return out

    def counts(rows: DataFrame) -> dict[str, list[list[int]]]:
        """By feature and bin: good and poor rows to grow on."""
        bins = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("bin")) for f in names])).alias("at")
        table = {f: [[0, 0] for _ in range(len(edges[f]) + 1)] for f in names}
        for r in rows.filter("part = 0").select(bins, "poor", "count").groupBy("at.f", "at.bin", "poor").agg(F.sum("count").alias("n")).collect():
            table[r["f"]][r["bin"]][r["poor"]] += r["n"]
        return table

    def grown(rest: DataFrame) -> list[tuple[str, bool, int]]:
        rule: list[tuple[str, bool, int]] = []
        while len(rule) < max_tests:
            table = counts(rest.filter(fits(rule)))
            good, poor = (sum(b[k] for b in table[names[0]]) for k in (0, 1))
            if not poor or not good:
                break
            best = ((False, 0.0), None)
            for f in usable:
                low = [0, 0]
                for k, b in enumerate(table[f][:-1]):
                    low = [low[0] + b[0], low[1] + b[1]]
                    for above, (g, p) in ((True, (good - low[0], poor - low[1])), (False, low)):
                        gain = p * (_log_share(p, g) - _log_share(poor, good)) if p else 0.0
                        if gain > 0:
                            best = max(best, ((p >= min_precision * (p + g), gain), (f, above, k)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
        return rule

    rest, rules, usable = binned, [], list(names)
    while len(rules) < max_rules and usable:
        rule = grown(rest)
        if not rule:
            break
        aggs = [F.sum(F.when(fits(rule[:k]) & (F.col("poor") == y), F.col("count")).otherwise(0)) for k in range(1, len(rule) + 1) for y in (0, 1)]
        held = rest.filter("part = 1").agg(*aggs).first()
        scores = [((held[2 * k + 1] or 0) - (held[2 * k] or 0)) / max((held[2 * k + 1] or 0) + (held[2 * k] or 0), 1) for k in range(len(rule))]
        keep = scores.index(max(scores)) + 1
        if (scores[keep - 1] + 1) / 2 < min_precision:
            usable.remove(rule[0][0])
            continue
        rules.append(rule[:keep])
        rest = rest.filter(~fits(rule[:keep]))
    return DecisionList(tuple(tuple(Test(f, above, edges[f][k]) for f, above, k in r) for r in rules))


def _log_share(poor: float, good: float) -> float:
    return log2(poor / (poor + good))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DecisionList:
    """Learn the list from at most ``max_rows`` labelled documents."""
    return learn_rules(labelled_statistics(docs, labels, max_rows))


def judged(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``docs`` with the column STATS, ``base_failed`` and ``kept``."""
    return (
        with_statistics(docs)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(rules.verdict()))
    )
