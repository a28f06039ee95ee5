"""Toxicity of texts by a support vector machine with a kernel on gapped character sequences.

Two words are alike as far as they share sequences of four letters in order, also with
other letters between them: a sequence that spans s letters counts DECAY ** s.  So a word
still resembles itself when letters are put in or left out.  Anything but letters is
dropped first, and letters that stand alone in a row are joined, so spaced and dotted
spellings read as words.  The kernel of two sentences is the sum over their pairs of words.

The machine is trained on sentences of labelled documents.  The kernel is approximated
from landmark words (Nystroem's method): those that mark toxic sentences most, and
random ones.  Only the toxic document is labelled, not its sentence, so training is
repeated on the sentences that the last machine found worst in each toxic document, and
toxic documents with nothing worse than clean ones have are set aside.

A trained machine folds into one weight for each sequence of letters, so scoring takes the
same time for any number of landmarks.  A document's score is the probability that goes
with its worst sentence and its average one.  Long sentences are cut into runs of words, so
every word counts.

Defined results for odd input: null and empty texts score as the average clean
text; rows with a null id are scored too; labels that are null or name no document are
left out; without labels of both kinds every score is the share of toxic labels (0 without
labels); repeated rows are scored each; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentvault.llm.common import WORD, stored
from sentvault.llm.shingles import mixed

#: Letters of a shared sequence, and the most that it may span.
LETTERS, SPAN = 4, 7
DECAY = 0.7
SLOTS = 1 << 18
#: Words of a sentence that are judged together.
RUN = 20
#: Letters of a word that are compared as one; longer words are cut into halves that overlap.
LONGEST = 24
#: Distinct words compared at once, and characters of text held at once; both bound a task's memory.
WORDS, PIECE = 1 << 15, 1 << 20
#: Words or sentences that training handles at once.
ROWS = 1 << 13

_WORD = re.compile(WORD)
_OTHER = re.compile(r"[\W\d_]+")


def _lengths() -> np.ndarray:
    """The length of a word's vector of sequence weights, by its number of letters."""
    spans = np.arange(LETTERS, SPAN + 1)
    ways = np.array([comb(s - 2, LETTERS - 2) for s in spans])
    return np.sqrt([(np.maximum(n - spans + 1, 0) * ways * DECAY ** (2.0 * spans)).sum() for n in range(LONGEST + 1)])


_LENGTHS = _lengths()


def _sequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each choice of gaps: the slot of the sequence that starts at each letter of all words, and its weight (0 past a word's end)."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    weights = [np.where(left > last, np.float32(DECAY ** (last + 1)), np.float32(0)) for last in range(SPAN)]

    def extended(key: np.ndarray, last: int, n: int):
        if n == LETTERS:
            yield (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18), weights[last][: len(key)]
            return
        mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        for step in range(last + 1, SPAN - LETTERS + n + 1):
            if step < len(codes):
                yield from extended(mixed[: len(codes) - step] + codes[step:], step, n + 1)

    yield from extended(codes, 0, 1)


def _per_word(words: list[str], by_letter: np.ndarray) -> np.ndarray:
    """The sums of ``by_letter`` over the letters of each word, over the length of the word's vector."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    sums = np.concatenate(([0], np.cumsum(by_letter, dtype=np.float64)))
    ends = np.cumsum(sizes)
    return (sums[ends] - sums[ends - sizes]) / np.maximum(_LENGTHS[sizes], 1e-9)


def letters(word: str) -> str:
    return _OTHER.sub("", word.lower())


def _cut(word: str) -> list[str]:
    step = LONGEST // 2
    return [word] if len(word) <= LONGEST else [word[i : i + LONGEST] for i in range(0, len(word) - step, step)]


def sentence_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words as letters, the number of each word of all texts, the sentence of each, the text of each sentence).

    A sentence ends at a full stop, question or exclamation mark, or after RUN words.
    """
    found = [_WORD.findall(t) for t in texts]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    if not counts.sum():
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    number, kinds = pd.factorize(np.array([w for f in found for w in f], dtype=object))
    words = [letters(w) for w in kinds]
    text = np.repeat(np.arange(len(texts)), counts)
    alone = np.fromiter((len(w) == 1 for w in words), bool, len(words))[number]
    number = number.copy()
    edges = np.flatnonzero(np.diff(np.where(alone, text + 1, 0), prepend=0, append=0))
    for a, b in zip(edges, edges[1:]):
        if alone[a] and b - a >= LETTERS:
            # The joined word takes the place of its last letter.
            words.append("".join(words[i] for i in number[a:b]))
            number[a:b], number[b - 1] = number[a], len(words) - 1
    ends = np.fromiter((w[-1] in ".?!" for w in kinds), bool, len(kinds))
    closed = np.zeros(len(number), bool)
    known = number < len(kinds)
    closed[known] = ends[number[known]]
    new = np.ones(len(number), bool)
    new[1:] = closed[:-1] | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    nth = np.arange(len(number)) - np.repeat(starts, np.diff(starts, append=len(number)))
    new |= nth % RUN == 0
    return words, number, np.cumsum(new) - 1, text[new]


@dataclass(frozen=True)
class Machine:
    """Weight of each letter sequence, the summary of an average clean text, and what turns summaries into probabilities."""

    weights: np.ndarray
    clean: np.ndarray
    curve: np.ndarray

    def word_values(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        for a in range(0, len(words), WORDS):
            some = [_cut(w) for w in words[a : a + WORDS]]
            cut = [c for cuts in some for c in cuts]
            by_letter = np.zeros(sum(map(len, cut)), np.float32)
            for slots, weights in _sequences(cut):
                by_letter[: len(slots)] += self.weights[slots] * weights
            owner = np.repeat(np.arange(len(some)), [len(c) for c in some])
            out[a : a + WORDS] = np.bincount(owner, _per_word(cut, by_letter), len(some))
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        words, number, sentence, text = sentence_words(texts)
        values = np.bincount(sentence, self.word_values(words)[number]) if len(number) else np.zeros(0)
        return _logistic(_summary(values, text, len(texts), self.clean) @ self.curve)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summary(values: np.ndarray, text: np.ndarray, n: int, wordless: np.ndarray) -> np.ndarray:
    """For each text the value of its worst sentence, the mean of all, and 1; ``wordless`` for texts without sentences."""
    out, counts = np.ones((n, 3)), np.bincount(text, minlength=n)
    out[:, 0] = -np.inf
    np.maximum.at(out[:, 0], text, values)
    out[:, 1] = np.bincount(text, values, n) / np.maximum(counts, 1)
    out[counts == 0] = wordless
    return out


def _separate(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method; the last column of ``x`` is constant."""
    w, inside = np.zeros(x.shape[1]), cost > 0
    for step in range(25):
        square, pull, rows = np.eye(len(w)), np.zeros(len(w)), np.flatnonzero(inside)
        for a in range(0, len(rows), ROWS):
            some = rows[a : a + ROWS]
            weighted = x[some] * cost[some, None]
            square += weighted.T @ x[some]
            pull += weighted.T @ y[some]
        new = np.linalg.solve(square, pull)
        w = new if step < 10 else (w + new) / 2
        before, inside = inside, (cost > 0) & (y * (x @ w.astype(np.float32)) < 1)
        if (before == inside).all():
            break
    return w


def _curve(summary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of the logistic curve through the texts' summaries."""
    w, held = np.zeros(summary.shape[1]), np.diag([0.01] * (summary.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = _logistic(summary @ w)
        step = np.linalg.solve((summary * (p * (1 - p))[:, None]).T @ summary + held, summary.T @ (toxic - p) - held @ w)
        w += np.clip(step, -5, 5)
    return w


def _constant(share: float) -> Machine:
    return Machine(np.zeros(SLOTS, np.float32), np.array([0, 0, 1]), np.array([0, 0, np.log(max(share, 1e-9) / max(1 - share, 1e-9))]))


def _landmarks(words: list[str], number: np.ndarray, text: np.ndarray, toxic: np.ndarray, n: int, seed: int) -> list[str]:
    """The words that mark toxic texts most, and as many random ones."""
    seen = np.unique(text * len(words) + number)
    in_toxic, in_all = np.bincount(seen % len(words), toxic[seen // len(words)], len(words)), np.bincount(seen % len(words), minlength=len(words))
    usable = np.flatnonzero([len(w) >= LETTERS for w in words])
    gain = (in_toxic - toxic.mean() * in_all)[usable] / np.sqrt(in_all[usable] + 1)
    order = usable[np.argsort(-gain, kind="stable")]
    others = np.random.default_rng(seed).permutation(order[n // 2 :])
    return [words[i] for i in [*order[: n // 2], *others[: n - n // 2]]]


def _table(marks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each slot its row in the table that follows, or -1; the weight of each sequence in each landmark, scaled to it."""
    found = [(slots[weights > 0], weights[weights > 0] / _LENGTHS[len(m)], i) for i, m in enumerate(marks) for slots, weights in _sequences([m])]
    known = np.unique(np.concatenate([slots for slots, _, _ in found]))
    place = np.full(SLOTS, -1, np.int32)
    place[known] = np.arange(len(known))
    table = np.zeros((len(known), len(marks)), np.float32)
    for slots, weights, i in found:
        np.add.at(table[:, i], place[slots], weights)
    return place, table


def _likeness(words: list[str], place: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The kernel of each word with each landmark of the table."""
    sizes = np.array([len(w) for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    letter = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(words), table.shape[1]), np.float32)
    for slots, weights in _sequences(words):
        at = np.flatnonzero((place[slots] >= 0) & (weights > 0))
        for nth in range(int(letter[at].max(initial=-1)) + 1):
            own = at[letter[at] == nth]
            out[owner[own]] += table[place[slots[own]]] * weights[own, None]
    return out / np.maximum(_LENGTHS[sizes], 1e-9).astype(np.float32)[:, None]


def train(texts: list[str], toxic: np.ndarray, landmarks: int = 256, rounds: int = 5, seed: int = 5) -> Machine:
    """A machine from texts and their labels (1 toxic, 0 clean)."""
    words, number, sentence, text = sentence_words(texts)
    spoken = np.bincount(text, minlength=len(texts)) > 0
    share = float(toxic[spoken].mean()) if spoken.any() else 0.0
    number, words = pd.factorize(np.array([w[:LONGEST] for w in words], dtype=object)[number]) if len(number) else (number, words)
    if not 0 < share < 1 or max(map(len, words), default=0) < LETTERS:
        return _constant(share)
    # Copied texts repeat their sentences; each counts once.
    firsts = np.flatnonzero(np.diff(sentence, prepend=-1))
    nth = (np.arange(len(number)) - firsts[sentence]).astype(np.uint64)
    keys = np.add.reduceat(mixed(number.astype(np.uint64) + (nth << np.uint64(40))), firsts)
    single = np.zeros(len(firsts), bool)
    single[np.unique(keys, return_index=True)[1]] = True
    counted = single[sentence]
    own = _landmarks(list(words), number[counted], text[sentence[counted]], toxic, landmarks, seed)

    place, table = _table(own)
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    whitened = (vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])).astype(np.float32)
    x = np.ones((len(firsts), whitened.shape[1] + 1), np.float32)
    x[:, :-1] = 0
    by_word = np.argsort(number, kind="stable")
    ends = np.searchsorted(number[by_word], np.arange(0, len(words) + ROWS, ROWS))
    for chunk, (a, b) in enumerate(zip(ends, ends[1:])):
        like = _likeness(list(words[chunk * ROWS : (chunk + 1) * ROWS]), place, table) @ whitened
        for n in range(RUN):
            at = by_word[a:b][nth[by_word[a:b]] == n]
            x[sentence[at], :-1] += like[number[at] - chunk * ROWS]

    is_toxic = toxic[text] == 1
    used = single.copy()
    for _ in range(rounds):
        # Every text weighs the same, so that long ones do not make their language or subject look toxic.
        cost = 1 / np.maximum(np.bincount(text[used], minlength=len(texts)), 1)[text]
        for side in (is_toxic, ~is_toxic):
            cost[side] *= 3000 / cost[side & used].sum()
        w = _separate(x, np.where(is_toxic, 1, -1).astype(np.float32), np.where(used, cost, 0).astype(np.float32))[:-1].astype(np.float32)
        value = x[:, :-1] @ w
        usual = np.quantile(value[~is_toxic & single], 0.998)
        if not (is_toxic & single & (value > usual)).any():
            break
        used = single & (~is_toxic | (value > usual))
    summary = _summary(value, text, len(texts), np.ones(3))
    curve = _curve(summary[spoken], toxic[spoken])
    weights = np.zeros(SLOTS, np.float32)
    weights[place >= 0] = table @ (whitened @ w)
    return Machine(weights, summary[spoken & (toxic == 0)].mean(0), curve)


def fit_toxicity(documents: DataFrame, labels: DataFrame, toxic_documents: int = 1500, clean_documents: int = 3000, characters: int = 6000) -> Machine:
    """Train on at most so many toxic and clean documents, chosen by the hash of their ids.

    Of a longer document a stretch of ``characters``, at a place drawn by the same hash, is trained on.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    spot = F.xxhash64(F.lit("toxicity"), "doc_id")
    sample = known.filter("toxic = 1").orderBy(spot, "doc_id").limit(toxic_documents).union(known.filter("toxic = 0").orderBy(spot, "doc_id").limit(clean_documents))
    sample = stored(sample, "toxicity-sample")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    first = F.pmod(spot, F.greatest(F.length("text") - characters, F.lit(0)) + 1).cast("int") + 1
    found = texts.withColumn("text", F.substr("text", first, F.lit(characters))).dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return train([r["text"] or "" for r in found], np.array([r["toxic"] for r in found], np.float64))


def _scorer(machine: Machine):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy(zero_copy_only=False))
            row = 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + PIECE, "right")))
                texts = batch.column("text").slice(row, end - row).to_pylist()
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(machine.scores(texts))], names=["doc_id", "score"])
                row = end

    return score


def toxicity_scores(documents: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.length(text).alias("size"))
    return rows.mapInArrow(_scorer(machine), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, which no machine is trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
