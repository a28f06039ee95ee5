"""Sampled segmentations of texts into SentencePiece pieces, and their lossless decoding.

A text's pieces are drawn from all ways to spell it with the vocabulary, each
with the probability of its pieces: forward filtering sums the ways to reach every
position, backward sampling then draws pieces from the end.  Draws depend on a
seed and the row's key alone, so a row gets the same segmentation in any batch,
on any machine, after any retry.

No piece holds a space after another character, a line feed, or punctuation right
after a letter it could be parted from, so the lattice falls apart into short
units.  Each distinct unit of a batch is filtered once, however often it occurs,
and all occurrences are sampled together.

A model whose scores are merge ranks has no probabilities; the piece of rank r
then gets one in proportion to 1 / (r + 2).  ``sharpness`` raises the
probabilities to a power: 0 makes all pieces alike, large values always take the
likeliest segmentation.

Decoding joins the pieces, so every text comes back exactly: characters outside
the vocabulary, the mark that stands for a space among them, are spelled as bytes.
Null and empty texts have no pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentvault.llm.shingles import mixed

#: Characters of text that are segmented at once.  Longer texts are taken in runs of whole units, so this bounds a task's memory.
PIECE = 1 << 20

_U = np.uint64
_BASE, _SPREAD = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93)
_FILTER_BITS = 20
_MARK = "▁"
_LETTER = re.compile(r"[^\W\d_]")


class PieceSampler:
    """Segments texts with one vocabulary, given as piece strings, scores and the ids of the 256 byte pieces."""

    def __init__(self, pieces: list[str | None], scores: list[float], byte_ids: list[int], sharpness: float = 1.0):
        known = [(i, p.replace(_MARK, " ")) for i, p in enumerate(pieces) if p]
        ranks = np.argsort(np.argsort([-scores[i] for i, _ in known], kind="stable"), kind="stable")
        is_ranked = all(float(scores[i]).is_integer() for i, _ in known)
        weights = -np.log(ranks + 2.0) if is_ranked else np.array([scores[i] for i, _ in known])
        self.log_p = np.full(len(pieces), -np.inf)
        self.log_p[[i for i, _ in known]] = sharpness * (weights - np.log(np.exp(weights).sum()))
        self.rare = sharpness * (float(weights.min()) - np.log(np.exp(weights).sum()) - 10)
        self.byte_ids = np.array(byte_ids, np.int64)
        self.spelled = [p.replace(_MARK, " ").encode() if p else b"" for p in pieces]
        for byte, i in enumerate(byte_ids):
            self.spelled[i] = bytes([byte])
        sizes = np.array([len(b) for b in self.spelled])
        self.letters = np.frombuffer(b"".join(self.spelled), np.uint8)
        self.letter_begin, self.letter_count = (np.cumsum(sizes) - sizes).astype(np.int32), sizes.astype(np.int32)
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        for n in sorted({len(p) for _, p in known}):
            ids = np.array([i for i, p in known if len(p) == n])
            codes = np.array([[ord(c) for c in p] for _, p in known if len(p) == n], np.uint64)
            hashes = np.zeros(len(ids), np.uint64)
            for k in range(n):
                hashes = hashes * _BASE + codes[:, k]
            order = np.argsort(hashes)
            self.tables[n] = hashes[order], ids[order]
            self.filter[self._slot(hashes)] = True
        joined = {b for _, p in known for a, b in zip(p, p[1:]) if _LETTER.match(a)}
        stop = re.escape("".join(c for c in "\t.,!?;:|#$%&*()[]{}<>=/\"" if c not in joined))
        # A unit ends between a letter and a mark, before a space and around a line feed.
        self.units = re.compile(rf"\n| *[^ \n](?:[^ \n{stop}]+|(?<!{_LETTER.pattern})[{stop}])*+| +" if stop else r"\n| *[^ \n]+| +")

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * _SPREAD) >> _U(64 - _FILTER_BITS)).astype(np.int64)

    def _lattice(self, units: list[str]):
        """The pieces that end at each position.

        Returns where a position's pieces begin in the next three arrays; their
        cumulative probabilities as 32-bit numbers, the positions they start from
        and their ids; then each unit's first and last position.
        """
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        ends = np.cumsum(sizes)
        unit = np.repeat(np.arange(len(units)), sizes)
        left = ends[unit] - np.arange(len(codes))
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        begins, lengths, ids = [], [], []
        for n in range(1, max(self.tables) + 1):
            fits = left[at] >= n
            at, hashes = at[fits], hashes[fits]
            if not len(at):
                break
            hashes = hashes * _BASE + codes[at + n - 1]
            if n not in self.tables:
                continue
            maybe = np.flatnonzero(self.filter[self._slot(hashes)])
            table, names = self.tables[n]
            place = np.minimum(np.searchsorted(table, hashes[maybe]), len(table) - 1)
            same = table[place] == hashes[maybe]
            begins.append(at[maybe[same]])
            ids.append(names[place[same]])
            if n == 1:
                spelled = np.ones(len(codes), bool)
                spelled[begins[0]] = False
                rest = np.flatnonzero(spelled)
                begins.append(rest)
                ids.append(len(self.log_p) + codes[rest].astype(np.int64))
                lengths.append(np.ones(len(begins[0]), np.int64))
                lengths.append(np.ones(len(rest), np.int64))
            else:
                lengths.append(np.full(len(begins[-1]), n))
        begin, length, piece = map(np.concatenate, (begins, lengths, ids))
        log_p = np.where(piece < len(self.log_p), self.log_p[np.minimum(piece, len(self.log_p) - 1)], self.rare)
        source = begin + unit[begin]
        node = source + length
        first = ends - sizes + np.arange(len(units))
        depth = node - first[unit[begin]]
        order = np.argsort(node, kind="stable")
        source, node, piece, log_p, depth = source[order], node[order], piece[order], log_p[order], depth[order]
        order = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
        by_depth, froms, tos = depth[order], source[order], node[order]
        ways, reach = log_p[order], np.zeros(len(codes) + len(units))
        steps = np.flatnonzero(np.diff(by_depth, prepend=0, append=by_depth[-1] + 1))
        for a, b in zip(steps, steps[1:]):
            heads = np.flatnonzero(np.diff(tos[a:b], prepend=-1))
            reach[tos[a:b][heads]] = np.logaddexp.reduceat(reach[froms[a:b]] + ways[a:b], heads)
        p = np.exp(reach[source] + log_p - reach[node])
        heads = np.flatnonzero(np.diff(node, prepend=-1))
        nth = np.arange(len(node)) - np.repeat(heads, np.diff(heads, append=len(node)))
        for k in range(1, int(nth.max()) + 1):
            here = np.flatnonzero(nth == k)
            p[here] += p[here - 1]
        limits = np.minimum(p * 2.0**32, 2.0**32 - 1).astype(np.uint32)
        limits[np.append(heads[1:], len(node)) - 1] = 2**32 - 1
        begin = np.zeros(len(reach), np.int64)
        begin[node[heads]] = heads
        return begin, limits, source, piece, first, ends + np.arange(len(units))

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' piece ids in a row, and where each text's begin (one more entry than texts)."""
        return self._segment([self.units.findall(" " + t) if t else [] for t in texts], keys)

    def encode_long(self, text: str, key: np.uint64) -> tuple[np.ndarray, bool]:
        """The piece ids of one text of any length, and whether they spell it; the same ids as from ``encode``."""
        ids, right, run, size, done = [], True, [], 0, 0
        for unit in chain((m[0] for m in self.units.finditer(" " + text)), (None,)):
            if unit is None or size >= PIECE:
                ids.append(self._segment([run], np.array([key], np.uint64), done)[0])
                right &= self.spelling(ids[-1]) == "".join(run).encode("utf-8", "surrogatepass")
                done, run, size = done + len(run), [], 0
            if unit is not None:
                run.append(unit)
                size += len(unit)
        return np.concatenate(ids), right

    def _segment(self, found: list[list[str]], keys: np.ndarray, done: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for texts given as units, of which ``done`` came before."""
        counts = np.fromiter(map(len, found), np.int64, len(found))
        if not counts.sum():
            return np.zeros(0, np.int32), np.zeros(len(found) + 1, np.int64)
        kinds, units = pd.factorize(np.array([u for f in found for u in f], dtype=object))
        begin, limits, source, piece, first, last = self._lattice(units.tolist())
        starts = np.concatenate(([0], np.cumsum(counts)))
        nth = done + np.arange(len(kinds)) - np.repeat(starts[:-1], counts)
        state = mixed(np.repeat(keys, counts) + nth.astype(np.uint64) * _BASE)
        who, node, stop = np.arange(len(kinds)), last[kinds], first[kinds]
        steps = []
        while len(who):
            draw = (mixed(state + np.array([len(steps)], np.uint64) * _SPREAD) >> _U(33) << _U(1)).astype(np.uint32)
            drawn = begin[node]
            later = np.flatnonzero(limits[drawn] <= draw)
            while len(later):
                drawn[later] += 1
                later = later[limits[drawn[later]] <= draw[later]]
            steps.append((who, piece[drawn]))
            node = source[drawn]
            more = np.flatnonzero(node != stop)
            who, node, stop, state = who[more], node[more], stop[more], state[more]
        n = np.zeros(len(kinds), np.int64)
        for who, _ in steps:
            n[who] += 1
        after = np.cumsum(n)
        out = np.empty(after[-1], np.int64)
        for k, (who, ids) in enumerate(steps):
            out[after[who] - 1 - k] = ids
        begins = np.concatenate(([0], after))[starts]
        return self._bytes(out, begins)

    def _bytes(self, out: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary become the pieces of their bytes."""
        rare = np.flatnonzero(out >= len(self.log_p))
        if not len(rare):
            return out.astype(np.int32), begins
        kinds, chars = pd.factorize(out[rare] - len(self.log_p))
        spelled = [self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in chars]
        sizes = np.ones(len(out), np.int64)
        sizes[rare] = np.array([len(s) for s in spelled])[kinds]
        after = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.repeat(out, sizes)
        for k in range(4):
            has = np.array([len(s) > k for s in spelled])[kinds]
            value = np.array([s[k] if len(s) > k else 0 for s in spelled])[kinds]
            ids[after[rare[has]] + k] = value[has]
        return ids.astype(np.int32), after[begins]

    def spelling(self, ids: np.ndarray) -> bytes:
        """The bytes of all pieces in a row."""
        sizes = self.letter_count[ids]
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        at = np.repeat(self.letter_begin[ids] - before, sizes)
        at += np.arange(len(at))
        return self.letters[at].tobytes()

    def decode(self, ids) -> str:
        """The text that ``ids`` were drawn for."""
        return self.spelling(np.asarray(ids, np.int64)).decode("utf-8", "surrogatepass")[1:]


def load_sampler(model_file: str, sharpness: float = 1.0) -> PieceSampler:
    """A sampler for the vocabulary of a SentencePiece model with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in ids]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(model.is_byte(i) for i in byte_ids):
        raise ValueError(f"{model_file} has no byte pieces, so texts could not be restored")
    return PieceSampler([None if special[i] else model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], byte_ids, sharpness)


def _encoder(sampler: PieceSampler, seed: int, kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(np.asarray(batch.column("size").fill_null(0)))
            row = 0
            while row < batch.num_rows:
                done = sizes[row - 1] if row else 0
                end = min(max(row + 1, int(np.searchsorted(sizes, done + PIECE, "right"))), batch.num_rows)
                part = batch.slice(row, end - row)
                texts = [t or "" for t in part.column("text").to_pylist()]
                keys = mixed(np.asarray(part.column("key")).view(np.uint64) + _U(seed))
                if len(texts) == 1 and len(texts[0]) > PIECE:
                    ids, is_right = sampler.encode_long(texts[0], keys[0])
                    begins, right = np.array([0, len(ids)]), [is_right]
                else:
                    ids, begins = sampler.encode(texts, keys)
                    whole = "".join(" " + t for t in texts if t).encode()
                    right = [True] * len(texts) if sampler.spelling(ids) == whole else [sampler.decode(ids[a:b]) == t for t, a, b in zip(texts, begins, begins[1:])]
                pieces = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pieces, pa.array(right)], names=[*kept, "pieces", "lossless"])
                row = end

    return encode


def encode_documents(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0, epoch: str | None = None, kept: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns ``kept``, pieces (sampled ids) and lossless (decoding gave the text back), one row per row of ``docs``.

    ``epoch`` names a column of ``docs`` that tells the passes over one document apart, so that each draws anew.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *kept,
        F.col("text").cast("string").alias("text"),
        F.length("text").alias("size"),
        F.xxhash64("doc_id", *([epoch] if epoch else [])).alias("key"),
    )
    names = ["doc_id", *kept]
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.mapInArrow(_encoder(load_sampler(model_file, sharpness), seed, names), f"{schema}, pieces array<int>, lossless boolean")
