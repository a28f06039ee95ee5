"""Similarity join of texts on word shingles by chosen paths.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least ``similarity``.

Texts with the same words form one class and take part once, whatever the number
of copies.  Each text's set is embedded as minimum hashes.  One run deals all
texts into nodes by one sampled hash; texts that agree on it share the node.  A large
node is split again on a second and a third hash; what is still large then is searched
in blocks.  A text similar to another follows it down each split with the probability
of their similarity, so the search is repeated in as many runs as the target recall
needs after three splits.

All pairs of a node are compared by 512 one-bit hashes.  Texts connected by pairs near
enough form a candidate group.  Then all pairs of a group are compared exactly, on their
whole sets, so every link inside it counts.  A task compares one block of texts with
another and reports for each text the number of its links and one text that they connect
it with: what is written grows as the number of texts, not of links.

Defined results for odd input: null, empty and blank texts have no shingles and
are never linked; rows that repeat an id count once, by their smallest text key;
rows with a null id are left out; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentvault.llm import shingles
from sentvault.llm.common import stored

BITS = 512
#: Sampled hashes that texts of a node agree on at most.
SPLITS = 3
#: Shingles of a group that one block holds; two blocks at a time are compared in a task's memory.
BLOCK = 1 << 21

_BIT_NAMES = [f"b{i}" for i in range(BITS // 64)]


def runs_for(similarity: float, recall: float) -> int:
    """Runs that find a pair just similar enough with probability ``recall``, if all its nodes are split SPLITS times."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity**SPLITS))
    if runs * SPLITS > BITS:
        raise ValueError(f"similarity {similarity} with recall {recall} takes more than {BITS} hashes")
    return runs


def _minimums(hashes: np.ndarray, begins: np.ndarray, seed: int) -> np.ndarray:
    """BITS minimum hashes for each run of ``hashes`` that starts at one of ``begins``."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, BITS, dtype=np.uint32)
    lows = np.empty((len(begins), BITS), np.uint32)
    for k in range(BITS):
        lows[:, k] = np.minimum.reduceat(hashes * factors[k] + offsets[k], begins)
    return lows


def _one_bit(lows: np.ndarray) -> np.ndarray:
    # The lowest bits of a product depend on few bits of the hash; take a high one.
    return np.packbits((lows * np.uint32(0x9E3779B1)) >> np.uint32(31), axis=1).view(np.int64)


def _sketches(n_tokens: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, starts in shingles.pieces(batch.column("text")):
                words, firsts = shingles.word_hashes(data, starts)
                hashes, begins = shingles.shingle_hashes(words, firsts)
                full = np.flatnonzero(np.diff(begins))
                if not len(full):
                    continue
                lows = _minimums(hashes, begins[full], seed=11)
                bits = _one_bit(lows)
                keys = shingles.text_keys(words, firsts)[full]
                tokens = pa.FixedSizeListArray.from_arrays(pa.array(lows[:, :n_tokens].view(np.int32).ravel()), n_tokens)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row).take(pa.array(full)), pa.array(keys[:, 0]), pa.array(keys[:, 1])]
                    + [pa.array(np.ascontiguousarray(bits[:, i])) for i in range(BITS // 64)]
                    + [tokens.cast(pa.list_(pa.int32()))],
                    names=["doc_id", "key0", "key1", *_BIT_NAMES, "tokens"],
                )

    return sketch


_SKETCH = f"doc_id long, key0 long, key1 long, {' long, '.join(_BIT_NAMES)} long, tokens array<int>"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, starts in shingles.pieces(batch.column("text")):
            hashes, begins = shingles.shingle_hashes(*shingles.word_hashes(data, starts))
            owner = np.repeat(np.arange(end - row, dtype=np.uint64), np.diff(begins))
            both = np.unique((owner << np.uint64(32)) | hashes)
            at = np.searchsorted(both >> np.uint64(32), np.arange(end - row + 1))
            values = pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), values)
            known = [batch.column(c).slice(row, end - row) for c in ("id", "root")]
            yield pa.RecordBatch.from_arrays([*known, lists], names=["id", "root", "shingles"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows again, cut only where ``path`` changes; rows that agree on it lie together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        path = batch.column("path").to_numpy()
        start = int(np.flatnonzero(path != path[-1]).max(initial=-1)) + 1
        if start or held and held[-1].column("path")[0].as_py() != path[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks()
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _group_ends(path: np.ndarray) -> np.ndarray:
    """For each row the end of the rows that agree with it on ``path``."""
    ends = np.append(np.flatnonzero(path[1:] != path[:-1]) + 1, len(path))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _connected(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``roots``, the lowest row that each row is connected with, after links between the rows x and y."""
    while True:
        a, b = roots[x], roots[y]
        new = a != b
        if not new.any():
            return roots
        np.minimum.at(roots, np.maximum(a, b)[new], np.minimum(a, b)[new])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _near_links(limit: int):
    """Links (a, b) that connect the texts of each node which differ in ``limit`` bits at most, directly or through others."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            ids, side = rows["id"].to_numpy(), rows["side"].to_numpy()
            bits = np.stack([rows[b].to_numpy() for b in _BIT_NAMES], 1).view(np.uint64)  # signed numbers lose their sign when counted
            left = _group_ends(rows["path"].to_numpy()) - np.arange(len(ids))
            roots, at, step = np.arange(len(ids)), np.arange(len(ids)), 1
            while len(at := at[left[at] > step]):
                x = at[(side[at] == 0) | (side[at] != side[at + step])]
                x = x[roots[x] != roots[x + step]]
                x = x[np.bitwise_count(bits[x] ^ bits[x + step]).sum(1, dtype=np.int64) <= limit]
                roots = _connected(roots, x, x + step)
                step += 1
            tied = np.flatnonzero(roots != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[roots[tied]]), pa.array(ids[tied])], names=["a", "b"])

    return search


def _link_counts(similarity: float):
    """id, root and n_links of each text similar to others of its group; rows of a group come by the size of their sets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            ids, side, size = (rows[c].to_numpy() for c in ("id", "side", "size"))
            values = rows["shingles"].combine_chunks().flatten().to_numpy()
            codes = np.unique(values, return_inverse=True)[1]
            begins = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
            ends = _group_ends(rows["path"].to_numpy())
            seen = np.zeros(len(values), np.int32)
            roots, n_links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for x in range(len(ids)):
                # Sets of too different sizes cannot be similar.
                end = x + 1 + int(np.searchsorted(size[x + 1 : ends[x]], size[x] / similarity + 1))
                if end == x + 1:
                    continue
                own = codes[begins[x] : begins[x + 1]]
                seen[own] = 1
                common = np.add.reduceat(seen[codes[begins[x + 1] : begins[end]]], begins[x + 1 : end] - begins[x + 1])
                seen[own] = 0
                similar = common / (size[x] + size[x + 1 : end] - common) >= similarity
                y = x + 1 + np.flatnonzero(similar & ((side[x] == 0) | (side[x + 1 : end] != side[x])))
                n_links[x] += len(y)
                n_links[y] += 1
                roots = _connected(roots, np.full(len(y), x), y)
            linked = np.flatnonzero(n_links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]]), pa.array(n_links[linked])], names=["id", "root", "n_links"])

    return count


def _in_blocks(members: DataFrame, blocks: Column, *order: str) -> DataFrame:
    """``members`` dealt into so many blocks of each path, every two of which meet under a path of their own.

    side is 0 where a block meets itself, else 1 or 2: only rows of different sides are to be compared.
    """
    own, other = F.col("block"), F.col("other")
    dealt = members.withColumn("blocks", F.greatest(blocks.cast("int"), F.lit(1))).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(own == other, 0).when(own < other, 1).otherwise(2)
    path = F.xxhash64("path", F.least(own, other), F.greatest(own, other))
    met = met.withColumn("side", side).withColumn("path", path).drop("blocks", "block", "other")
    return met.repartition("path").sortWithinPartitions("path", *order)


def _bits() -> list[Column]:
    return [F.col(b) for b in _BIT_NAMES]


def _most_differing(similarity: float) -> int:
    """Bits in which texts of this similarity differ at most, but for one pair in some thousands."""
    p = (1 - similarity) / 2
    return math.ceil(BITS * p + 3.3 * math.sqrt(BITS * p * (1 - p)))


def _nodes(texts: DataFrame, runs: int, small: int) -> DataFrame:
    """(path, id, count): the members of all nodes to search, and how many the node has."""
    nodes = texts.select("id", F.posexplode(F.slice("tokens", 1, runs)).alias("run", "token")).select(F.xxhash64("run", "token").alias("path"), "id", "run")
    leaves = []
    for split in range(1, SPLITS + 1):
        sizes = stored(nodes.groupBy("path").count().filter("count > 1"), "similar-nodes")
        nodes = stored(nodes.join(sizes, "path"), "similar-members")
        is_leaf = F.lit(split == SPLITS) | (F.col("count") <= small)
        leaves.append(nodes.filter(is_leaf).select("path", "id", "count"))
        large = nodes.filter(~is_leaf)
        if not large.head(1):
            break
        token = F.element_at("tokens", F.col("run") + split * runs + 1)
        nodes = large.join(texts.select("id", "tokens"), "id").select(F.xxhash64("path", token).alias("path"), "id", "run")
    return reduce(DataFrame.union, leaves)


def components(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each id of the links (a, b) is connected with.

    Every round gives each id its smallest neighbour as root, then joins ids of one
    root into one: links inside it disappear, so later rounds have little left.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "component-links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    while edges.head(1):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = stored(both.groupBy(F.col("a").alias("old")).agg(F.least(F.min("a"), F.min("b")).alias("new")), "component-near")
        step = near.select(F.col("old").alias("new"), F.col("new").alias("newer"))
        roots = stored(near.join(step, "new").select("old", F.col("newer").alias("new")), "component-roots")
        labels = stored(labels.join(roots, F.col("root") == F.col("old"), "left").select("id", F.coalesce("new", "root").alias("root")), "component-labels")
        ends = edges.join(roots.select(F.col("old").alias("a"), F.col("new").alias("x")), "a").join(roots.select(F.col("old").alias("b"), F.col("new").alias("y")), "b")
        edges = stored(ends.filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "component-links")
    return labels


def linked_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, small: int = 2000) -> tuple[DataFrame, DataFrame]:
    """(classes, texts) of the texts of ``docs``.

    classes: doc_id, id (the smallest doc_id with the same words), one row per
    document with words.  texts: id, root (the smallest id that links connect it
    with) and n_links, one row per linked id of classes.
    ``small`` is the size up to which a node is searched in one block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    runs = runs_for(similarity, recall)
    sketches = stored(docs.mapInArrow(_sketches(runs * SPLITS), _SKETCH), "similar-sketches")
    ids = sketches.groupBy("key0", "key1").agg(F.min("doc_id").alias("id"))
    classes = sketches.select("doc_id", "key0", "key1").join(ids, ["key0", "key1"]).groupBy("doc_id").agg(F.min("id").alias("id"))
    texts = stored(
        ids.join(sketches, (F.col("id") == F.col("doc_id")) & (ids.key0 == sketches.key0) & (ids.key1 == sketches.key1))
        .select("id", *_bits(), "tokens").dropDuplicates(["id"]),
        "similar-texts",
    )
    leaves = _nodes(texts, runs, small).join(texts.select("id", *_bits()), "id")
    near = _in_blocks(leaves, F.ceil(F.col("count") / small)).drop("count").mapInArrow(_near_links(_most_differing(similarity)), "a long, b long")
    groups = components(near.distinct())
    found = docs.join(groups.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id").select(F.col("doc_id").alias("id"), "root", "text")
    sets = found.mapInArrow(_sets, "id long, root long, shingles array<int>").dropDuplicates(["id"])
    sets = stored(sets.select("id", F.col("root").alias("path"), F.size("shingles").alias("size"), "shingles"), "similar-sets")
    totals = sets.groupBy("path").agg(F.ceil(F.sum("size") / BLOCK).alias("parts"))
    members = _in_blocks(sets.join(totals, "path"), F.col("parts"), "size").drop("parts")
    counts = stored(members.mapInArrow(_link_counts(similarity), "id long, root long, n_links long"), "similar-counts")
    roots = components(counts.filter("id != root").select(F.col("root").alias("a"), F.col("id").alias("b")))
    return classes, roots.join(counts.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id")


def similarity_groups(docs: DataFrame, **limits) -> DataFrame:
    """One row per document id: doc_id, class_id and n_links.

    class_id is the smallest doc_id that a document is connected with by equal
    words or links.  n_links counts the other texts that its own is similar to.
    Documents without words are their own class.
    """
    classes, texts = linked_texts(docs, **limits)
    all_ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null").distinct()
    return all_ids.join(classes.join(texts, "id", "left"), "doc_id", "left").select(
        "doc_id", F.coalesce("root", "id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def drop_similar(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with the document of the smallest id from each group of similar ones; rows without an id stay."""
    gone = similarity_groups(docs, **limits).filter("class_id != doc_id").select("doc_id")
    return docs.join(stored(gone, "similar-dropped"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
