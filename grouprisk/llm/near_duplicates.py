"""Joining documents whose sets of word n-grams are alike.

Candidates share a band of MinHash values. Their signatures are then compared a few values
at a time, and a pair is dropped as soon as the posterior probability that its Jaccard
similarity reaches the threshold falls below a tolerance. The rest is verified on the
n-grams themselves. The pruning is that of BayesLSH (Satuluri and Parthasarathy, VLDB 2012).

A band's documents are not paired with each other but with two centres: the one that shares
most bands with others, such as the original of many edited copies, and a random one. Bands that
still hold several classes take new centres, turn by turn, until a turn links nothing more.

Texts that are no centre can still be alike. So the bands that are left with several classes are then
compared in full, block against block, and so is every class, to count its links. A pair of blocks is one
task's work and gives one row per text, however many pairs are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.components import connected_components
from grouprisk.llm.textblocks import mix, row_blocks, text_bytes, word_hashes
from grouprisk.session import fresh_dir

#: MinHash values of a signature, and how many of them make a band. At a similarity of 0.8 a
#: pair shares no band in 1 of 300,000 cases.
VALUES, BAND = 96, 4
#: Random orders that pick a band's second centre in each turn.
ORDERS = 4
#: Signature values compared before each decision, and the posterior that a pair must keep.
STEP, TOLERANCE = 16, 1e-6
#: Texts in a block of the full comparison and their shingles, at most about, and the shingles counted at once.
BLOCK_TEXTS, BLOCK_SHINGLES, COLUMNS = 1024, 1 << 22, 2048

_RANDOM = np.random.default_rng(20240)
_FACTORS = _RANDOM.integers(0, 1 << 32, VALUES, np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, VALUES, np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's runs of ``words`` words, and the rows' offsets into them.

    A row with fewer words, but not none, has one shingle of all its words.
    """
    hashes, at = word_hashes(data, offsets)
    n_words = np.diff(at)
    counts = np.where(n_words == 0, 0, np.maximum(n_words - words + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - at[:-1], counts)
    left = np.repeat(at[1:], counts) - first
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for k in range(words):
        total += np.where(left > k, padded[first + k], 0).astype(np.uint64) * _PLACES[k]
    return mix(total), bounds


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[list[bytes], list[bytes | None]]:
    """For each row a key that equal lists of shingles share, and its MinHash values; None without any."""
    keys, values = [b""] * (len(bounds) - 1), [None] * (len(bounds) - 1)
    rows = np.flatnonzero(np.diff(bounds))
    if len(rows):
        starts = bounds[rows]
        sums = np.stack([np.add.reduceat(mix(hashes ^ _PLACES[k]), starts) for k in (10, 11)], 1)
        short, table = (hashes >> np.uint64(32)).astype(np.uint32), np.empty((len(rows), VALUES), np.uint32)
        for k in range(VALUES):
            table[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts)
        for i, row in enumerate(rows):
            keys[row], values[row] = sums[i].tobytes(), table[i].tobytes()
    return keys, values


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` that leave a pair its chance.

    With a uniform prior, the posterior of the similarity after m matches is a beta distribution. Its
    mass above the threshold is the chance of m or fewer successes in ``compared + 1`` trials.
    """
    chance, trials = 0.0, compared + 1
    for m in range(compared + 1):
        chance += comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        if chance >= tolerance:
            return m
    return compared + 1


def likely_pairs(left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """Indexes of the signature pairs that survive every comparison step."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k in range(0, VALUES, STEP):
        matches = matches + (left[alive, k : k + STEP] == right[alive, k : k + STEP]).sum(1)
        stay = matches >= fewest_matches(k + STEP, threshold, tolerance)
        alive, matches = alive[stay], matches[stay]
    return alive


def _sketch(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys, values, sizes = [], [], []
            for first, end in row_blocks(offsets):
                own = data[offsets[first] : offsets[end]]
                hashes, bounds = shingles(own, offsets[first : end + 1] - offsets[first], words)
                k, v = signatures(hashes, bounds)
                keys += k
                values += v
                sizes += np.diff(bounds).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(values, pa.binary()), pa.array(sizes, pa.int64())],
                ["doc_id", "key", "signature", "size"],
            )

    return sketch


def _prune(threshold: float):
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, VALUES) for c in ("sa", "sb")
            )
            yield batch.select(["a", "b"]).take(pa.array(likely_pairs(left, right, threshold)))

    return prune


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    hashes, bounds = shingles(*text_bytes(column), words)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def _verify(threshold: float, words: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column("ta"))
            for first, end in row_blocks(offsets):
                part = batch.slice(first, end - first)
                alike = []
                for x, y in zip(shingle_sets(part.column("ta"), words), shingle_sets(part.column("tb"), words)):
                    common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                    alike.append(common >= threshold * (len(x) + len(y) - common) - 1e-9)
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return verify


def similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have at least this Jaccard similarity, as a square table."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    kept = np.flatnonzero(shared[column])
    owner, column = np.repeat(np.arange(len(sets)), sizes)[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((len(sets), len(sets))), min(COLUMNS, int(shared.sum()))
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + width))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-9


def _compare_blocks(threshold: float, words: int):
    def compare(pair: pa.Table) -> pa.Table:
        texts = {}
        for batch in pair.to_batches():
            _, offsets = text_bytes(batch.column("text"))
            nodes, blocks = batch.column("node").to_pylist(), batch.column("block").to_pylist()
            for first, end in row_blocks(offsets):
                sets = shingle_sets(batch.column("text").slice(first, end - first), words)
                texts |= {(n, s.tobytes()): (n, b, s) for n, b, s in zip(nodes[first:end], blocks[first:end], sets)}
        nodes, blocks, sets = zip(*texts.values())
        node, block = np.array(nodes, np.int64), np.array(blocks, np.int64)
        alike = similar_sets(list(sets), threshold) & (node[:, None] != node)
        if block.min() != block.max():  # pairs within a block are another task's
            alike &= block[:, None] != block
        least, before = node, None
        while before is None or (least != before).any():
            before = least
            least = np.minimum(least, np.where(alike, least, np.iinfo(np.int64).max).min(1))
        return pa.table({"node": node, "least": least, "n_links": alike.sum(1)})

    return compare


def _compare_groups(groups: DataFrame, docs: DataFrame, threshold: float, words: int) -> DataFrame:
    """Compare all texts of each group (node, size, part) with each other.

    Returns rows of node, least and n_links, one for each pair of blocks that a text is in: the smallest
    node that links lead to, and the number of links, both within the pair.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    dealt = groups.join(groups.groupBy("part").agg(blocks), "part").select(
        "node", "part", F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    )
    pairs = dealt.select("node", "part", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.join(docs.toDF("node", "text"), "node").groupBy("part", "low", "high").applyInArrow(
        _compare_blocks(threshold, words), "node long, least long, n_links long"
    )


def _open_bands(members: DataFrame) -> DataFrame:
    """The members (node, size, class_id, band) of bands that hold several classes, with the band's size ``n``."""
    sizes = members.groupBy("band").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.count("*").alias("n")
    )
    return members.join(sizes.where("low < high").select("band", "n"), "band")


def _pair_with_centres(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of each open band's two centres with its members of other classes."""
    mates = members.groupBy("node").agg(F.sum("n").alias("mates"))
    drawn = F.xxhash64(F.lit(turn), F.pmod("band", F.lit(ORDERS)), "node")
    first = lambda rank: F.min(F.struct(rank.alias("rank"), F.col("node").alias("centre"), F.col("class_id").alias("of")))
    centres = members.join(mates, "node").groupBy("band").agg(F.array(first(-F.col("mates")), first(drawn)).alias("centres"))
    return members.join(centres.select("band", F.inline("centres")), "band").where("class_id <> of").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")
    ).distinct()


def join_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5, count_links: bool = True) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id and n_links (null unless ``count_links``).

    Documents are linked if the Jaccard similarity of their sets of ``words`` consecutive lower-cased
    words is at least ``threshold``. ``class_id`` is the smallest doc_id that a document is linked to
    over any number of links. ``n_links`` counts the links of its text to different texts.

    Null, empty and wordless texts are linked to nothing. Texts with the same words are one text for
    this purpose. A row with a null doc_id takes the class of its equals, or null.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = fresh_dir(spark, "near_duplicates")
    docs.mapInArrow(_sketch(words), "doc_id long, key binary, signature binary, size long").write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    texts = sketches.where("signature is not null").groupBy("key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("size").alias("size")
    )
    texts.write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    bands = [
        F.xxhash64(F.lit(k), F.substring("signature", 4 * BAND * k + 1, 4 * BAND)) for k in range(VALUES // BAND)
    ]
    members = texts.where("node is not null").select("node", "size", F.explode(F.array(*bands)).alias("band"))
    signed = texts.select("node", "signature")
    known = spark.createDataFrame([], "node long, component long")
    for turn in count():
        classed = members.join(known, "node", "left").select(
            "node", "size", F.coalesce("component", "node").alias("class_id"), "band"
        )
        _open_bands(classed).write.parquet(f"{path}/open/turn={turn}")
        members = spark.read.parquet(f"{path}/open/turn={turn}")
        if not turn:  # later turns and comparisons need no other texts, so most texts are never shuffled again
            compared = members.select(F.col("node").alias("doc_id")).distinct()
            docs.join(compared, "doc_id", "left_semi").distinct().write.parquet(f"{path}/compared")
            docs = spark.read.parquet(f"{path}/compared")
        pairs = _pair_with_centres(members, turn)
        if turn:
            pairs = pairs.join(spark.read.parquet(f"{path}/likely"), ["a", "b"], "left_anti")
        likely = pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
        likely.mapInArrow(_prune(threshold), "a long, b long").write.parquet(f"{path}/likely/turn={turn}")
        likely = spark.read.parquet(f"{path}/likely/turn={turn}")
        both = likely.join(docs.toDF("a", "ta"), "a").join(docs.toDF("b", "tb"), "b").select("a", "b", "ta", "tb")
        both.mapInArrow(_verify(threshold, words), "a long, b long").distinct().write.parquet(f"{path}/links/turn={turn}")
        if spark.read.parquet(f"{path}/links/turn={turn}").isEmpty():
            break
        known = connected_components(spark.read.parquet(f"{path}/links").select("a", "b"))

    # a centre has met all members of its band, so only bands of three texts or more can hide a link
    left = members.where("n > 2").select("node", "size", F.col("band").alias("part"))
    ties = _compare_groups(left, docs, threshold, words).where("least < node").select(F.col("least").alias("a"), F.col("node").alias("b"))
    ties.distinct().write.parquet(f"{path}/ties")
    known = connected_components(spark.read.parquet(f"{path}/links").select("a", "b").union(spark.read.parquet(f"{path}/ties")))
    linked = known.withColumn("n_links", F.lit(None).cast("long"))
    if count_links:
        alike = texts.join(known, "node").select("node", "size", F.col("component").alias("part"))
        ends = _compare_groups(alike, docs, threshold, words).groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked = known.join(ends, "node")
    classes = texts.select("key", "node").join(linked, "node", "left").select(
        "key", F.coalesce("component", "node").alias("class_id"), "n_links"
    )
    return sketches.select("doc_id", "key").join(classes, "key", "left").select(
        "doc_id",
        F.when(F.length("key") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) if count_links else F.col("n_links")).alias("n_links"),
    )
