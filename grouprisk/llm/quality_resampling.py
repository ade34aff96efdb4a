"""Choosing documents that read like a target set, by importance resampling.

Two generative models over hashed words and word pairs are counted: one for documents
known to be good, one for the whole corpus. The log ratio of a document's probabilities
under them is its importance weight. Adding Gumbel noise to the weights and taking the
largest sums draws a sample without replacement in proportion to the weights. The method
is that of DSIR (Xie et al., NeurIPS 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.textblocks import WORD_BYTES, byte_class, mix, row_blocks, run_hashes, runs, text_bytes
from grouprisk.session import fresh_dir

#: Buckets that words, marks and pairs are hashed to, and so the size of both models.
BUCKETS = 1 << 17
#: Weight of the corpus model in the target model, in features.
PRIOR = 2_000.0
#: Bins of the ranking key; only the bin that holds the last document drawn is ranked in full.
BINS = 1 << 14

_MARKS = ~WORD_BYTES & ~byte_class((0x00, 0x20))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each row's words, runs of marks and neighbouring pairs, and the row of each."""
    starts, ends = runs(WORD_BYTES[data], offsets)
    mark_starts, mark_ends = runs(_MARKS[data], offsets)
    at = np.concatenate([starts, mark_starts])
    order = np.argsort(at, kind="stable")
    lower = _LOWER[data]
    hashes = np.concatenate([run_hashes(lower, starts, ends), run_hashes(lower, mark_starts, mark_ends)])[order]
    rows = np.searchsorted(offsets, at[order], side="right") - 1
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    same = rows[:-1] == rows[1:]
    codes = np.concatenate([hashes, pairs[same]]) % np.uint64(BUCKETS)
    return codes.astype(np.int64), np.concatenate([rows, rows[:-1][same]])


def count_features(docs: DataFrame) -> np.ndarray:
    """Counts of every bucket over all texts of ``docs``. Each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, end in row_blocks(offsets):
                codes, _ = features(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
                total += np.bincount(codes, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some], pa.int64())], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS)
    found = counted.toPandas()  # one row per bucket
    total[found["bucket"].to_numpy(int)] = found["n"]
    return total


def log_ratios(target: np.ndarray, corpus: np.ndarray, prior: float = PRIOR) -> np.ndarray:
    """Log ratio of target and corpus probability of each bucket; 0 without any target."""
    corpus = (corpus + 0.5) / (corpus + 0.5).sum()
    return np.log((target + prior * corpus) / (target.sum() + prior) / corpus)


def weigh_documents(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_features and log_weight (0 without features)."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            counts, weights = np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1)
            for first, end in row_blocks(offsets):
                codes, rows = features(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
                counts[first:end] = np.bincount(rows, minlength=end - first)
                weights[first:end] = np.bincount(rows, weights=shared.value[codes], minlength=end - first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts), pa.array(weights)],
                ["doc_id", "text_hash", "n_features", "log_weight"],
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        weigh, f"doc_id {kind}, text_hash long, n_features long, log_weight double"
    )


def draw_sample(weighted: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Adds ``key`` and ``kept``: the ``share`` of rows with the largest log_weight plus Gumbel noise.

    The noise is a hash of the row, so reruns agree. Keys are counted in bins, and only the bin
    in which the sample ends is ranked. Rows alike in id and text are kept or left together.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 40))
    uniform = (draw + 0.5) / float(1 << 40)
    keyed = weighted.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    # An increasing map of all numbers to the bins, finest around 0.
    spread = F.col("key") / (F.abs(F.col("key")) + 50.0)
    keyed = keyed.withColumn("__bin", F.floor((spread + 1) * (BINS / 2)).cast("int"))
    bins = sorted(((r["__bin"], r["count"]) for r in keyed.groupBy("__bin").count().collect()), reverse=True)
    wanted, last, room = round(share * sum(n for _, n in bins)), BINS + 1, 0
    for last, n in bins:
        room = wanted
        wanted -= n
        if wanted <= 0:
            break
    edge = keyed.where(F.col("__bin") == last).select("key")
    cut = edge.orderBy(F.desc("key")).offset(max(room - 1, 0)).limit(1).first() if room > 0 else None
    threshold = F.lit(cut.key if cut else float("inf"))
    return keyed.withColumn("kept", F.col("key") >= threshold).drop("__bin")


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """One row per row of ``docs`` with its importance weight and whether the sample holds it.

    ``target`` holds the texts to resemble. Returns doc_id, n_features, log_weight, key and kept.
    Null and empty texts have weight 0; an empty table gives an empty result.
    """
    ratios = log_ratios(count_features(target), count_features(docs))
    path = fresh_dir(docs.sparkSession, "quality")  # weights are read several times, texts once
    weigh_documents(docs, ratios).write.parquet(path)
    return draw_sample(docs.sparkSession.read.parquet(path), share, seed).drop("text_hash")
