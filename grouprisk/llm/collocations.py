"""Mining phrases whose words stand together more often than apart.

All phrases of two to four words are counted through one weighted graph (de Bruijn). From every word of a
piece of text an edge leads over the next words, four in all, or as many as the piece has left. Only these
longest edges are gathered. A shorter phrase needs no count of its own: it is a node, and its frequency is
what flows through it, the edges that go on from it plus those that end there with their piece.

Where all of a node's flow goes on to a single next word, the node lies on an unbranched path. Such paths
are kept as one row, which holds for every phrase between its shortest and its full length.

Words are numbered by a hash of their text and language, so that languages never mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouprisk.llm.textblocks import LOWER, byte_class, byte_slices, mix, run_hashes, runs, text_bytes
from grouprisk.session import fresh_dir

#: Bytes that end a piece of text, and those that may stand in a word.
PIECE_ENDS = byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
WORD_BYTES = ~(PIECE_ENDS | byte_class((0x09, 0x09), (0x20, 0x20)))
#: Words whose edges are gathered at once, on both sides of the shuffle, and different words counted at once.
BLOCK_WORDS, BLOCK_NAMES = 3 << 19, 1 << 19
#: A word is hot if it makes up at least this share of all words. There can be no more of them than its inverse.
HOT_SHARE = 1 / 1024
LONGEST = 4


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Slices of the texts: word numbers, whether each begins a piece, its row's language, and its bytes."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        langs = batch.column("lang").fill_null("und").to_pylist()
        salts = {lang: np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())) for lang in set(langs)}
        salt = np.array([salts[lang] for lang in langs], np.uint64)
        last_row, ended = -1, True
        for first, end in byte_slices(data, WORD_BYTES):
            text, own = LOWER[data[first:end]], np.clip(offsets, first, end) - first
            starts, ends = runs(WORD_BYTES[text], own)
            marks = np.cumsum(PIECE_ENDS[text])
            if not len(starts):
                ended = ended or bool(marks[-1])
                continue
            rows = np.searchsorted(own, starts, side="right") - 1
            before = marks[starts]
            fresh = np.r_[ended or before[0] > 0 or rows[0] != last_row, (np.diff(before) > 0) | (np.diff(rows) > 0)]
            last_row, ended = rows[-1], bool(marks[-1] > before[-1])
            numbers = mix(run_hashes(text, starts, ends) ^ salt[rows])
            numbers[numbers == 0] = 1  # 0 stands for no word
            yield numbers, fresh, langs, rows, text, starts, ends


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, int] = {}
    names: dict[int, tuple[str, bytes]] = {}

    def flush() -> pa.RecordBatch:
        langs, texts = zip(*names.values()) if names else ((), ())
        columns = [
            pa.array(np.array(list(counts), np.uint64).view(np.int64)),
            pa.array(langs, pa.string()),
            pa.array([text.decode() for text in texts], pa.string()),
            pa.array(list(counts.values()), pa.int64()),
        ]
        counts.clear()
        names.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "lang", "text", "n"])

    for numbers, _, langs, rows, text, starts, ends in _words(batches):
        unique, first, found = np.unique(numbers, return_index=True, return_counts=True)
        raw = text.tobytes()
        for number, k, n in zip(unique.tolist(), first.tolist(), found.tolist()):
            if number in counts:
                counts[number] += n
            else:
                counts[number] = n
                names[number] = langs[rows[k]], raw[starts[k] : ends[k]]
        if len(counts) > BLOCK_NAMES:
            yield flush()
    yield flush()


def _merged(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paths (one column per word) in order, each once, with the sums of their counts."""
    order = np.lexsort(paths[::-1])
    paths = paths[:, order]
    new = np.flatnonzero(np.r_[True, (paths[:, 1:] != paths[:, :-1]).any(0)])
    return paths[:, new], np.add.reduceat(counts[order], new)


def _is_hot(words: np.ndarray, hot: np.ndarray) -> np.ndarray:
    return hot[np.minimum(np.searchsorted(hot, words), len(hot) - 1)] == words if len(hot) else np.zeros(len(words), bool)


def _buckets(paths: np.ndarray, hot: np.ndarray, buckets: int) -> np.ndarray:
    """Paths that begin with the same two words share a bucket. Where these are hot, further words decide as well."""
    key, split = mix(paths[0] ^ mix(paths[1])), _is_hot(paths[0], hot) & _is_hot(paths[1], hot)
    for level in range(2, LONGEST):
        key = np.where(split, mix(key ^ paths[level]), key)
        split &= _is_hot(paths[level], hot)
    return (key % np.uint64(buckets)).astype(np.int64)


def _edges(numbers: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """The words from each word on, as far as its piece goes; 0 after that."""
    paths = np.zeros((LONGEST, len(numbers)), np.uint64)
    paths[0] = numbers
    goes_on = np.ones(len(numbers), bool)
    for level in range(1, LONGEST):
        goes_on[: len(numbers) - level] &= ~fresh[level:]
        goes_on[max(len(numbers) - level, 0) :] = False
        paths[level, : len(numbers) - level] = np.where(goes_on[: len(numbers) - level], numbers[level:], 0)
    return paths


def _gather_edges(hot: np.ndarray, buckets: int):
    def pack(numbers: np.ndarray, fresh: np.ndarray, starts: int) -> Iterator[pa.RecordBatch]:
        paths = _edges(numbers, fresh)[:, :starts]
        paths = paths[:, paths[1] != 0]
        if not paths.shape[1]:
            return
        paths, counts = _merged(paths, np.ones(paths.shape[1], np.int64))
        bucket = _buckets(paths, hot, buckets)
        order = np.argsort(bucket, kind="stable")
        bounds = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0, True])
        for first, end in zip(bounds, bounds[1:]):
            own = order[first:end]
            rows = np.vstack([paths[:, own], counts[own].astype(np.uint64)]).tobytes()
            packed = pa.compress(rows, codec="zstd", asbytes=True)
            columns = [pa.array([int(bucket[own[0]])]), pa.array([len(own)]), pa.array([packed], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "size", "paths"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, fresh, size = [], [], 0
        for own, begins, *_ in _words(batches):
            numbers.append(own)
            fresh.append(begins)
            size += len(own)
            if size > BLOCK_WORDS:
                all_numbers, all_fresh = np.concatenate(numbers), np.concatenate(fresh)
                yield from pack(all_numbers, all_fresh, size - LONGEST + 1)
                numbers, fresh, size = [all_numbers[1 - LONGEST :]], [all_fresh[1 - LONGEST :]], LONGEST - 1
        if size:
            yield from pack(np.concatenate(numbers), np.concatenate(fresh), size)

    return gather


def compact_paths(paths: np.ndarray, counts: np.ndarray, hot: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases that occur ``least`` times or more: their words, the shortest length they stand for, and their counts.

    ``paths`` are the merged edges of a bucket. The edges of phrases of hot words are spread over buckets, so
    their flow is only a part: they are listed whatever their count, and never joined to a path.
    """
    ends2 = np.r_[True, (paths[:2, 1:] != paths[:2, :-1]).any(0)]
    ends3 = ends2 | np.r_[True, paths[2, 1:] != paths[2, :-1]]
    rows2, rows3 = np.flatnonzero(ends2), np.flatnonzero(ends3)
    node2, node3 = np.cumsum(ends2)[rows3] - 1, np.cumsum(ends3) - 1
    flow2, flow3 = np.add.reduceat(counts, rows2), np.add.reduceat(counts, rows3)
    part2 = _is_hot(paths[0, rows2], hot) & _is_hot(paths[1, rows2], hot)
    part3 = part2[node2] & _is_hot(paths[2, rows3], hot)
    on3 = (paths[2, rows3] != 0) & ~part2[node2] & (flow3 == flow2[node2])
    on4 = (paths[3] != 0) & ~part3[node3] & (counts == flow3[node3])
    inner2, inner3 = np.zeros(len(rows2), bool), np.zeros(len(rows3), bool)
    inner2[node2[on3]], inner3[node3[on4]] = True, True

    keep2 = np.flatnonzero(~inner2 & ((flow2 >= least) | part2))
    keep3 = np.flatnonzero(~inner3 & (paths[2, rows3] != 0) & ((flow3 >= least) | part3))
    keep4 = np.flatnonzero((paths[3] != 0) & (counts >= least))
    phrases = np.concatenate([paths[:, rows2[keep2]], paths[:, rows3[keep3]], paths[:, keep4]], axis=1)
    phrases[2:, : len(keep2)] = 0
    phrases[3, : len(keep2) + len(keep3)] = 0
    since = np.concatenate([np.full(len(keep2), 2), 3 - on3[keep3], 4 - on4[keep4] - (on4 & on3[node3])[keep4]])
    return phrases, since, np.concatenate([flow2[keep2], flow3[keep3], counts[keep4]])


def _merge_buckets(hot: np.ndarray, least: int):
    def finish(parts: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(parts, axis=1)
        paths, since, counts = compact_paths(*_merged(rows[:LONGEST], rows[LONGEST].astype(np.int64)), hot, least)
        columns = [pa.array(np.ascontiguousarray(c).view(np.int64)) for c in (*paths, since.astype(np.int64), counts)]
        return pa.RecordBatch.from_arrays(columns, ["w1", "w2", "w3", "w4", "since", "a"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts = None, []
        for batch in batches:
            for own, size, packed in zip(*(batch.column(c) for c in ("bucket", "size", "paths"))):
                if own.as_py() != bucket:
                    if parts:
                        yield finish(parts)
                    bucket, parts = own.as_py(), []
                size = size.as_py()
                raw = pa.decompress(packed.as_buffer(), (LONGEST + 1) * 8 * size, codec="zstd")
                parts.append(np.frombuffer(raw, np.uint64).reshape(LONGEST + 1, size))
        if parts:
            yield finish(parts)

    return merge


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Two written tables: all words (word, lang, text, n), and phrases of two to four words (phrase, since, a).

    ``phrase`` is an array of word numbers that occurs ``a >= least`` times. Its beginnings of ``since``
    words or more occur equally often and have no rows of their own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("lang").cast("string").alias("lang"), "text")
    path = fresh_dir(spark, "collocations")
    counted = docs.mapInArrow(_count_words, "word long, lang string, text string, n long")
    counted.groupBy("word", "lang", "text").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")

    total = words.agg(F.sum("n")).first()[0] or 0
    hot = [r.word for r in words.where(F.col("n") >= total * HOT_SHARE).select("word").collect()]
    hot = np.sort(np.array(hot, np.int64).view(np.uint64))
    packed = docs.mapInArrow(_gather_edges(hot, total // BLOCK_WORDS + 1), "bucket long, size long, paths binary")
    merged = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _merge_buckets(hot, least), "w1 long, w2 long, w3 long, w4 long, since long, a long"
    )
    merged = merged.groupBy("w1", "w2", "w3", "w4").agg(F.min("since").cast("int").alias("since"), F.sum("a").alias("a"))
    phrase = F.expr("filter(array(w1, w2, w3, w4), w -> w != 0)").alias("phrase")
    merged.where(F.col("a") >= least).select(phrase, "since", "a").write.parquet(f"{path}/phrases")
    return words, spark.read.parquet(f"{path}/phrases")


def find_collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: float = 0.8) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs; A-Z are
    lower-cased. Candidates are phrases of two to four words that occur ``a >= least`` times within pieces.
    A phrase cut in two, whose parts occur l and r times, scores ``floor(2000000 * a / (l + r))``; the
    lowest-scoring cut counts, the first of equals. A candidate is dropped if a longer one holds its words
    and occurs at least ``covered`` times as often (to the percent). Equal scores go by a, then by the phrase.

    n is the language's number of words. Null languages are ``und``; null and empty texts have no words. Rows
    that repeat count each time, and other columns are left out.
    """
    words, phrases = count_phrases(docs, least)
    size = F.size("phrase")

    # Inner nodes of a path are covered by the path itself, so only whole paths are candidates.
    inner = F.expr(
        "explode(flatten(transform(sequence(2, size(phrase) - 1), k ->"
        " transform(sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k)))))"
    )
    longer = phrases.where(size > 2).select(inner.alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("most"))
    percent = round(covered * 100)
    big = lambda c: F.col(c).cast("decimal(20,0)")
    is_free = F.col("most").isNull() | (big("most") * 100 < big("a") * percent)
    free = phrases.join(longer, "phrase", "left").where(is_free).select("phrase", "a")

    parts = phrases.select(F.explode(F.sequence("since", size)).alias("k"), "phrase", "a").select(
        F.expr("slice(phrase, 1, k)").alias("part"), "a"
    )
    parts = parts.unionAll(words.where(F.col("n") >= least).select(F.array("word").alias("part"), "n"))
    cuts = free.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(phrase, 1, k)"), "right": F.expr("slice(phrase, k + 1, size(phrase) - k)")})
    cuts = cuts.join(parts.select(F.col("part").alias("left"), F.col("a").alias("l")), "left")
    cuts = cuts.join(parts.select(F.col("part").alias("right"), F.col("a").alias("r")), "right")
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)"))
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("phrase", "a", "cut.score", "cut.l", "cut.r", F.col("phrase")[0].alias("word"))

    # Texts are looked up only for phrases that can be among the first. Parts of a language are ranked before
    # the whole, so that no task gets the best of all tasks at once.
    scored = scored.join(words.select("word", "lang"), "word")
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"))
        scored = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    spelled = scored.select("lang", "phrase", "a", "l", "r", "score", F.posexplode("phrase").alias("at", "word"))
    spelled = spelled.join(words.select("word", "text"), "word").groupBy("lang", "phrase", "a", "l", "r", "score")
    spelled = spelled.agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts"))
    named = spelled.withColumn("phrase", F.array_join("texts.text", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    named = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return named.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
