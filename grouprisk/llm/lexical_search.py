"""Ranked search for the documents that share the most telling terms with a query.

``index_documents`` writes the corpus as segments. Each holds some documents and, per term, their
impacts in falling order. ``search`` reads these lists from the top, several terms side by side, and
never looks up a single document. What has been read is a document's lower bound; adding the next
unread impact of every list it was not met in gives its upper bound. Lists are read on until each
document that can still be among the best has equal bounds (NRA; Fagin, Lotem and Naor, 2001). The best
of earlier segments set the bar for later ones.

A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``. Its impact in a document is
``10^9 * tf div (1000 * tf + 8m)`` with ``m = 10 + (90 * n * N) div L``: the more often, and the shorter
the document, the higher. N counts documents with terms, L all terms, n the document's terms, df the
documents with the term, tf its occurrences in one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouprisk.llm.textblocks import WORD_BYTES, byte_slices, row_blocks, runs, text_bytes, word_hashes
from grouprisk.session import fresh_dir

#: A segment ends after this many different terms of documents, or documents.
SEGMENT_ENTRIES, SEGMENT_DOCS = 1 << 21, 1 << 16
#: Query text searched for in one pass over the index.
QUERY_BYTES = 4 << 20
#: Entries read from a list at first; each further turn reads twice as many.
FIRST_READ = 64
#: Terms of a query times documents whose bounds are held at once.
CELLS = 1 << 26

_LISTS = "docs binary, terms binary, ends binary, places binary, impacts binary"


@dataclass(frozen=True)
class Index:
    """A written index: its folder, the documents with terms, and all their terms with repeats."""

    path: str
    n_docs: int
    n_terms: int


def _counted(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of a batch the hashes of its terms, their rows, and how often each stands there."""
    data, offsets = text_bytes(batch.column("text"))
    for start, end in byte_slices(data, WORD_BYTES):
        hashes, at = word_hashes(data[start:end], np.clip(offsets, start, end) - start)
        yield _merge(hashes, np.repeat(np.arange(len(batch)), np.diff(at)), np.ones(len(hashes), np.int64))


def _merge(hashes: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal (hash, row) pairs, ordered by hash and row."""
    if not len(hashes):
        return hashes, rows, counts
    order = np.lexsort((rows, hashes))
    hashes, rows = hashes[order], rows[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])
    return hashes[first], rows[first], np.add.reduceat(counts[order], first)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs = terms = 0
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        found = np.zeros(len(batch), np.int64)
        for start, end in byte_slices(data, WORD_BYTES):
            own = np.clip(offsets, start, end) - start
            found += np.diff(np.searchsorted(runs(WORD_BYTES[data[start:end]], own)[0], own))
        docs, terms = docs + int((found > 0).sum()), terms + int(found.sum())
    yield pa.RecordBatch.from_arrays([pa.array([docs]), pa.array([terms])], ["docs", "terms"])


def _segment(docs: list[np.ndarray], parts: list[tuple], n_docs: int, n_terms: int) -> pa.RecordBatch:
    hashes, rows, counts = _merge(*(np.concatenate(column) for column in zip(*parts)))
    ids = np.concatenate(docs)
    lengths = np.zeros(len(ids), np.int64)
    np.add.at(lengths, rows, counts)
    # Python's integers: the product can pass 64 bits in a large corpus.
    slack = np.array([10 + 90 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)
    impacts = 1_000_000_000 * counts // (1000 * counts + 8 * slack[rows])
    order = np.lexsort((rows, -impacts, hashes))
    ends = np.flatnonzero(np.r_[hashes[1:] != hashes[:-1], True]) + 1
    columns = [ids, hashes[ends - 1], ends, rows[order].astype(np.uint32), impacts[order].astype(np.uint32)]
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["docs", "terms", "ends", "places", "impacts"])


def index_documents(docs: DataFrame) -> Index:
    """Write an index of ``docs`` (doc_id, text) to the shared folder.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased. Documents without
    a doc_id are left out; those without terms, such as null texts, are never found. Rows that share a
    doc_id count as documents of their own.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = docs.select("text").mapInArrow(_count_terms, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = total[0] or 0, total[1] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[np.ndarray] = []
        parts: list[tuple] = []
        rows = entries = 0
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for first, end in row_blocks(offsets):
                block = batch.slice(first, end - first)
                if rows + len(block) > SEGMENT_DOCS or entries > SEGMENT_ENTRIES:
                    if parts:
                        yield _segment(ids, parts, n_docs, n_terms)
                    ids, parts, rows, entries = [], [], 0, 0
                for hashes, places, counts in _counted(block):
                    parts.append((hashes, places + rows, counts))
                    entries += len(hashes)
                ids.append(block.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64))
                rows += len(block)
        if entries:
            yield _segment(ids, parts, n_docs, n_terms)

    path = fresh_dir(spark, "lexical_index")
    docs.mapInArrow(build, _LISTS).write.parquet(path)
    return Index(path, n_docs, n_terms)


class Segment:
    """The lists of a segment that a set of queries asks for."""

    def __init__(self, row: dict[str, bytes]):
        self.docs = np.frombuffer(row["docs"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.places = np.frombuffer(row["places"], np.uint32)
        self.impacts = np.frombuffer(row["impacts"], np.uint32)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def weighted(self, term: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and weighted impacts of a term, highest first; empty if no document has it."""
        if term not in self.lists:
            k = int(np.searchsorted(self.terms, np.uint64(term)))
            found = k < len(self.terms) and int(self.terms[k]) == term
            own = slice(self.ends[k - 1] if k else 0, self.ends[k]) if found else slice(0, 0)
            self.lists[term] = self.places[own], self.impacts[own].astype(np.int64) * weight
        return self.lists[term]


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of all documents that can be among the best ``k`` and reach ``floor``.

    Each list holds places and scores in falling order. Documents that tie with the last are all returned.
    """
    next_score = [int(scores[0]) if len(scores) else 0 for _, scores in lists]
    lower, alive = np.zeros(n_docs, np.int64), np.arange(n_docs)
    unseen = np.ones((len(lists), n_docs), bool)
    wanted, at, step = [t for t, score in enumerate(next_score) if score], [0] * len(lists), FIRST_READ
    floor = max(floor, 1)
    if sum(next_score) < floor:
        return alive[:0], lower[:0]
    while wanted:
        for t in wanted:
            places, scores = lists[t]
            own = slice(at[t], at[t] + step)
            lower[places[own]] += scores[own]
            unseen[t, places[own]] = False
            at[t] += step
            next_score[t] = int(scores[at[t]]) if at[t] < len(scores) else 0
        if n_docs > k:
            floor = max(floor, int(np.partition(lower, n_docs - k)[n_docs - k]))
        upper = lower[alive]
        for t, score in enumerate(next_score):
            if score:
                upper += score * unseen[t, alive]
        alive = alive[upper >= floor]
        wanted = [t for t, score in enumerate(next_score) if score and unseen[t, alive].any()]
        step *= 2
    return alive, lower[alive]


def _find(segments: DataFrame, queries: list[tuple[int, list[tuple[int, int]]]], k: int) -> DataFrame:
    shared = segments.sparkSession.sparkContext.broadcast(queries)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in shared.value]
        for batch in batches:
            for row in range(len(batch)):
                segment = Segment({name: batch.column(name)[row].as_py() for name in batch.schema.names})
                for q, (_, terms) in enumerate(shared.value):
                    lists = [found for found in (segment.weighted(*term) for term in terms) if len(found[0])]
                    width = max(CELLS // max(len(lists), 1), 1)
                    for start in range(0, len(segment.docs) if lists else 0, width):
                        own = lists
                        if width < len(segment.docs):
                            inside = [(p >= start) & (p < start + width) for p, _ in lists]
                            own = [(p[i] - np.uint32(start), s[i]) for (p, s), i in zip(lists, inside)]
                        scores, ids = best[q]
                        floor = int(scores[-1]) if len(scores) == k else 0
                        places, found = read_lists(own, min(width, len(segment.docs) - start), k, floor)
                        if len(places):
                            scores, ids = np.r_[scores, found], np.r_[ids, segment.docs[places + start]]
                            order = np.lexsort((ids, -scores))[:k]
                            best[q] = scores[order], ids[order]
        for (number, _), (scores, ids) in zip(shared.value, best):
            columns = [np.full(len(ids), number), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return segments.mapInArrow(find, "query long, doc_id long, score long")


def _document_counts(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How many documents hold each of the given terms; reads no lists."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        total = np.zeros(len(asked), np.int64)
        for batch in batches:
            for own, ends in zip(batch.column("terms"), batch.column("ends")):
                own, ends = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(ends.as_py(), np.int64)
                k = np.minimum(np.searchsorted(own, asked), len(own) - 1)
                total += np.where(own[k] == asked, np.diff(ends, prepend=0)[k], 0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["term", "docs"])

    counted = index.select("terms", "ends").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs"))
    return {int(terms[term]): docs for term, docs in counted.collect()}


def search(index: Index, queries: DataFrame, k: int = 10, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` highest-scoring documents of every query: item_id, rank (from 1), doc_id and score.

    ``queries`` holds item_id and text. A document's score is the sum of weight times impact over the
    query's terms, each counted once. Only scores above 0 are listed, so a query may have fewer rows, or
    none. Equal scores go by doc_id. Texts that share an item_id, null included, form one query. Queries are
    sent to the executors in blocks of about ``query_bytes`` of text; each block is one pass over the index.
    """
    spark = queries.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    segments = spark.read.schema(_LISTS).parquet(index.path)
    queries = queries.where("text is not null").select("item_id", "text").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = -(-size // query_bytes) or 1, []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        texts: dict[object, str] = {}
        for item, text in rows:
            texts[item] = f"{texts.get(item, '')} {text}"
        hashes, at = word_hashes(*text_bytes(pa.array(list(texts.values()), pa.string())))
        df = _document_counts(segments, np.unique(hashes))
        weight = {term: math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * n + 1))) for term, n in df.items()}
        asked = [
            (q, [(t, weight[t]) for t in np.unique(hashes[a:b]).tolist() if weight.get(t)])
            for q, (a, b) in enumerate(zip(at, at[1:]))
        ]
        names = spark.createDataFrame(list(enumerate(texts)), f"query long, item_id {kind}")
        found.append(_best(_find(segments, asked, k), k).join(F.broadcast(names), "query"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("item_id", "rank", "doc_id", "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each query. Two steps, so that no task gets the finds of all tasks at once."""
    order = [F.desc("score"), F.asc("doc_id")]
    some = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
