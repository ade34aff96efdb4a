"""Finding benchmark questions and answers inside training documents.

Texts are compared by their lower-cased words. Every window of consecutive item
words goes into one Aho-Corasick automaton, which reads each document once; matches
are mapped back to words and to character offsets of the original text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.textblocks import WORD_BYTES
from grouprisk.session import fresh_dir

#: Benchmark text bytes in one automaton, which takes about 150 times as much memory. A larger benchmark is searched in several passes.
AUTOMATON_BYTES = 3 << 20

#: Word characters after lower-casing A-Z: everything but ASCII separators.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_TO_WORDS = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if WORD_BYTES[b] else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


def _symbols(numbers: list[int]) -> tuple[int, ...]:
    """Two symbols for each word number, as a node of the automaton finds its next one by trying all in turn."""
    numbers = np.array(numbers, np.int64)
    return tuple(np.column_stack([numbers >> 8, (numbers & 255) | 1 << 30]).ravel().tolist())


class WindowSearch:
    """An Aho-Corasick automaton over all windows of the items, with numbered words in place of letters."""

    def __init__(self, items: list[tuple[int, str | None]], window: int):
        import ahocorasick

        self.numbers: dict[bytes, int] = {}
        self.sizes, self.owners = array("q"), array("q")  # words and first item of each window
        self.shared: dict[int, set[int]] = {}  # all items of the windows that several have
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for item, text in items:
            words = _symbols([self.numbers.setdefault(word, len(self.numbers) + 256) for word in words_of(text)])
            size = min(2 * window, len(words))
            for k in range(0, len(words) - size + 1 if words else 0, 2):
                self._add(words[k : k + size], item)
        self.automaton.make_automaton()

    def _add(self, key: tuple[int, ...], item: int) -> None:
        place = self.automaton.get(key, -1)
        if place < 0:
            self.automaton.add_word(key, len(self.owners))
            self.sizes.append(len(key) // 2)
            self.owners.append(item)
        elif item != self.owners[place]:
            self.shared.setdefault(place, {self.owners[place]}).add(item)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Positions of the words inside a window's occurrence, and the items of those windows."""
        hit, places = np.zeros(len(words), bool), set()
        if self.owners and words:
            known = self.numbers.get
            for last, place in self.automaton.iter(_symbols([known(word, 0) for word in words])):
                end = last // 2 + 1
                hit[end - self.sizes[place] : end] = True
                places.add(place)
        items: set[int] = set()
        for place in places:
            items |= self.shared.get(place) or {self.owners[place]}
        return np.flatnonzero(hit), items


def _located(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """The hit words' positions among all words, and their character offsets in the original text."""
    if not len(hit):
        return []
    bounds = [word.span() for word in WORD.finditer(text)]
    return [{"word": k, "start": bounds[k][0], "end": bounds[k][1]} for k in hit.tolist()]


def _search(docs: DataFrame, items: list[tuple[int, str | None]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kind = docs.schema["doc_id"].dataType.simpleString()
    located = pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSearch(shared.value, window)
        for batch in batches:
            n_words, hits, found = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = words_of(text)
                hit, ids = windows.find(words)
                n_words.append(len(words))
                hits.append(_located(text, hit))
                found.append(sorted(ids))
            columns = [
                batch.column("doc_id"),
                batch.column("__row"),
                pa.array(n_words, pa.int64()),
                pa.array(hits, located),
                pa.array(found, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "__row", "n_words", "hits", "items"])

    return docs.mapInArrow(
        search,
        f"doc_id {kind}, __row long, n_words long, hits array<struct<word:long,start:long,end:long>>, items array<long>",
    )


def _with_spans(found: DataFrame) -> DataFrame:
    """Words that follow one another share a span: it starts at its first word and ends at its last."""
    hits, last = F.col("hits"), F.size("hits") - 1
    opens = lambda hit, k: (k == 0) | (hits[F.greatest(k - 1, F.lit(0))]["word"] != hit["word"] - 1)
    closes = lambda hit, k: (k == last) | (hits[F.least(k + 1, last)]["word"] != hit["word"] + 1)
    starts, ends = F.filter(hits, opens)["start"], F.filter(hits, closes)["end"]
    spans = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    return found.select("doc_id", "n_words", hits["word"].alias("hit_words"), "items", spans.alias("spans"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, hit_words, items and spans.

    ``hit_words`` are the positions of words inside an occurrence of ``window`` consecutive words
    of a benchmark item; an item of fewer words counts as one window. ``items`` are the item_ids
    found, in order. ``spans`` are the character offsets of the longest runs of hit words in the text. Null texts and null item_ids have no
    words and no windows. Rows that share a doc_id keep rows of their own.

    Items are broadcast in blocks of at most ``automaton_bytes`` of text. A benchmark of several
    blocks takes a pass per block, each written to the shared folder before the next is collected.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // automaton_bytes) or 1
    docs = docs.select("doc_id", "text", F.lit(0).cast("long").alias("__row"))
    if blocks == 1:
        rows = [(r.item_id, r.text) for r in items.collect()]
        return _with_spans(_search(docs, rows, window))

    numbered = fresh_dir(spark, "decontamination")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(numbered)
    docs, parts = spark.read.parquet(numbered), []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        path = fresh_dir(spark, "decontamination")
        _search(docs, [(r.item_id, r.text) for r in own.collect()], window).write.parquet(path)
        parts.append(path)
    merged = spark.read.parquet(*parts).groupBy("__row", "doc_id", "n_words")
    union = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return _with_spans(merged.agg(union("hits"), union("items")))
