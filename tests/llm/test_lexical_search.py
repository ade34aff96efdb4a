"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from grouprisk.llm import lexical_search
from grouprisk.llm.jobs import documents, rank_documents
from grouprisk.llm.lexical_search import index_documents, read_lists, search
from grouprisk.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int = 10) -> set[tuple]:
    counted = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None]
    counted = [(doc, count) for doc, count in counted if count]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, count in counted for term in count)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    found = set()
    for item, own in asked.items():
        scored = []
        for doc, count in counted:
            m = 100 - 90 + (90 * sum(count.values()) * n_docs) // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m)) for t in own & set(count))
            if score > 0:
                scored.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


def made_up_documents() -> list[tuple[int | None, str | None]]:
    """Made-up texts with common and rare words, ties, copies, nulls and one long text."""
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(400)]
    odd = [None, "", "...", "Été ÉTÉ w1", "W1 w1, w1", "w1\x00w2", " ".join(rng.choices(words, k=9000))]
    return [*enumerate(texts + texts[:20] + odd), (None, "w1 w2"), (3, "w5 w6")]


ITEMS = [(1, "W1 w2 w3 w250"), (2, "w7"), (3, "nowhere"), (4, None), (5, ""), (6, "été w1 w1"), (1, "w9"), (None, "w11 w12"), (2, "w7")]


@pytest.mark.parametrize("segment, query_bytes, cells", [(1 << 21, 1 << 20, 1 << 26), (300, 8, 100)])
def test_ranking_is_that_of_a_plain_search(spark, monkeypatch, segment, query_bytes, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    rows = made_up_documents()
    docs = spark.createDataFrame([(d, t, 1, "clash") for d, t in rows], "doc_id long, text string, score int, terms string")
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, rank int")
    monkeypatch.setattr(lexical_search, "SEGMENT_ENTRIES", segment)
    found = search(index_documents(docs.repartition(3)), items, query_bytes=query_bytes).collect()
    assert len(found) == len({(r.item_id, r.rank) for r in found})
    assert {tuple(r) for r in found} == plain_search(rows, ITEMS)


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    no_docs = index_documents(spark.createDataFrame([], docs))
    assert search(no_docs, spark.createDataFrame([(1, "a")], items)).count() == 0
    some = index_documents(spark.createDataFrame([(1, "a"), (2, "b")], docs))
    assert search(some, spark.createDataFrame([], items)).count() == 0


def test_reading_stops_before_the_ends_of_the_lists():
    class Counted(np.ndarray):
        """An array that notes how far it was read."""

        read = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Counted.read = max(Counted.read, key.stop)
            return np.asarray(self)[key]

    n = 100_000
    scores = np.r_[np.full(10, 1000), np.ones(n - 10, int)].astype(np.int64)
    lists = [(np.arange(n), scores.view(Counted)), (np.arange(n), scores.view(Counted))]
    places, found = read_lists(lists, n, 10, 0)
    assert sorted(places) == list(range(10)) and set(found) == {2000}
    assert Counted.read < 1000


def test_query_over_whole_tables(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in documents(spark, sf0001).collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, sf0001, "benchmark").collect()]
    assert {tuple(r) for r in rank_documents(spark, sf0001).collect()} == plain_search(docs, items)
