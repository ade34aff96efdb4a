"""Mined phrases against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from grouprisk.llm import collocations, textblocks
from grouprisk.llm.collocations import find_collocations
from grouprisk.llm.jobs import documents, mine_phrases


def plain_collocations(docs: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k : k + size])] += 1
    found = set()
    for lang, f in counts.items():
        covered = Counter()
        for phrase, a in f.items():
            if len(phrase) > 2 and a >= least:
                for size in range(2, len(phrase)):
                    for k in range(len(phrase) - size + 1):
                        covered[phrase[k : k + size]] = max(covered[phrase[k : k + size]], a)
        rows = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * covered[phrase] < 80 * a:
                cuts = [(2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


def made_up_documents() -> list[tuple[str | None, str | None]]:
    """Made-up texts with hot words, fixed phrases, repeated passages, nulls and one long piece."""
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(40)] + ["Été", "été", "x\x00y", "日本"]
    fixed = ["new york city hall", "of the", "all rights reserved by", "w1 w2 w3"]
    docs: list[tuple[str | None, str | None]] = [("en", None), (None, ""), (None, " ,;\n "), ("de", "of the\tof the")]
    for _ in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else vocabulary[int(rng.paretovariate(0.8)) % 44] for _ in range(rng.randrange(30))]
        docs.append((rng.choice(["en", "en", "fr", None, "und"]), "".join(p + rng.choice([" ", " ", " ", "  ", ", ", ".\n"]) for p in parts)))
    return [*docs, *docs[:50], ("en", "a b c d e " * 900), ("fr", "the same the same " * 300)]


@pytest.mark.parametrize("least, top, block", [(3, 2000, 3 << 19), (5, 12, 200)])
def test_phrases_are_those_of_a_plain_count(spark, monkeypatch, least, top, block):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    rows = made_up_documents()
    docs = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in rows], "lang string, text string, a int, phrase string")
    found = find_collocations(docs.repartition(3), least, top).collect()
    assert len(found) == len({(r.lang, r.rank) for r in found})
    assert {tuple(r) for r in found} == plain_collocations(rows, least, top)


def test_long_texts_are_cut_between_words_only():
    text = "one two,three four five.six " * 40
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    whole = [(n.tolist(), f.tolist()) for n, f, *_ in collocations._words(iter([batch]))]
    cut = textblocks.byte_slices.__defaults__
    textblocks.byte_slices.__defaults__ = (10,)
    try:
        parts = [(n.tolist(), f.tolist()) for n, f, *_ in collocations._words(iter([batch]))]
    finally:
        textblocks.byte_slices.__defaults__ = cut
    assert len(parts) > 10
    assert [sum(column, []) for column in zip(*parts)] == [sum(column, []) for column in zip(*whole)]


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_query_over_whole_tables(spark, sf001):
    docs = [(r.lang, r.text) for r in documents(spark, sf001).collect()]
    assert {tuple(r) for r in mine_phrases(spark, sf001).collect()} == plain_collocations(docs, 30, 2000)
