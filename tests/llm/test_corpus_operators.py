"""Each corpus operator against a plain version of itself, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from grouprisk.llm import decontamination, exact_copies, language_id, near_duplicates, repeated_text, token_counts
from grouprisk.llm.components import connected_components
from grouprisk.llm.mixing import mix_sources, solve_duals
from grouprisk.llm.quality_resampling import resample
from grouprisk.llm.sharding import assign_shards, fill_table

SCHEMA = "doc_id long, text string, lang string, source string, bucket int, id string, items int"
WORDS = "the and of to in règle große niño house river stone light winter summer paper train".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(words))


def texts() -> list[str | None]:
    """Made-up texts: plain, copied, nearly copied, sharing a passage, repetitive, empty, null and long."""
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (3, 40, 60, 120, 400)]
    shared = sentence(rng, 25)
    near = base[3].split()
    near[60] = "changed"
    odd = [None, "", " ", "\n\t ", "!!! ... ???", "a", "日本語のテキスト", "\x00 nul \x00", "ab " * 150, "x" * 5000]
    mixed = [f"{sentence(rng, 10)} {shared} {sentence(rng, 10)}" for _ in range(3)]
    return [*base, base[1], base[2].replace(" ", " \n", 3), " ".join(near), *odd, *mixed, sentence(rng, 9000)]


def documents(spark, rows=None):
    rows = [(k, t) for k, t in enumerate(texts())] if rows is None else rows
    full = [(i, t, "en", None if (i or 0) % 5 == 0 else f"s{i % 3}", 7, "clash", 1) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_repeats_are_the_bytes_a_direct_search_finds(spark):
    seen, expected = {}, {}
    for doc, text in enumerate(texts()):
        raw, hit = (text or "").encode(), np.zeros(len((text or "").encode()), bool)
        for k in range(len(raw) - 99):
            if seen.setdefault(raw[k : k + 100], (doc, k)) != (doc, k):
                hit[k : k + 100] = True
        kept = bytes(b for b, h in zip(raw, hit) if not h)
        spans = int((np.diff(np.r_[0, hit.astype(int)]) == 1).sum())
        expected[doc] = (len(raw), int(hit.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = by_id(repeated_text.find_repeats(documents(spark)))
    assert {k: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for k, r in found.items()} == expected
    assert sum(e[1] for e in expected.values()) > 500


def test_shards_merge_to_the_order_of_all_suffixes():
    rng = random.Random(1)
    strings = ["".join(rng.choice("ab") for _ in range(30)).encode() for _ in range(12)]
    places = np.array([(k, 0) for k in range(12)], [("doc", "<i8"), ("start", "<i8")])
    marked = repeated_text.repeated_windows(strings, places, 6, shard=64)
    first = {}
    for k, s in enumerate(strings):
        again = [first.setdefault(s[i : i + 6], (k, i)) != (k, i) for i in range(len(s) - 5)]
        assert marked[k].tolist() == again


def test_rows_that_share_an_id_keep_their_text(spark):
    text = sentence(random.Random(2), 50)
    rows = repeated_text.find_repeats(documents(spark, [(1, text), (1, text), (None, "short")])).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 60])
def test_leaks_are_the_windows_a_direct_search_finds(spark, automaton_bytes):
    docs = texts()
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(3, " ".join(docs[3].split()[20:45]).upper().replace("È", "è").replace("SS", "ß").replace("Ñ", "ñ")), (10, "A!"), (7, None), (8, ""), (None, docs[4]), (20, docs[20])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        own = words(text) if item is not None else []
        for k in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows[tuple(own[k : k + 10])].add(item)
    found = by_id(decontamination.find_contamination(documents(spark), bench, automaton_bytes=automaton_bytes))
    hits = 0
    for doc, text in enumerate(docs):
        own, hit, ids = words(text), set(), set()
        for window, of in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= of
        assert (found[doc].n_words, found[doc].hit_words, found[doc]["items"]) == (len(own), sorted(hit), sorted(ids)), doc
        hits += len(hit)
        spans, places = [], [m.span() for m in decontamination.WORD.finditer(text or "")]
        for k in sorted(hit):
            start = spans.pop()[0] if k - 1 in hit else places[k][0]
            spans.append((start, places[k][1]))
        assert [tuple(s) for s in found[doc].spans] == spans
    assert hits > 50


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(10)]
    table, fewer = fill_table(names, 1009), fill_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.1 * 1009
    docs = documents(spark, [*enumerate(texts()), (None, "a"), (None, "b"), (3, "again")])
    rows = assign_shards(docs.withColumn("shard", F.lit("old")), names, size=1009).collect()
    assert len(rows) == len(texts()) + 3 and {r.shard for r in rows} <= set(names)
    assert len({r.shard for r in rows if r.doc_id == 3}) == 1


def test_good_documents_are_sampled(spark):
    rng = random.Random(4)
    rows = [(k, sentence(rng, 60) if k % 4 else " ".join(f"{w} %%%" for w in sentence(rng, 60).split())) for k in range(400)]
    docs = documents(spark, [*rows, (400, None), (401, "")])
    target = docs.where("doc_id % 4 = 1 and doc_id < 400")
    kept = by_id(resample(docs, target, 300 / 402))
    assert sum(r.kept for r in kept.values()) in range(299, 303)
    assert sum(kept[k].kept for k in range(400) if k % 4) >= 295
    assert resample(docs.limit(0), docs.limit(0), 0.5).count() == 0


def test_long_texts_have_the_tokens_of_the_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = token_counts.load_tokenizer(path), random.Random(3)
    pool = ["the ", "Éau ", "  ", "\n\n", "<|endoftext|>", "don't ", "12345 ", "x" * 40, " a", "漢字", "🙂 "]
    made_up = ["".join(rng.choice(pool) for _ in range(rng.randrange(1, 400))) for _ in range(60)]
    rows = [*enumerate([*texts(), *made_up])]
    found = by_id(token_counts.count_tokens(documents(spark, rows), path, chunk_chars=64, overlap_chars=8))
    for doc, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[doc].n_tokens, found[doc].over_limit, found[doc].n_bytes) == (n, n > 512, len((text or "").encode()))


def test_long_texts_without_spaces_are_encoded_about_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng, read = token_counts.load_tokenizer(path), random.Random(4), []

    class Counted:
        pre_tokenizer, get_added_tokens_decoder = tokenizer.pre_tokenizer, tokenizer.get_added_tokens_decoder

        def encode(self, text, **settings):
            read.append(len(text))
            return tokenizer.encode(text, **settings)

    letters = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(30_000))
    stops = "".join(c + "\u3002" * (rng.random() < 0.05) for c in letters)
    table = "\n".join(f"{rng.randrange(10**6)},{rng.choice(WORDS)}" for _ in range(4000))
    for text, most in ((stops, 1.5), (table, 1.5), (letters, 2.5)):
        read.clear()
        n = token_counts.count_long(Counted(), text, chunk=2048, overlap=256)
        assert n == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert sum(read) < most * len(text)


def test_languages_are_told_apart_and_mixed_texts_split(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.learn_languages(docs.where(language_id.fold(F.col("doc_id")) != 0))
    held_out = docs.where(language_id.fold(F.col("doc_id")) == 0)
    found = held_out.select("doc_id", "lang").join(language_id.label_languages(held_out, model), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97 and found.score.between(0, 1).all()

    parts = {r.lang: r.text[:400].rsplit(" ", 1)[0] for r in held_out.where("lang in ('de', 'en') and length(text) > 500").orderBy("doc_id").collect()}
    rows = [(0, f"{parts['de']} {parts['en']}"), (1, None), (2, "12 !? …"), (3, ""), (4, "Ελληνικά")]
    labelled = by_id(language_id.label_languages(documents(spark, rows), model))
    assert [s.lang for s in labelled[0].spans] == ["de", "en"]
    assert abs(labelled[0].spans[0].end - len(parts["de"].encode())) < 40
    assert [labelled[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and labelled[4].lang_pred in model.languages


def test_best_path_is_the_best_of_all_paths():
    from itertools import product

    rng = np.random.default_rng(0)
    for _ in range(30):
        scores = rng.normal(0, 3, (6, 3))
        value = lambda p: scores[np.arange(6), list(p)].sum() - 2.0 * np.count_nonzero(np.diff(p))
        assert value(language_id.best_path(scores, 2.0)) == pytest.approx(max(map(value, product(range(3), repeat=6))))
    two_runs = np.array([[10.0, -50, 0], [-50, 10, 0]])  # neither gains more than the penalty alone
    assert language_id.best_path(two_runs, 12.0).tolist() == [0, 1]


def test_long_and_short_texts_searched_together_take_their_best_paths(monkeypatch):
    rng, penalty = np.random.default_rng(1), 4.0
    bounds = np.cumsum([0, 1, 40, 3, 700, 2, 256, 90])
    scores = rng.normal(0, 1, (bounds[-1], 3)) + 2 * np.eye(3)[rng.integers(0, 3, bounds[-1] // 20 + 1).repeat(20)[: bounds[-1]]]

    def best_sum(own: np.ndarray) -> float:
        total = np.zeros(3)
        for row in own:
            total = np.maximum(total, total.max() - penalty) + row
        return total.max()

    for words, cells in ((256, 1 << 26), (7, 900)):
        monkeypatch.setattr(language_id, "PART_WORDS", words)
        monkeypatch.setattr(language_id, "SEARCH_CELLS", cells)
        path = language_id.best_paths(scores, bounds, penalty)
        for a, b in zip(bounds, bounds[1:]):
            value = scores[np.arange(a, b), path[a:b]].sum() - penalty * np.count_nonzero(np.diff(path[a:b]))
            assert value == pytest.approx(best_sum(scores[a:b]))


def test_mixture_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(k, sentence(rng, rng.randrange(1, 60)), None, None if k % 7 == 0 else "abcdef"[k % 11 % 6], 0, "", 0) for k in range(3000)]
    rows += [(3000, None, None, "empty", 0, "", 0), (3001, "one", None, "tiny", 0, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).toPandas()
    assert len(found) == len(rows) and found.equals(found) and (found.taken <= 3 * found["size"]).all()
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len((row[1] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, open_ = {}, set(order)
    while True:  # share by weight, cap, and share again what is left
        left = sum(sizes.values()) - sum(target.values())
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        open_ -= over
    target |= {s: level * weights[s] for s in open_}
    for source, rows_ in found.groupby(found.source.fillna("null")):
        expected = target[None if source == "null" else source]
        assert rows_.target.iloc[0] == pytest.approx(expected)
        assert abs(rows_.taken.sum() - expected) <= 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_rates_meet_targets_far_from_their_sources(spark):
    rows = [(10, 6.0), (10, 600.0), (1000, 0.001), (7, 7.0), (3, 3e8), (5, 0.0), (0, 0.0)]
    for row in solve_duals(spark.createDataFrame(rows, "source_size long, target double")).collect():
        assert row.rate * row.source_size == pytest.approx(row.target, rel=1e-12)


def test_similar_documents_share_a_class(spark):
    rng = random.Random(8)
    rows, docs = [], [sentence(rng, 100) for _ in range(20)]
    for k, text in enumerate(docs):
        for copy in range(k % 5 + 1):
            own = text.split()
            for _ in range(copy):
                own[rng.randrange(100)] = f"edit{rng.random()}"
            rows.append((len(rows), " ".join(own)))
    rows += [(len(rows) + k, t) for k, t in enumerate(texts())] + [(None, docs[0])]
    shingles = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, bool(w)))} for i, t in rows if i is not None for w in [re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())]}
    root = {i: i for i in shingles}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in shingles:
        for b in range(a):
            if shingles[a] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    found = by_id(near_duplicates.join_similar(documents(spark, rows)))
    assert {i: found[i].class_id for i in root} == {i: find(i) for i in root}
    assert found[None].class_id == found[0].class_id
    assert near_duplicates.join_similar(documents(spark).limit(0)).count() == 0


def test_copies_that_only_resemble_their_original_share_its_class(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(3):
        original = [f"w{rng.randrange(5000)}" for _ in range(400)]
        rows.append((len(rows), " ".join(original)))
        for _ in range(80):  # alike to 0.82 with the original, and to 0.68 with each other
            own = list(original)
            for k in rng.sample(range(0, 400, 6), 8):
                own[k] = f"edit{rng.random()}"
            rows.append((len(rows), " ".join(own)))
    found = by_id(near_duplicates.join_similar(documents(spark, rows)))
    assert all(found[k].class_id == k // 81 * 81 for k in range(len(rows)))
    assert all(found[k].n_links >= 80 for k in (0, 81, 162))


def test_similar_pairs_within_a_common_template_are_linked(spark):
    rng = random.Random(10)
    template, rows = [f"t{k}" for k in range(600)], []
    for _ in range(600):  # made-up pairs alike to 0.85 or more, and to less than 0.8 with all others
        own = list(template)
        for k in rng.sample(range(0, 600, 6), 7):
            own[k] = f"edit{rng.random()}"
        for _ in range(2):
            copy = list(own)
            for k in rng.sample(range(3, 600, 6), 5):
                copy[k] = f"edit{rng.random()}"
            rows.append((len(rows), " ".join(copy)))
    found = by_id(near_duplicates.join_similar(documents(spark, rows)))
    assert [(found[k].class_id, found[k].n_links) for k in range(len(rows))] == [(k // 2 * 2, 1) for k in range(len(rows))]


@pytest.mark.parametrize("block", [1024, 50])
def test_links_are_counted_within_a_class(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(11)
    original, rows = [f"w{k}" for k in range(400)], []
    for k in range(300):  # made-up copies with one changed word each, so all are alike
        rows.append((k, " ".join([*original[:k], f"edit{rng.random()}", *original[k + 1 :]])))
    rows += [(5, rows[5][1]), (300, rows[7][1])]  # delivered twice, and a copy
    found = near_duplicates.join_similar(documents(spark, rows)).collect()
    assert len(found) == 302 and {(r.class_id, r.n_links) for r in found} == {(0, 299)}


def test_pruning_follows_the_posterior():
    from math import isclose

    grid = (np.arange(200_000) + 0.5) / 200_000
    for compared, tolerance in ((16, 1e-3), (96, 1e-6)):
        fewest = near_duplicates.fewest_matches(compared, 0.8, tolerance)
        for m, passes in ((fewest, True), (fewest - 1, False)):
            density = grid**m * (1 - grid) ** (compared - m)
            assert (density[grid > 0.8].sum() / density.sum() >= tolerance) == passes
    assert isclose(near_duplicates.fewest_matches(1, 0.8, 0.0), 0)


def test_components_of_a_long_chain(spark):
    rows = [(k, k + 1) for k in range(200)] + [(1000, 1001), (1000, 1002), (5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(201)}, 1000: 1000, 1001: 1000, 1002: 1000}


@pytest.mark.parametrize("table_bytes", [1 << 26, 2000])
def test_copies_are_equal_but_for_whitespace(spark, table_bytes):
    rows = [*enumerate(texts()), (50, texts()[1]), (50, texts()[1]), (None, "a"), (None, "alone")]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())] += 1
    assert Counter(map(tuple, exact_copies.find_copies(documents(spark, rows), table_bytes).collect())) == expected


def test_similarity_join_reads_all_texts_twice_only(spark):
    # made-up texts: families of edited copies, and texts like no other
    rows = [(10 * k + j, " ".join(f"w{k}x{i}" for i in range(40)) + f" end{j}") for k in range(20) for j in range(1 + 3 * (k % 2))]
    met = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            met.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).mapInArrow(count, "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.join_similar(docs).collect()}
    assert found == {i: (i // 10 * 10, 3 * (i // 10 % 2)) for i, _ in rows}
    assert met.value == 2 * len(rows)
