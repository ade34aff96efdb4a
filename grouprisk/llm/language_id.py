"""Language identification that labels spans of mixed-language text.

Each word is scored under every language by the letter groups it holds. Scripts
narrow the candidates: a word can only be in languages that use its script. The
Viterbi path through the word scores, with a penalty for each change of language,
labels every word, and the spans of equal labels make up the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.textblocks import byte_class, mix, row_blocks, run_hashes, runs, text_bytes

#: Buckets that letter groups are hashed to, for each language.
BUCKETS = 1 << 16
#: Bytes in a letter group: two- and four-byte groups within a word and its edges.
GROUPS = (2, 4)
#: Labelled documents that the model is learned from, at most, for each language.
TRAINING_DOCS = 2_000
#: What a change of language costs, in nats.
SWITCH_PENALTY = 12.0
#: Share of a language's training letters that a script needs to count as used by it.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
#: Words of a text searched in one go, and words times pairs of languages whose way back is held at once.
PART_WORDS, SEARCH_CELLS = 256, 1 << 26

#: Scripts by code point ranges of their letters; everything else alphabetic is "other".
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "devanagari": ((0x900, 0x97F),),
    "thai": ((0xE00, 0xE7F),),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x9FFF), (0x20000, 0x2FFFF)),
}
OTHER = len(SCRIPTS)

_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def script_of(code_point: int) -> int:
    for k, ranges in enumerate(SCRIPTS.values()):
        if any(low <= code_point <= high for low, high in ranges):
            return k
    return OTHER


#: Scripts of the code points below U+0800, whose characters take one or two bytes; -1: no letter.
_SHORT = np.array([script_of(c) if chr(c).isalpha() else -1 for c in range(0x800)], np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Log-probability of each hashed letter group: one row per bucket, one column per language.
    scores: np.ndarray
    #: Whether a language uses a script: scripts by languages.
    uses: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, scripts and rows of the words that hold a letter."""
    starts, ends = runs(_LETTERS[data], offsets)
    if not len(starts):
        return starts, ends, starts, starts
    lead = data[starts].astype(np.int64)
    second = data[np.minimum(starts + 1, len(data) - 1)].astype(np.int64)
    code = np.where(lead < 0x80, lead, ((lead & 0x1F) << 6) | (second & 0x3F))
    script = np.where(lead < 0xE0, _SHORT[code], -1)
    for k in np.flatnonzero(script < 0):  # longer characters, or a first character that is no letter
        word = data[starts[k] : ends[k]].tobytes().decode("utf-8", "replace")
        script[k] = next((script_of(ord(c)) for c in word if c.isalpha()), -1)
    keep = script >= 0
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return starts[keep], ends[keep], script[keep], rows[keep]


def _group_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the letter groups of all words, and where each word's groups begin.

    A word is read with one space before and after it, so that its edges count.
    """
    lengths = ends - starts + 2
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()))
    source = place - np.repeat(firsts - starts + 1, lengths)
    letters = _LOWER[data[np.clip(source, 0, len(data) - 1)]].astype(np.uint64)
    letters[firsts] = letters[firsts + lengths - 1] = 32
    padded = np.concatenate([letters, np.zeros(max(GROUPS), np.uint64)])
    left = np.repeat(firsts + lengths, lengths) - place  # letters from here to the word's end
    codes = []
    for size in GROUPS:
        code = np.full(len(place), size, np.uint64)
        for k in range(size):
            code = (code << np.uint64(8)) | np.where(left > k, padded[k : k + len(place)], 0).astype(np.uint64)
        codes.append((mix(code) % np.uint64(BUCKETS)).astype(np.int64))
    return np.stack(codes, 1), firsts


def _count_task(languages: tuple[str, ...]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = np.zeros((len(languages), BUCKETS), np.int64)
        scripts = np.zeros((len(languages), OTHER + 1), np.int64)
        for batch in batches:
            names = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            data, offsets = text_bytes(batch.column("text"))
            for first, end in row_blocks(offsets):
                own = data[offsets[first] : offsets[end]]
                starts, ends, script, rows = _words(own, offsets[first : end + 1] - offsets[first])
                if not len(starts):
                    continue
                lang = names[first:end][rows]
                np.add.at(scripts, (lang, script), ends - starts)
                codes, _ = _group_codes(own, starts, ends)
                of = np.repeat(lang, ends - starts + 2)
                for k in range(codes.shape[1]):
                    groups += np.bincount(of * BUCKETS + codes[:, k], minlength=groups.size).reshape(groups.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array([groups.astype("<i8").tobytes()]), pa.array([scripts.astype("<i8").tobytes()])],
            ["groups", "scripts"],
        )

    return count


def learn_languages(labelled: DataFrame, per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from the rows of ``labelled`` (text, lang) whose text and lang are not null.

    At most about ``per_language`` documents of each language are read closely, picked by the
    hash of their text; the counts come back as one block per task.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros((OTHER + 1, 0), bool))
    share = F.lit(1.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(per_language / size)).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.where(draw < share).select("lang", "text").repartition(16)
    groups = np.zeros((len(languages), BUCKETS), np.float64)
    scripts = np.zeros((len(languages), OTHER + 1), np.float64)
    for row in chosen.mapInArrow(_count_task(languages), "groups binary, scripts binary").toLocalIterator():
        groups += np.frombuffer(row.groups, "<i8").reshape(groups.shape)
        scripts += np.frombuffer(row.scripts, "<i8").reshape(scripts.shape)
    smoothed = groups + 0.5
    scores = np.log(smoothed / smoothed.sum(1, keepdims=True)).T
    uses = (scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)).T
    return LanguageModel(languages, np.ascontiguousarray(scores, np.float32), uses)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The label of each word of one text on the best path; ``scores`` has words by languages."""
    return best_paths(scores, np.array([0, len(scores)]), penalty)


def best_paths(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The label of each word on the best path of its text; the words of text k are ``bounds[k] : bounds[k + 1]``.

    One language for all words is the best path if no run of words gains more than half the penalty
    under any other, since a path with n changes has at most n + 1 such runs. Only other texts need
    the full dynamic programme.
    """
    path, open_ = np.empty(len(scores), np.int64), []
    room = max(1, SEARCH_CELLS // scores.shape[1] ** 2)
    for a, b in zip(bounds, bounds[1:]):
        own = scores[a:b]
        best = int(own.sum(0).argmax())
        gains = np.cumsum(own - own[:, [best]], axis=0)
        lowest = np.minimum.accumulate(np.vstack([np.zeros((1, scores.shape[1])), gains[:-1]]), axis=0)
        if (gains - lowest).max() <= penalty / 2:
            path[a:b] = best
            continue
        open_.append((a, b))
        if sum(end - start for start, end in open_) > room:
            _search(scores, open_, penalty, path)
            open_ = []
    if open_:
        _search(scores, open_, penalty, path)
    return path


def _search(scores: np.ndarray, texts: list[tuple[int, int]], penalty: float, path: np.ndarray) -> None:
    """Write the best path of each text (first word, end) to ``path``, by the Viterbi algorithm.

    Texts are cut into parts that are all searched side by side, word by word, once for every label that
    the word before the part can have. The parts of a text are then joined by their best sums.
    """
    n_labels = scores.shape[1]
    parts = np.array([(k, at, min(PART_WORDS, b - at)) for k, (a, b) in enumerate(texts) for at in range(a, b, PART_WORDS)])
    order = np.argsort(-parts[:, 2], kind="stable")
    starts, lengths = parts[order, 1], parts[order, 2]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # parts with more than k words
    total = np.where(np.eye(n_labels, dtype=bool), 0.0, -np.inf) + np.zeros((len(parts), 1, 1))
    back = np.empty((lengths.sum(), n_labels, n_labels), np.int8 if n_labels < 128 else np.int32)
    rows = np.concatenate([[0], np.cumsum(active)])
    stay = np.arange(n_labels)
    for k, n in enumerate(active):
        now = total[:n]
        top = now.argmax(2)[:, :, None]
        changed = np.take_along_axis(now, top, 2) - penalty
        back[rows[k] : rows[k + 1]] = np.where(changed > now, top, stay)
        total[:n] = np.maximum(changed, now) + scores[starts[:n] + k][:, None, :]

    place = np.argsort(order)  # from a part's number to its row
    before, label = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    firsts = np.flatnonzero(np.diff(parts[:, 0], prepend=-1))
    for first, end in zip(firsts, [*firsts[1:], len(parts)]):
        best, came = np.zeros(n_labels), []
        for part in place[first:end]:
            sums = best[:, None] + total[part]
            came.append(sums.argmax(0))
            best = sums.max(0)
        last = int(best.argmax())
        for part, source in zip(place[first:end][::-1], came[::-1]):
            label[part], before[part] = last, source[last]
            last = int(source[last])
    for k in range(len(active) - 1, -1, -1):
        n = active[k]
        path[starts[:n] + k] = label[:n]
        label[:n] = back[np.arange(rows[k], rows[k + 1]), before[:n], label[:n]]


def label_block(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
    """For each row: language, share of its letters in that language, and the labelled spans in bytes."""
    starts, ends, script, rows = _words(data, offsets)
    out: list[tuple] = [(UNKNOWN, 0.0, [])] * (len(offsets) - 1)
    if not len(starts) or not model.languages:
        return out
    # a block repeats most of its words, so each is scored once
    _, first, word = np.unique(run_hashes(_LOWER[data], starts, ends), return_index=True, return_inverse=True)
    codes, firsts = _group_codes(data, starts[first], ends[first])
    letters = model.scores[codes[:, 0]]
    for k in range(1, codes.shape[1]):
        letters += model.scores[codes[:, k]]
    scores = np.add.reduceat(letters, firsts, axis=0).astype(np.float64)[word]
    uses = model.uses[script]
    uses |= ~uses.any(1, keepdims=True)  # a script nobody uses says nothing
    scores[~uses] -= 1e3
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    found = np.unique(rows)
    paths = best_paths(scores, np.append(bounds[found], len(rows)))
    for row in found:
        a, b = bounds[row], bounds[row + 1]
        path = paths[a:b]
        sizes = np.bincount(path, weights=ends[a:b] - starts[a:b], minlength=len(model.languages))
        top = int(sizes.argmax())
        cuts = np.flatnonzero(np.diff(path)) + 1
        begin, stop = np.r_[0, cuts], np.r_[cuts, b - a]
        spans = [
            {"start": int(starts[a + i] - offsets[row]), "end": int(ends[a + j - 1] - offsets[row]), "lang": model.languages[path[i]]}
            for i, j in zip(begin, stop)
        ]
        out[row] = (model.languages[top], float(sizes[top] / sizes.sum()), spans)
    return out


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score and spans.

    ``spans`` are byte ranges of the UTF-8 text with the language of each, ``lang_pred`` is the
    language of most letters and ``score`` its share of them. Null texts and texts without letters
    get ``und``, a score of 0 and no spans. Only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found: list[tuple] = []
            for first, end in row_blocks(offsets):
                found += label_block(
                    shared.value, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
                )
            names, scores, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        label,
        f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>",
    )


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold a document belongs to: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
