"""Encoding texts with a SentencePiece BPE model, and decoding them again.

BPE merges the best pair of neighbouring pieces until none is left. The result is the one
sequence of pieces in which every two neighbours, merged anew, come out as themselves. So a
text can be read from left to right: take the longest piece that starts here, check it against
the piece before, try shorter ones, and step back where none fits. Positions that failed are
remembered in a bit field, so no position is tried twice.

Where no piece of the vocabulary goes on from a character to a blank, words never influence
each other. Each distinct word is then encoded once and looked up from there on.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grouprisk.llm.textblocks import gather, row_blocks, text_bytes

#: What the models write for a blank.
BLANK = "▁"
#: Characters of text encoded at once, and of distinct words remembered by a Python worker.
PART_CHARS, KNOWN_CHARS = 1 << 20, 1 << 23
#: Pairs of pieces whose check is remembered.
KNOWN_PAIRS = 1 << 18
#: What the SentencePiece library decodes an unknown piece to.
UNKNOWN_TEXT = " ⁇ "

NEVER, NOTHING = float("-inf"), (-1, (0, ""))
_WORD_END = re.compile(f"[^ {BLANK}](?=[ {BLANK}])")


def _replace_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _replace_byte)


class Neighbours(dict):
    """Whether two neighbouring pieces, merged anew, come out as themselves."""

    def __init__(self, merge: Callable[[str], list[str]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) > KNOWN_PAIRS:
            self.clear()
        self[pair] = fits = self.merge(pair[0] + pair[1]) == [*pair]
        return fits


class PieceModel(dict):
    """A BPE model. As a mapping it gives the number of every word asked for, encoding it if it is new."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        norm, kinds = model.normalizer_spec, model.SentencePiece
        plain = norm.escape_whitespaces and not norm.remove_extra_whitespaces and not norm.precompiled_charsmap
        odd = any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not plain or odd:
            raise ValueError("only BPE models without normalisation, user-defined or unused pieces are supported")
        self.prefix = " " if norm.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): k for k, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.unknown = next(k for k, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.texts = [p.piece.replace(BLANK, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        self.texts[self.unknown] = UNKNOWN_TEXT.encode()
        self.silent = np.array([not text and k not in self.byte_ids.values() for k, text in enumerate(self.texts)])
        self.blanks = np.array([p.type == kinds.NORMAL and p.piece.startswith(BLANK) for p in model.pieces])
        for value, k in self.byte_ids.items():
            self.texts[k] = bytes([value])

        usable = [p for p in self.scores if self.merge(p) == [p]]
        self.shorter: dict[str, str] = {}
        known = set(usable)
        self.automaton = ahocorasick.Automaton()
        for piece in usable:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
            if len(piece) > 1:
                self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in known), piece[0])
        self.automaton.make_automaton()
        inner = re.compile(f"[^{BLANK}]{BLANK}")
        self.words = None if any(inner.search(p) for p in usable) else re.compile(f"[ {BLANK}]+[^ {BLANK}]*|[^ {BLANK}]+")
        self.fits = Neighbours(self.merge)
        self.forget()

    def forget(self) -> None:
        """Drop the words encoded so far."""
        self.clear()
        self.chars, self.flat, self.ends = 0, array("i"), array("q", [0])

    def merge(self, text: str) -> list[str]:
        """Merge the best pair of neighbours, the leftmost of equals, until no pair is a piece."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            merged = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(merged)
            if best == NEVER:
                break
            k = merged.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def split(self, text: str) -> list[str]:
        """The pieces of a text, blanks written as in the model. Characters without a piece stand alone."""
        search, fits, shorter, last, stop = self.automaton.iter_long, self.fits, self.shorter, "", len(text)
        failed, any_failed = bytearray(stop // 8 + 1), False
        pieces: list[str] = []
        at, piece = 0, ""
        while True:
            if not piece:
                end, (before, piece) = next(search(text, at), NOTHING)
                if end - before != at:
                    piece = text[at]  # no piece starts here
            end = at + len(piece)
            if (not last or fits[last, piece]) and not (any_failed and failed[end >> 3] >> (end & 7) & 1):
                pieces.append(piece)
                if end == stop:
                    return pieces
                at, last, piece = end, piece, ""
            elif piece in shorter:
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                any_failed = True
                piece = pieces.pop()
                at -= len(piece)
                last = pieces[-1] if pieces else ""

    def __missing__(self, word: str) -> int:
        pieces = self.split(word.replace(" ", BLANK))
        found = [*map(self.ids.get, pieces)]
        if None in found:  # a character without a piece becomes its bytes
            other = lambda piece: [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]
            found = [k for piece, known in zip(pieces, found) for k in ([known] if known is not None else other(piece))]
        self.flat.extend(found)
        self.ends.append(len(self.flat))
        self.chars += len(word)
        self[word] = number = len(self.ends) - 2
        return number

    def number_words(self, text: str) -> np.ndarray:
        """The numbers of a text's words, found part by part where words are independent."""
        found, start, prefix = [np.zeros(0, np.int64)], 0, self.prefix
        while start < len(text):
            cut = _WORD_END.search(text, start + PART_CHARS) if self.words else None
            end = cut.end() if cut else len(text)
            part = prefix + text[start:end]
            words = self.words.findall(part) if self.words else [part]
            found.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            start, prefix = end, ""
        return np.concatenate(found)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the ``len + 1`` offsets of the texts into them."""
        if self.chars > KNOWN_CHARS:
            self.forget()
        numbers = [self.number_words(text) for text in texts]
        words = np.concatenate([np.zeros(0, np.int64), *numbers])
        ends = np.array(self.ends)
        lengths = np.diff(ends)[words]
        bounds = np.cumsum([0, *map(len, numbers)])
        return gather(np.array(self.flat), ends[words], lengths), np.concatenate([[0], np.cumsum(lengths)])[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids. A blank that the encoding put in front is taken off."""
        silent = self.silent[ids]
        runs = np.split(ids, np.flatnonzero(silent)) if silent.any() else [ids]  # bytes never join across a silent id
        text = "".join(b"".join(map(self.texts.__getitem__, run.tolist())).decode("utf-8", "replace-each-byte") for run in runs)
        first = silent.argmin() if len(ids) else 0
        return text[1:] if self.prefix and len(ids) and self.blanks[ids[first]] else text


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per row of ``docs``: doc_id and the ``ids`` of its text, without begin or end ids.

    ``model_path`` is a SentencePiece BPE model that every executor can open. Null and empty texts have
    no ids. Whole texts are encoded; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for first, end in row_blocks(offsets):
                rows = batch.slice(first, end - first)
                ids, bounds = model.encode([text or "" for text in rows.column("text").to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with the ``text`` that their ids stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            lists = batch.column("ids").fill_null(pa.scalar([], pa.list_(pa.int32())))
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = pa.array([model.decode(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
