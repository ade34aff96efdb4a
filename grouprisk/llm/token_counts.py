"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A chunk's first and last tokens may differ from those of the whole text. Two
neighbouring chunks are therefore spliced at an offset inside their overlap where
both begin a token, where both go on with the same tokens, and where the tokenizer's
own splitting rule parts the two characters that meet. Merges never cross
such a place, so the spliced tokens are those of the whole text. Where an
overlap holds no such place it is doubled, up to the whole chunk, and then the chunk
itself is doubled, so the work stays in proportion to the text.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from grouprisk.llm.textblocks import row_blocks, text_bytes

#: Characters in a chunk of a long text, and in the overlap of two chunks at first.
CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 9
#: Tokens after a splice that both chunks must agree on.
AGREEING = 4


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _starts(tokenizer, text: str, begin: int, end: int) -> tuple[list[int], list[int]]:
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return encoding.ids, [begin + a for a, _ in encoding.offsets]


class _Splits:
    """Whether a tokenizer always splits between two characters. Apostrophes depend on what is around them."""

    def __init__(self, tokenizer):
        self.rule, self.known = tokenizer.pre_tokenizer, {}

    def __call__(self, pair: str) -> bool:
        if pair not in self.known:
            sure = self.rule is not None and "'" not in pair
            self.known[pair] = sure and len(self.rule.pre_tokenize_str(pair)) == 2
        return self.known[pair]


def _splice(splits: _Splits, text: str, left, right, begin: int, end: int) -> tuple[int, int] | None:
    """Indexes of the first token after a common boundary in [begin, end), in both token lists."""
    (left_ids, left_at), (right_ids, right_at) = left, right
    # tokens of one character share its offset: the first of them counts
    places: dict[int, int] = {}
    for k in range(bisect_left(left_at, begin), len(left_at)):
        places.setdefault(left_at[k], k)
    for k in range(bisect_left(right_at, begin), len(right_at)):
        at = right_at[k]
        if at >= end:
            return None
        if at in places and right_at[k - 1] != at:
            j, ahead = places[at], right_ids[k : k + AGREEING]
            if len(ahead) == AGREEING and left_ids[j : j + AGREEING] == ahead and splits(text[at - 1 : at + 1]):
                return j, k
    return None


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, holding the tokens of two chunks at most, unless no splice is found."""
    # a special token that an end of a chunk cuts must not reach a splice
    margin = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0) + 1
    splits = _Splits(tokenizer)
    begin, end = 0, min(chunk, len(text))
    left, first, total = _starts(tokenizer, text, begin, end), 0, 0
    while end < len(text):
        width, splice = overlap, None
        while splice is None:
            start = max(begin, end - width)
            if start == begin:  # no place inside this chunk will do
                end = min(begin + 2 * (end - begin), len(text))
                left = _starts(tokenizer, text, begin, end)
                break
            width *= 2
            if any(splits(text[at - 1 : at + 1]) for at in range(start + margin, end - margin)):
                stop = min(end + chunk, len(text))
                right = _starts(tokenizer, text, start, stop)
                splice = _splice(splits, text, left, right, start + margin, end - margin)
        if splice is not None:
            total += splice[0] - first
            begin, end, left, first = start, stop, right, splice[1]
    return total + len(left[0]) - first


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 512,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens and over_limit (n_tokens > ``limit``).

    ``tokenizer_path`` is a file of the ``tokenizers`` library that every executor can open.
    Null and empty texts have no tokens. Nothing is truncated, and no tokens are added.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            texts = batch.column("text")
            _, offsets = text_bytes(texts)
            counts: list[int] = []
            for first, end in row_blocks(offsets, 1 << 20):
                block = [t or "" for t in texts.slice(first, end - first).to_pylist()]
                short = [t for t in block if len(t) <= chunk_chars]
                found = iter(tokenizer.encode_batch_fast(short, add_special_tokens=False))
                counts += [
                    len(next(found).ids)
                    if len(t) <= chunk_chars
                    else count_long(tokenizer, t, chunk_chars, overlap_chars)
                    for t in block
                ]
            n_bytes = offsets[1:] - offsets[:-1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_bytes, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )
