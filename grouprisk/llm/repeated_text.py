"""Removing passages that already occur earlier in the corpus, across all documents.

A passage counts as repeated if it lies in a string of at least ``length`` bytes that
also starts earlier. Such strings are found with Burrows-Wheeler transforms:
texts are cut into shards, each shard is transformed on its own, and the shards are merged by
refining the order in which their suffixes interleave, one symbol at a time
(Holt and McMillan, Bioinformatics 2014). After ``length`` refinements, neighbours
that were never told apart are the repeated intervals.

Shards from all over the corpus can only be merged where they meet, so strings are
brought together by an anchor: the substring with the smallest hash among those inside
the string. Equal strings have equal anchors, and the text around an anchor that occurs
once never leaves its document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.textblocks import mix, row_blocks, text_bytes

#: Bytes of an anchor. It must be shorter than the repeated strings.
ANCHOR = 32
#: Text bytes for each bucket of anchors; buckets hold equal shares, whatever the corpus size.
BUCKET_BYTES = 56 << 20
#: Symbols of a shard, which is sorted by itself, and of the shards merged at once. These fit a
#: core's cache. An anchor's texts are always merged together, even if they are more.
SHARD, MERGED = 1 << 15, 1 << 17
#: Windows handled at once, and the bits that hold their place.
PIECE, PLACE_BITS = 1 << 20, 24

#: A stretch of neighbouring windows that share an anchor.
STRETCH = np.dtype([("doc", "<i8"), ("start", "<i8"), ("tag", "<u8"), ("windows", "<i4"), ("known", "<i4")])


def anchored_stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, window counts and anchor hashes of the stretches of one text or block of texts."""
    windows = len(data) - length + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, size, factor = data.astype(np.uint64) + np.uint64(1), 1, np.uint64(0x9E3779B97F4A7C15)
    whole, done = None, 0  # hashes of substrings of ANCHOR bytes, from those of powers of two
    with np.errstate(over="ignore"):
        while True:
            if ANCHOR & size:
                if whole is None:
                    whole = hashes
                else:
                    n = len(data) - done - size + 1
                    whole = whole[:n] * factor + hashes[done : done + n]
                done += size
            if size * 2 > ANCHOR:
                break
            hashes = hashes[:-size] * factor + hashes[size:]
            factor, size = factor * factor, size * 2
    tags = mix(whole)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, span, inside = (tags & ~low) | np.arange(len(tags), dtype=np.uint64), 1, length - ANCHOR + 1
    while span * 2 <= inside:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:windows], least[inside - span : inside - span + windows])
    place = (least & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return starts, np.diff(np.append(starts, windows)), tags[place[starts]]


def block_stretches(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """The stretches of every text of a block; none reaches into another text."""
    found = []
    for begin in range(0, max(len(data) - length + 1, 0), PIECE):
        starts, counts, tags = anchored_stretches(data[begin : begin + PIECE + length - 1], length)
        starts = starts + begin
        rows = np.searchsorted(offsets, starts, side="right") - 1
        # Windows that run over the end of a text are none; the stretch may go on in the next text.
        ends = starts + counts
        while len(starts):
            last = np.minimum(ends, np.maximum(offsets[rows + 1] - length + 1, starts))
            out = np.zeros(len(starts), STRETCH)
            out["doc"], out["start"], out["tag"], out["windows"] = ids[rows], starts - offsets[rows], tags, last - starts
            found.append(out[out["windows"] > 0])
            more = ends > offsets[rows + 1]
            starts, ends, tags, rows = offsets[rows + 1][more], ends[more], tags[more], rows[more] + 1
    return np.concatenate(found) if found else np.zeros(0, STRETCH)


def _deal(
    stretches: np.ndarray, buckets: int, texts: list[bytes] | None = None, by_document: bool = False
) -> Iterator[pa.RecordBatch]:
    """One row per bucket, which an anchor or else a document belongs to.

    Stretches whose answer is known are dealt out by document too, so that no anchor piles them up.
    """
    known = (stretches["known"] > 0) | by_document
    key = np.where(known, mix(stretches["doc"].astype(np.uint64)), stretches["tag"])
    bucket = (key >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, stretches = bucket[order].astype(np.int64), stretches[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    begin, end = np.r_[0, cuts], np.r_[cuts, len(bucket)]
    if not len(bucket):
        return
    codec = pa.Codec("zstd", compression_level=1)
    packed, bodies, sizes = [], [], []
    for a, b in zip(begin, end):
        columns = [stretches[name][a:b] for name in STRETCH.names]
        columns[0] = np.diff(columns[0], prepend=0)
        raw = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
        packed.append(codec.compress(raw, asbytes=True))
        body = b"".join([texts[k] for k in order[a:b]]) if texts is not None else b""
        bodies.append(codec.compress(body, asbytes=True) if body else b"")
        sizes.append(len(body))
    yield pa.RecordBatch.from_arrays(
        [pa.array(bucket[begin], pa.int64()), pa.array(end - begin, pa.int64()), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64()), pa.array(bodies, pa.binary())],
        ["bucket", "n", "stretches", "size", "texts"],
    )


_DEALT = "bucket long, n long, stretches binary, size long, texts binary"


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, bytes]]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for n, packed, size, body in zip(*(batch.column(c).to_pylist() for c in ("n", "stretches", "size", "texts"))):
            raw = np.frombuffer(codec.decompress(packed, n * STRETCH.itemsize, asbytes=True), np.uint8)
            out, at = np.zeros(n, STRETCH), 0
            for name in STRETCH.names:
                width = STRETCH[name].itemsize
                out[name] = np.ascontiguousarray(raw[at : at + n * width].reshape(width, n).T).view(STRETCH[name])[:, 0]
                at += n * width
            out["doc"] = np.cumsum(out["doc"])
            yield out, codec.decompress(body, size, asbytes=True) if size else b""


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of a bucket, with its stretches packed in order."""
    stretches = np.concatenate([np.zeros(0, STRETCH), *(s for s, _ in _gather(batches))])
    stretches = stretches[np.lexsort((stretches["start"], stretches["doc"]))]
    cuts = np.flatnonzero(np.diff(stretches["doc"])) + 1
    begin, end = np.r_[0, cuts], np.r_[cuts, len(stretches)]
    for first in range(0, len(begin) if len(stretches) else 0, 10_000):
        some = slice(first, first + 10_000)
        packed = [stretches[a:b].tobytes() for a, b in zip(begin[some], end[some])]
        yield pa.RecordBatch.from_arrays([pa.array(stretches["doc"][begin[some]]), pa.array(packed, pa.binary())], ["of", "part"])


def _find(length: int, buckets: int):
    """Deal out the stretches of all texts by anchor, without their text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column("text"))
            found = [
                block_stretches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ids[a:b], length)
                for a, b in row_blocks(offsets, PIECE)
            ]
            stretches = np.concatenate([np.zeros(0, STRETCH), *found])
            # An anchor met twice here is known to be repeated. Other tasks hear of it once.
            tags, first, own, counts = np.unique(stretches["tag"], return_index=True, return_inverse=True, return_counts=True)
            witnesses = stretches[first[counts > 1]]
            witnesses["windows"] = 0
            stretches["known"] = counts[own] > 1
            yield from _deal(np.concatenate([stretches, witnesses]), buckets)

    return find


def _keep_repeated(buckets: int):
    """The stretches of a bucket whose anchor occurs more than once, dealt out by document."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = np.concatenate([np.zeros(0, STRETCH), *(s for s, _ in _gather(batches))])
        _, own, counts = np.unique(stretches["tag"], return_inverse=True, return_counts=True)
        repeated = (stretches["known"] > 0) | (counts[own] > 1)
        yield from _deal(stretches[repeated & (stretches["windows"] > 0)], buckets, by_document=True)

    return keep


def _cut(length: int, buckets: int):
    """Deal out stretches with their text. Of equal texts met here only the first goes on as text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), batch.column("part").to_pylist()), key=lambda r: r[0])
            found, texts, seen = [], [], {}
            for doc, text, part in rows:
                own = np.frombuffer(part, STRETCH).copy()
                own["known"] = 0
                text = text.encode()
                for k, (start, windows) in enumerate(zip(own["start"].tolist(), own["windows"].tolist())):
                    body = text[start : start + windows + length - 1]
                    if seen.setdefault(body, (doc, start)) != (doc, start):
                        own["known"][k] = 1
                        body = b""
                    texts.append(body)
                found.append(own)
            yield from _deal(np.concatenate([np.zeros(0, STRETCH), *found]), buckets, texts)

    return cut


def transform_shard(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of strings that each end in a 0.

    ``longest`` is the length of the longest string with its end. Equal suffixes follow the order of
    their strings, and the symbol before a string is the 0 at its end.
    """
    padded = np.concatenate([symbols, np.zeros(longest, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, longest)[: len(symbols)].copy()
    ends = np.flatnonzero(symbols == 0)
    left = np.repeat(ends, np.diff(np.concatenate([[-1], ends]))) - np.arange(len(symbols))
    rows[np.arange(longest) > left[:, None]] = 0
    order = np.argsort(rows.view(f"S{longest}")[:, 0], kind="stable")
    before = np.concatenate([[0], symbols[:-1]]).astype(np.uint8)
    return order, before[order]


def merge_shards(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards from their Burrows-Wheeler transforms alone.

    Returns the suffixes that share their first ``depth`` symbols with another, in merged order: the
    entry each has in the joined shards, and its block of equals. A suffix that is told apart from all others
    leaves the merge, and with it those that would lead through it, which are as unlike.
    """
    joined, before, begin = np.concatenate(transforms), [], 0
    for transform in transforms:
        # The k-th time that a symbol occurs in a transform leads to the k-th suffix that starts with it.
        leads = np.empty(len(transform), np.int32)
        leads[np.argsort(transform, kind="stable")] = np.arange(begin, begin + len(transform))
        before.append(leads)
        begin += len(transform)
    leads = np.concatenate(before)
    entry, block = np.arange(len(joined), dtype=np.int32), np.zeros(len(joined), np.int32)
    for step in range(depth):
        symbols = joined[entry]
        order = np.argsort(symbols, kind="stable")
        symbols, block, entry = symbols[order], block[order], leads[entry[order]]
        new = np.ones(len(entry) + 1, bool)
        new[1:-1] = (block[1:] != block[:-1]) | (symbols[1:] != symbols[:-1])
        block = np.cumsum(new[:-1], dtype=np.int32)
        if step % 4 == 3 or step == depth - 1:
            shared = ~(new[:-1] & new[1:])
            entry, block = entry[shared], block[shared]
    return entry, block


def repeated_windows(texts: list[bytes], places: np.ndarray, length: int, shard: int = SHARD) -> list[np.ndarray]:
    """For each text, which of its windows also start at an earlier place.

    ``places`` gives each text's place as (document, start), in the order of the texts.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    firsts = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8) + np.uint8(1)  # no UTF-8 byte is 0xFF
    cuts = [0]
    while cuts[-1] < len(texts):
        cuts.append(max(int(np.searchsorted(firsts, firsts[cuts[-1]] + shard)), cuts[-1] + 1))
    position, transforms = [], []
    for a, b in zip(cuts, cuts[1:]):
        begin, end = firsts[a], firsts[b - 1] + sizes[b - 1]
        order, transform = transform_shard(symbols[begin:end], int(sizes[a:b].max()))
        position.append(order + begin)
        transforms.append(transform)
    entry, block = merge_shards(transforms, length)
    at = np.concatenate(position)[entry]
    owner = np.searchsorted(firsts, at, side="right") - 1
    offset = at - firsts[owner]
    window = offset + length < sizes[owner]
    at, owner, offset, block = at[window], owner[window], offset[window], block[window]
    doc, start = places["doc"][owner], places["start"][owner] + offset
    order = np.lexsort((start, doc, block))
    at, doc, start, block = at[order], doc[order], start[order], block[order]
    earliest = np.searchsorted(block, block)
    marked = np.zeros(len(symbols), bool)
    marked[at[(doc != doc[earliest]) | (start != start[earliest])]] = True
    return [marked[f : f + s - length] for f, s in zip(firsts, sizes)]


def _merge(length: int, buckets: int):
    """The repeated stretches of windows in a bucket, dealt out by document."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, texts = [np.zeros(0, STRETCH)], []
        for stretches, body in _gather(batches):
            sizes = np.where(stretches["known"] > 0, 0, stretches["windows"] + length - 1)
            ends = np.cumsum(sizes).tolist()
            texts += [body[e - s : e] for s, e in zip(sizes.tolist(), ends)]
            parts.append(stretches)
        stretches = np.concatenate(parts)
        order = np.lexsort((stretches["start"], stretches["doc"]))
        first: dict[bytes, int] = {}
        repeated = stretches["known"] > 0
        place = list(zip(stretches["doc"].tolist(), stretches["start"].tolist()))
        for k in order.tolist():  # whole stretches that are equal need no transform
            if not repeated[k] and place[first.setdefault(texts[k], k)] != place[k]:
                repeated[k] = True
        out = [stretches[repeated]]
        rest = np.fromiter(first.values(), np.int64, len(first))
        rest = rest[np.argsort(stretches["tag"][rest], kind="stable")]
        tags = stretches["tag"][rest]
        _, own, counts = np.unique(tags, return_inverse=True, return_counts=True)
        rest, own = rest[counts[own] > 1], own[counts[own] > 1]
        sizes = np.cumsum([len(texts[k]) for k in rest])
        begin = 0
        while begin < len(rest):  # some anchors at a time, each with all of its texts
            end = int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + MERGED, side="right"))
            end = int(np.searchsorted(own, own[min(max(end, begin + 1), len(rest)) - 1], side="right"))
            chosen = rest[begin:end]
            for k, marked in zip(chosen, repeated_windows([texts[k] for k in chosen], stretches[chosen], length)):
                if not marked.any():
                    continue
                edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
                some = np.repeat(stretches[[k]], len(edges) // 2)
                some["start"] += edges[::2]
                some["windows"] = edges[1::2] - edges[::2]
                out.append(some)
            begin = end
        yield from _deal(np.concatenate(out), buckets, by_document=True)

    return merge


def _finish(length: int):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, part in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist()):
                text = text.encode()
                spans: list[list[int]] = []
                if part:
                    own = np.frombuffer(part, STRETCH)
                    for start, windows in zip(own["start"].tolist(), own["windows"].tolist()):
                        end = min(start + windows + length - 1, len(text))
                        if start >= end:  # of a longer text with the same doc_id
                            continue
                        if spans and start <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], end)
                        else:
                            spans.append([start, end])
                left, at = hashlib.sha256(), 0
                for start, end in spans:
                    left.update(text[at:start])
                    at = end
                left.update(text[at:])
                rows.append((len(text), sum(b - a for a, b in spans), len(spans), left.hexdigest(), [{"start": a, "end": b} for a, b in spans]))
            n_bytes, removed, count, digest, spans = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                    pa.array(digest, pa.string()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    return finish


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and spans.

    Texts are UTF-8 bytes. A byte is removed if a string of ``length`` bytes that covers it also
    starts earlier: in a document with a smaller doc_id, or further up in the same one. Strings are judged
    on the texts as they came. ``spans`` are the maximal removed runs, and ``kept_sha256`` is the digest
    of all other bytes. Null texts are empty. Null doc_ids come first. Rows that share a doc_id
    count as the same place, so none of them is removed in favour of another.
    """
    if length <= ANCHOR:
        raise ValueError(f"repeated strings must be longer than {ANCHOR} bytes")
    lowest = -(1 << 63)
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    meet = lambda dealt: dealt.repartitionById(buckets, F.col("bucket").cast("int"))
    by_document = lambda dealt: meet(dealt).mapInArrow(_by_document, "of long, part binary")

    anchors = meet(docs.mapInArrow(_find(length, buckets), _DEALT))
    candidates = by_document(anchors.mapInArrow(_keep_repeated(buckets), _DEALT))
    texts = docs.join(candidates, docs.id == candidates.of).select("id", "text", "part")
    repeats = by_document(meet(texts.mapInArrow(_cut(length, buckets), _DEALT)).mapInArrow(_merge(length, buckets), _DEALT))
    whole = docs.join(repeats, docs.id == repeats.of, "left").select(
        F.when(F.col("id") != lowest, F.col("id")).alias("doc_id"), "text", "part"
    )
    return whole.mapInArrow(
        _finish(length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>",
    )
