"""Removes byte strings that the corpus holds more than once.

Suffixes are taken where an anchor (see ``repeats``) occurs again, and those of an anchor are sorted
together: a multikey quicksort orders them by their first bytes, and a blind trie orders groups
that still agree after ``SHALLOW`` bytes, with one comparison of whole strings for each. Suffixes
side by side then show how far texts agree after the anchor. The bytes before it are matched the
same way, within each group of suffixes that agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courierflow.llm.grams import byte_symbols, inside, run_hashes
from courierflow.llm.repeats import Anchors, Passages, blocks, covered, crowded_spans, encoded, packed, with_spans
from courierflow.llm.tables import map_columns

WINDOW = 200
BYTES = Passages(byte_symbols, WINDOW, gram=32)
#: Depth to which the quicksort goes, and the bytes that it compares at a time.
SHALLOW, STEP = 64, 8


def agreement(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """Orders strings by the bytes at which they part; the bytes between aren't stored."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list | None = None  # a leaf is a list of equal strings, a fork a pair (depth, branches)

    def byte(self, k: int, depth: int) -> int:
        return self.strings[k][depth] if depth < len(self.strings[k]) else -1

    def add(self, k: int) -> None:
        if self.root is None:
            self.root = [k]
            return
        node = self.root
        while isinstance(node, tuple):
            node = node[1].get(self.byte(k, node[0])) or next(iter(node[1].values()))
        like = node[0]
        depth = agreement(self.strings[k], self.strings[like])
        if depth == len(self.strings[k]) == len(self.strings[like]):
            node.append(k)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][self.byte(k, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][self.byte(k, depth)] = [k]
            return
        fork = (depth, {self.byte(k, depth): [k], self.byte(like, depth): node})
        if above is None:
            self.root = fork
        else:
            above[1][self.byte(k, above[0])] = fork

    def order(self) -> list[int]:
        out, waiting = [], [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                out += node
        return out


def deep_shallow(strings: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Indexes of ``strings`` in sorted order."""
    out, waiting = [], [(list(range(len(strings))), 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            trie = BlindTrie(strings)
            for k in group:
                trie.add(k)
            out += trie.order()
        else:
            keys = [strings[k][depth:depth + STEP] for k in group]
            pivot = keys[len(keys) // 2]
            waiting.append(([k for k, key in zip(group, keys) if key > pivot], depth))
            waiting.append(([k for k, key in zip(group, keys) if key == pivot], depth + STEP))
            waiting.append(([k for k, key in zip(group, keys) if key < pivot], depth))
    return out


def reaches(befores: list[bytes], afters: list[bytes], window: int = WINDOW) -> list[tuple[int, int]]:
    """How far before and after the anchor each text is covered by ``window``-byte strings that another one holds.

    ``befores`` are read backwards from the anchor, ``afters`` forwards. (0, 0): no such string.
    """
    order = deep_shallow(afters)
    agree = [0, *(agreement(afters[a], afters[b]) for a, b in zip(order, order[1:]))]
    best = [(0, 0)] * len(afters)
    waiting = [(0, len(order))]
    while waiting:  # groups of suffixes that agree to some depth, from shallow to deep
        low, high = waiting.pop()
        if high - low < 2:
            continue
        depth = min(agree[low + 1:high])
        members = order[low:high]
        if depth + max(len(befores[k]) for k in members) >= window:
            beside = deep_shallow([befores[k] for k in members])
            last = 0
            for i, k in enumerate(beside):
                following = agreement(befores[members[k]], befores[members[beside[i + 1]]]) if i + 1 < len(beside) else 0
                back = max(last, following)
                last = following
                if back + depth >= window:
                    was = best[members[k]]
                    best[members[k]] = (max(was[0], back), max(was[1], depth))
        cuts = [low, *(i for i in range(low + 1, high) if agree[i] == depth), high]
        waiting += zip(cuts, cuts[1:])
    return best


def anchored_texts(a: Anchors, picked: np.ndarray) -> pa.Array:
    """The bytes of all passages around each anchor, and where in them it begins."""
    data = a.symbols.tobytes()
    texts = [data[i:j] for i, j in zip(a.first[picked].tolist(), (a.last[picked] + WINDOW).tolist())]
    return pa.StructArray.from_arrays([pa.array((a.place[picked] - a.first[picked]).astype(np.int32)), pa.array(texts, pa.binary())], names=["at", "text"])


def string_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    symbols, lengths = byte_symbols(batch["block"].field("text").to_pylist())
    return run_hashes(symbols, WINDOW)[inside(lengths, WINDOW)].view(np.int64), lengths - WINDOW + 1


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings around each anchor. Blocks come sorted by anchor."""
    now, group = None, defaultdict(list)
    for batch in batches:
        found: list[tuple[int, int, int]] = []
        batch = batch.filter(pc.invert(batch["crowded"]))
        block = batch["block"]
        for anchor, doc, start, at, text in zip(batch["anchor"].to_pylist(), batch["doc_id"].to_pylist(), batch["start"].to_pylist(),
                                                block.field("at").to_pylist(), block.field("text").to_pylist()):
            if anchor != now:
                found += spans(group)
                now, group = anchor, defaultdict(list)
            group[at, text].append((doc, start))
        yield from as_batch(found)
    yield from as_batch(list(spans(group)))


def as_batch(found: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    if found:
        doc, start, stop = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                                         names=["doc_id", "start", "stop"])


def spans(group: dict[tuple[int, bytes], list[tuple[int, int]]]) -> Iterator[tuple[int, int, int]]:
    """Spans for an anchor's texts: all of those that occur twice, and of others what they share."""
    alone = [len(set(places)) == 1 for places in group.values()]
    if len(group) > 1 and any(alone):
        shared = reaches([text[:at][::-1] for at, text in group], [text[at:] for at, text in group])
    else:
        shared = [(0, 0)] * len(group)
    for ((at, text), places), single, (back, on) in zip(group.items(), alone, shared):
        if not single:
            yield from ((doc, start, start + len(text)) for doc, start in places)
        elif on:
            doc, start = places[0]
            yield doc, start + at - back, start + at + on


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    Every byte goes that lies in a ``WINDOW``-byte string which also starts anywhere else, in
    another document or in the same one; no copy is spared. Strings are judged on the whole input.
    ``n_spans`` counts removed runs. A null text has no bytes. Repeated rows stay
    repeated and count as one document; rows with the same ``doc_id`` must have the same text.
    Documents with a null ``doc_id`` stay whole and aren't compared with others.
    """
    docs = packed(docs, [])
    dealt = blocks(docs, BYTES, "struct<at: int, text: binary>", anchored_texts)
    found = (dealt.sortWithinPartitions("anchor").mapInArrow(settle, "doc_id long, start int, stop int")
             .union(crowded_spans(dealt, BYTES, string_hashes, spare_first=False)))

    def cut(ids: list, texts: list, rest: list, starts: list, stops: list) -> list:
        n, removed, n_spans, kept = [], [], [], []
        for text, a, b in zip(encoded(texts), starts, stops):
            gone = covered(len(text), a, b) if a else np.zeros(0, dtype=bool)
            n.append(len(text))
            removed.append(int(gone.sum()))
            n_spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if a else text)
        return [ids, n, removed, n_spans, kept]

    return map_columns(with_spans(docs, found), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", cut)
