"""Byte-level BPE by merge replay over the distinct pieces of a corpus.

Texts are cut into pieces by the tokenizer's split pattern. Each task gathers the distinct pieces
of its share of the corpus and replays the merges over all of them together: an inverted index
leads from a merge's rank to the places where its pair stands, ranks are applied in order, and a
merge updates only the two neighbours it touches. Texts are then put together from the encoded
pieces. Frequent pieces cost one encoding per share, not one per occurrence.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courierflow.llm.tables import map_columns

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same pattern in the terms of ``re``, which is twice as fast. It holds for texts of the
#: characters below only: beyond them, the classes of ``re`` are not those of Unicode.
LATIN_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\\x00-\\x1b\\x20-\\xb1\\xb4-\\xb8\\xba\\xbb\\xbf-\\u024f]")
#: Encoded pieces a worker keeps between slices of texts.
KEPT_PIECES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class MergeReplay:
    """Encodes many pieces at once by applying every merge in rank order at all its places."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = [bytes([b]) for b in range(256)]

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece; a piece that is itself a token stays whole."""
        rank = self.ranks.get
        whole = [rank(piece) for piece in pieces]
        # All symbols in one list, with None before, between and after pieces.
        symbols: list[bytes | None] = [None]
        ends = []
        for piece, known in zip(pieces, whole):
            if known is None:
                symbols += map(self.single.__getitem__, piece)
                symbols.append(None)
            ends.append(len(symbols))
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        places: dict[int, list[int]] = defaultdict(list)
        for at, (a, b) in enumerate(zip(symbols, symbols[1:])):
            if a is not None and b is not None and (r := rank(a + b)) is not None:
                places[r].append(at)
        heap = list(places)
        heapify(heap)

        def found(r: int, at: int) -> None:
            if r not in places:
                heappush(heap, r)
            places[r].append(at)

        while heap:
            now = heappop(heap)
            spots = places.pop(now)
            spots.sort()
            token = self.tokens[now]
            for k, at in enumerate(spots):
                a, right = symbols[at], after[at]
                if a is None or (b := symbols[right]) is None or a + b != token:
                    continue  # an earlier merge has taken one of the two
                symbols[at], symbols[right] = token, None
                left, right = before[at], after[right]
                after[at], before[right] = right, at
                lower = False
                if (a := symbols[left]) is not None and (r := rank(a + token)) is not None:
                    found(r, left)
                    lower = r < now
                if (b := symbols[right]) is not None and (r := rank(token + b)) is not None:
                    found(r, at)
                    lower = lower or r < now
                if lower and k + 1 < len(spots):  # the new pair goes first; the rest of this rank waits
                    for later in spots[k + 1:]:
                        found(now, later)
                    break
        out, start = [], 1
        for known, end in zip(whole, ends):
            if known is None:
                out.append(tuple(map(self.ranks.__getitem__, filter(None, symbols[start:end]))))
                start = end
            else:
                out.append((known,))
        return out


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text; other columns are left out.

    A null or empty text has no tokens. Special tokens' strings count as ordinary text. Repeated
    rows give repeated results. ``ranks`` goes to the tasks with the code; a vocabulary's size
    doesn't depend on the corpus.
    """
    state: dict = {}

    def encode(ids: list, texts: list) -> list:
        import regex

        if not state:
            state.update(replay=MergeReplay(ranks), pattern=regex.compile(split), known={})
        known = state["known"]
        if len(known) > KEPT_PIECES:
            known.clear()
        pieces = [LATIN_SPLIT.findall(t) if split == SPLIT and not NOT_LATIN.search(t) else state["pattern"].findall(t)
                  for t in (t or "" for t in texts)]
        new = list(set(chain.from_iterable(pieces)).difference(known))
        known.update(zip(new, state["replay"].encode([p.encode() for p in new])))
        lists = [np.fromiter(chain.from_iterable(map(known.__getitem__, p)), dtype=np.int32) for p in pieces]
        offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
        return [ids, pa.ListArray.from_arrays(offsets, np.concatenate(lists) if lists else np.array([], np.int32))]

    return map_columns(docs.select("doc_id", "text"), "doc_id long, token_ids array<int>", encode)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with the bytes the ids stand for in ``decoded``.

    Null ``token_ids`` give no bytes. An id outside the vocabulary raises an error.
    """
    vocabulary: list[pa.Array] = []

    def decode(ids: list, id_lists: pa.ListArray) -> list:
        if not vocabulary:
            tokens = {rank: token for token, rank in ranks.items()}
            vocabulary.append(pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()))
        taken = vocabulary[0].take(id_lists.flatten())
        if taken.null_count:
            raise ValueError("a token id is outside the vocabulary")
        # The bytes of all tokens stand one after another, so a text is what lies between two of their bounds.
        bounds = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(id_lists), 0).to_pylist()])
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds[ends].tobytes()), taken.buffers()[2]])
        return [ids, id_lists, texts.cast(pa.binary())]

    return map_columns(encoded.select("doc_id", "token_ids"), "doc_id long, token_ids array<int>, decoded binary", decode,
                       arrays=("token_ids",))
