"""Token ids of Arrow text columns from a file of byte-level BPE ranks.

Such a tokenizer never joins text across a single white-space character, so texts are cut there,
each distinct part is encoded once per worker, and the ids of the parts are put together with numpy.
The result equals encoding each whole text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quarry.llm.words import _SPACE, span_hashes, utf8

HELD = 1_500_000
# First bytes of the UTF-8 forms of white space beyond ASCII.
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-level BPE ranks in the folder that TOKENIZER_DIR names; they give the same
    ids as the ``tokenizers`` file of that name."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Encodes texts with the vocabulary in ``path``; keeps the ids of at most HELD distinct parts."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode_part = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        if len(self.known) > HELD:
            self._clear()
        new = list(map(self.encode_part, parts))
        length = np.fromiter(map(len, new), np.int64, len(new))
        start = np.cumsum(length) - length + len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), np.uint32, int(length.sum()))])
        at = np.searchsorted(self.known, hashes)
        self.known, self.start, self.length = (np.insert(old, at, x) for old, x in (
            (self.known, hashes), (self.start, start), (self.length, length)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more entry than texts)."""
        data, cuts = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(cuts), np.int64)
        space = _SPACE[data]
        alone = space.copy()
        alone[1:] &= ~space[:-1]
        alone[:-1] &= ~space[1:] & ~_WIDE[data[1:]]
        begins = np.zeros(len(data) + 1, bool)
        begins[:-1] = alone
        begins[1:] |= alone & (data != 32)
        begins[cuts] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            if len(self.known) > HELD:
                self._clear()
                new = np.arange(len(hashes))
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            at = np.searchsorted(self.known, hashes)
        part = at[which]
        length = self.length[part]
        after = np.cumsum(length)
        ids = self.ids[np.repeat(self.start[part] - after + length, length) + np.arange(after[-1])]
        return ids, np.append(0, after)[np.searchsorted(starts, cuts)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker and vocabulary."""
    return Encoder(path)
