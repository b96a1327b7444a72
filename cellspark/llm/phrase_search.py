"""Wu-Manber search for many word sequences at once.

Texts are read as sequences of word hashes. A table keyed by two-word blocks
tells how far a search window can jump: a block that lies in no phrase moves it
by nearly a whole phrase. Where the jump is zero, the hash of the window's last
block selects a bucket of phrases, the first word thins it out, and a comparison
of the words themselves confirms an occurrence. Many windows move at once as
numpy lanes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cellspark.llm.text import ALPHANUMERIC, Words, sequence_hashes, split_words, text_buffer

_LANE = 512


class PhraseTable:
    """Phrases of one length, ready to be searched for.

    ``first`` holds the position of each phrase's first word in ``source``, and
    ``owner`` the number of the item it comes from.
    """

    def __init__(self, source: Words, hashes: np.ndarray, first: np.ndarray, owner: np.ndarray, length: int,
                 table_bits: int = 20):
        self.length, self.block = length, min(2, length)
        self.mask = np.uint64((1 << table_bits) - 1)
        blocks = sequence_hashes(hashes, self.block)
        last = length - self.block
        self.shift = np.full(1 << table_bits, last + 1, np.uint16)
        for at in range(last + 1):
            np.minimum.at(self.shift, (blocks[first + at] & self.mask).astype(np.int64), last - at)
        suffix = blocks[first + last]
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.first, self.owner = suffix[order], first[order], owner[order]
        self.head = hashes[self.first]
        self.phrases = [source.text(f, f + length) for f in self.first.tolist()]

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where phrases begin, and the item each belongs to."""
        begins, ends = words.bounds[:-1], words.bounds[1:]
        room = np.maximum(ends - begins - self.length + 1, 0)
        lanes = -(-room // _LANE)
        step = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(begins, lanes) + step * _LANE
        stop = np.minimum(at + _LANE, np.repeat(begins + room, lanes))
        blocks, last, stops = sequence_hashes(hashes, self.block), self.length - self.block, []
        while len(at):
            jump = self.shift[(blocks[at + last] & self.mask).astype(np.int64)]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(stops) if stops else np.empty(0, np.int64)
        low = np.searchsorted(self.suffix, blocks[at + last], "left")
        size = np.searchsorted(self.suffix, blocks[at + last], "right") - low
        at, low, size = at[size > 0], low[size > 0], size[size > 0]
        phrase = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        at = np.repeat(at, size)
        likely = hashes[at] == self.head[phrase]
        at, phrase = at[likely], phrase[likely]
        same = np.fromiter((words.text(a, a + self.length) == self.phrases[p]
                            for a, p in zip(at.tolist(), phrase.tolist())), bool, len(at))
        return at[same], self.owner[phrase[same]]


class PhraseIndex:
    """All windows of ``width`` words of a block of items; a shorter item is one window."""

    def __init__(self, names: list, texts: list, width: int):
        self.names = names
        data, offsets = text_buffer(pa.array(texts, pa.large_string()))
        source = split_words(data, offsets, ALPHANUMERIC)
        hashes, sizes = source.hashes(), np.diff(source.bounds)
        self.tables = []
        for length in sorted({min(width, int(n)) for n in sizes if n}):
            items = np.flatnonzero(np.minimum(sizes, width) == length)
            counts = sizes[items] - length + 1
            owner = np.repeat(items, counts)
            first = (np.repeat(source.bounds[items] - np.cumsum(counts) + counts, counts)
                     + np.arange(counts.sum()))
            self.tables.append(PhraseTable(source, hashes, first, owner, length))

    def passages(self, words: Words) -> list[list[dict]]:
        """For each text, the stretches of words that windows of an item cover."""
        hashes, found = words.hashes(), [[] for _ in range(len(words.bounds) - 1)]
        for table in self.tables:
            at, owner = table.search(words, hashes)
            if not len(at):
                continue
            text = np.searchsorted(words.bounds, at, "right") - 1
            order = np.lexsort((at, owner, text))
            at, owner, text = at[order], owner[order], text[order]
            fresh = np.ones(len(at), bool)
            fresh[1:] = (text[1:] != text[:-1]) | (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + table.length)
            heads = np.flatnonzero(fresh)
            tails = np.append(heads[1:], len(at)) - 1
            for t, o, a, z in zip(text[heads].tolist(), owner[heads].tolist(), at[heads].tolist(),
                                  (at[tails] + table.length).tolist()):
                base = int(words.bounds[t])
                found[t].append({"item": self.names[o], "start": a - base, "end": z - base})
        return found
