"""BPE encoding and decoding that encodes text shared between documents once.

A rolling hash over the last bytes cuts every text into chunks wherever the
hash hits a fixed pattern, so copies and shared passages fall into the same
chunks at whatever place they stand. A chunk's inner words are encoded once
and kept. A cut may fall inside a word: the pieces on both sides of a join are
put together again and re-encoded until the join holds whole words, which is
where the ids agree with those of the uncut text.

This holds for tokenizers that never carry a token over white space, which
``ChunkEncoder`` checks on the tokenizer it gets. Null texts encode like empty
ones: no ids, an empty decoded text.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.llm.workers import released

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CUT_BITS = 8  # a cut every 256 bytes on average
CACHED_CHUNKS = 16 << 20  # bytes of memory, about
CACHED_WORDS = 60 << 20
TEXT_AT_ONCE = 1 << 18  # characters whose chunks are laid out at a time
MARK = "\x01"  # stands alone between words that are encoded together
TOGETHER = 100


class ChunkEncoder:
    """Encodes and decodes texts with one tokenizer; keeps chunks and words between calls."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes, str, bytes] | None] = {}
        self.word_bytes = self.chunk_bytes = 0
        self.mark = self._ids(MARK)
        ids = self._ids("ab")
        if len(self.mark) != 1 or self._ids("ab  ab\nab, 1.") != [*ids * 3, *self._ids(","), *self._ids("1"), *self._ids(".")]:
            raise ValueError("the tokenizer's tokens reach over white space or closing marks; chunks can't be joined exactly")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @staticmethod
    def cuts(data: bytes) -> list[int]:
        """Where a text is cut: after each place where the hash of the last eight bytes ends in a fixed pattern."""
        if len(data) < 16:
            return [len(data)]
        last = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), 8)
        rolled = np.ascontiguousarray(last).view(np.uint64)[:, 0] * np.uint64(0x9E3779B97F4A7C15)
        at = np.flatnonzero(rolled >> np.uint64(64 - CUT_BITS) == 0) + 8
        return [*at[at < len(data)].tolist(), len(data)]

    def _learn_words(self, words: set[bytes]) -> None:
        """Encode words not seen before, many at a time."""
        new = words.difference(self.words)
        # A word's closing comma or full stop is a token of its own if a letter or digit stands before it.
        closed = {w: base for w in new if (base := w.rstrip(b",.")) != w and base[-1:].isalnum()}
        self._encode_words(new.difference(closed).union(closed.values()).difference(self.words))
        self._encode_words({w[len(base) :] for w, base in closed.items()}.difference(self.words))
        for word, base in closed.items():
            (ids, text), (end_ids, end_text) = self.words[base], self.words[word[len(base) :]]
            self.words[word] = (ids + end_ids, f"{text} {end_text}")
        self.word_bytes += 300 * len(new)

    def _encode_words(self, new: set[bytes]) -> None:
        alone = [w for w in new if MARK.encode() in w]
        plain = [w for w in new if MARK.encode() not in w]
        groups = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        between = f" {MARK} ".encode()
        encoded = self.tokenizer.encode_batch_fast(
            [between.join(g).decode() for g in groups], add_special_tokens=False
        )
        mark_text = f" {self.tokenizer.decode(self.mark, skip_special_tokens=False)} "
        for group, found in zip(groups, encoded, strict=True):
            ids = np.array(found.ids, "<u4")
            packed = ids.tobytes()
            marks = (4 * np.flatnonzero(ids == self.mark[0])).tolist()
            texts = self.tokenizer.decode(found.ids, skip_special_tokens=False).split(mark_text)
            if len(texts) != len(group):  # a word without ids leaves two marks side by side
                alone += group
                continue
            starts, ends = [0, *(m + 4 for m in marks)], [*marks, len(packed)]
            for word, start, end, text in zip(group, starts, ends, texts, strict=True):
                self.words[word] = (packed[start:end], text)
        for word in alone:
            ids = self._ids(word.decode())
            text = self.tokenizer.decode(ids, skip_special_tokens=False)
            self.words[word] = (np.array(ids, "<u4").tobytes(), text)

    def _encoded(self, words: list[bytes]) -> tuple[bytes, str]:
        pairs = [self.words[w] for w in words]
        return b"".join([p[0] for p in pairs]), " ".join([p[1] for p in pairs if p[0]])

    def encode(self, texts: list[str | None]) -> Iterator[list[tuple[bytes, str]]]:
        """Per text: its ids as little-endian unsigned 32-bit integers, and the decoded text; a stretch of texts at a time."""
        start, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= TEXT_AT_ONCE or i == len(texts) - 1:
                yield self._encode(texts[start : i + 1])
                start, size = i + 1, 0

    def _encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        if self.word_bytes > CACHED_WORDS:
            self.words, self.word_bytes = {}, 0
        if self.chunk_bytes > CACHED_CHUNKS:
            self.chunks, self.chunk_bytes = {}, 0
        cut_texts = []
        for text in texts:
            data, start, parts = (text or "").encode(), 0, []
            for end in self.cuts(data):
                parts.append(data[start:end])
                start = end
            cut_texts.append(parts)
        # Inner words of new chunks, and the words that stand across a join.
        new: dict[bytes, tuple[bytes, list[bytes], bytes] | None] = {}
        for part in {p for parts in cut_texts for p in parts}.difference(self.chunks):
            words = part.split()
            if len(words) == 0 or (len(words) == 1 and not part[:1].isspace() and not part[-1:].isspace()):
                new[part] = None
                continue
            head = b"" if part[:1].isspace() else words.pop(0)
            tail = b"" if part[-1:].isspace() or not words else words.pop()
            new[part] = (head, words, tail)
        joined = [self._joins(parts, new) for parts in cut_texts]
        self._learn_words({w for c in new.values() if c for w in c[1]} | {w for j in joined for w in j if w})
        for part, found in new.items():
            self.chunks[part] = found and (found[0], *self._encoded(found[1]), found[2])
            self.chunk_bytes += 6 * len(part) + 300
        return [self._assembled(parts, joins) for parts, joins in zip(cut_texts, joined, strict=True)]

    def _joins(self, parts: list[bytes], new: dict) -> list[bytes]:
        """The repaired words: one before each chunk that has white space, and one at the end."""
        joins, across = [], b""
        for part in parts:
            found = new[part] if part in new else self.chunks[part]
            if found is None:
                if part.isspace():
                    joins.append(across)
                    across = b""
                else:
                    across += part
                continue
            joins.append(across + found[0])
            across = found[-1]
        return [*joins, across]

    def _assembled(self, parts: list[bytes], joins: list[bytes]) -> tuple[bytes, str]:
        ids, texts, n = [], [], 0
        for part in parts:
            found = self.chunks[part]
            if found is None and not part.isspace():
                continue
            for piece in (self.words[joins[n]] if joins[n] else None, found and found[1:3]):
                if piece and piece[0]:
                    ids.append(piece[0])
                    texts.append(piece[1])
            n += 1
        if joins[n] and self.words[joins[n]][0]:
            ids.append(self.words[joins[n]][0])
            texts.append(self.words[joins[n]][1])
        return b"".join(ids), " ".join(texts)


def bpe(tokenizer_json: str) -> Column:
    """A function of a text column: a struct of ``token_ids`` (little-endian unsigned 32-bit) and ``decoded``.

    ``numpy.frombuffer(token_ids, "<u4")`` gives the ids. The tokenizer's file
    content is passed, not its path, so executors need no copy of the file.
    """

    @F.pandas_udf("token_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(tokenizer_json)
        coded = (stretch for texts in batches for stretch in encoder.encode(list(texts)))
        yield from released(pd.DataFrame(c, columns=["token_ids", "decoded"]) for c in coded)

    return encode
