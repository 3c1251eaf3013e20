"""Encode whole texts with a tokenizer, each distinct space-delimited word once.

Both tokenizers in use split a text by a pattern before merging bytes, and no
match of that pattern crosses from a non-white character into the white space
after it. A text may therefore be cut before any space that follows a
non-white character, its words encoded on their own, and their ids joined.
Natural text repeats its words, so a task looks most of them up.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

ID = np.dtype("<u4")
#: Words longer than this are not remembered once their batch is done.
LONGEST_WORD = 64
#: Remembered words per Python worker, at most 350 bytes each and mostly about 220; beyond that it starts afresh.
MOST_WORDS = 600_000


class _Words(dict):
    """Ids by word. A new word gets an empty buffer that is filled before its batch ends."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> bytearray | None:
        if not word or word[-1].isspace():
            self[word] = None
            return None
        self.new.append(word)
        self[word] = ids = bytearray()
        return ids


class WordwiseEncoder:
    """Encode texts through ``encode_chunks``, remembering the ids of short words.

    ``encode_chunks`` takes strings and returns for each the little-endian
    32-bit ids, as bytes.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]]):
        self._encode_chunks = encode_chunks
        self._known = _Words()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a missing or empty text has none."""
        if len(self._known) > MOST_WORDS:
            self._known = _Words()
        known, heads, found = self._known, [], []
        for text in texts:
            head, *words = text.split(" ") if text else ("",)
            # White space at the end of the head belongs to the run that the next word's space is in.
            heads.append(head if words and head and not head[-1].isspace() else "")
            found.append(list(map(known.__getitem__, words)))
        new, known.new = known.new, []
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            for word, ids in zip(part, self._encode_chunks([" " + w for w in part]), strict=True):
                known[word].extend(ids)
        out = []
        for text, head, head_ids, ids in zip(texts, heads, self._encode_chunks(heads), found, strict=True):
            if not text:
                out.append(b"")
            elif head and None not in ids:
                out.append(b"".join([head_ids, *ids]))
            else:
                out.append(b"".join(self._encode_chunks(_chunks(text.split(" ")))))
        for word in new:
            if len(word) > LONGEST_WORD:
                del known[word]
            else:
                known[word] = bytes(known[word])
        return out


def _chunks(words: list[str]) -> list[str]:
    """Join words whose separating space belongs to a longer run of white space."""
    chunks, start = [], 0
    for i in range(1, len(words) + 1):
        if i == len(words) or words[i - 1] and not words[i - 1][-1].isspace():
            chunks.append(" " * bool(start) + " ".join(words[start:i]))
            start = i
    return chunks


@lru_cache(maxsize=2)
def json_encoder(path: str) -> WordwiseEncoder:
    """An encoder for a byte-level tokenizer file of the ``tokenizers`` library.

    Special tokens are not added. Where a text holds the name of one, it gets that token's id, as the library does.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    opens_word = np.zeros(tokenizer.get_vocab_size(), bool)
    # "Ġ" stands for a space in such vocabularies.
    opens_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def single(chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, ID).tobytes()
                for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode(chunks: list[str]) -> list[bytes]:
        """Chunks that hold one space, at their start, are encoded many at a time and cut there."""
        if len(chunks) < 3 or any(c[:1] != " " or " " in c[1:] or c[-1].isspace() for c in chunks):
            return single(chunks)
        groups = [chunks[i:i + 500] for i in range(0, len(chunks), 500)]
        out = []
        for group, e in zip(groups, tokenizer.encode_batch_fast(["".join(g) for g in groups],
                                                                add_special_tokens=False), strict=True):
            ids = np.array(e.ids, ID)
            at = np.flatnonzero(opens_word[ids])
            if len(at) != len(group):
                out += single(group)
                continue
            data, ends = ids.tobytes(), [*(at[1:] * ID.itemsize).tolist(), None]
            out += [data[a:b] for a, b in zip((at * ID.itemsize).tolist(), ends, strict=True)]
        return out

    return WordwiseEncoder(encode)


def forget_words() -> None:
    """Give up the words that this process remembers. Spark reuses its Python workers, so other work would find less memory."""
    json_encoder.cache_clear()
