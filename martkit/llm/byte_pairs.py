"""Byte-pair encoding by prefixes, with exact appends and edits, and decoding.

For every prefix of a byte string exactly one token can be the last of its
encoding. Storing that token for each prefix gives the whole encoding by
walking back from the end. A longer string keeps the stored tokens of its
prefix, so appending costs only the new bytes; after an edit the stored tokens
soon agree with the old ones again, and the rest is kept.

A token may follow another if the two, side by side, would not have been merged
across their border. Merges happen in order of rank, so this can be read off
the tokens that touch the border while each of the two is put together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import regex

from martkit.llm.encoding import ID, WordwiseEncoder

#: How the vocabularies' texts are split before merging: contractions, words,
#: numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 60


class BytePairs:
    """A vocabulary of byte strings with their merge ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._borders: dict[int, tuple[list[int], list[int]] | None] = {}
        self.follows = _Follows(self)

    def _halves(self, token: bytes) -> list[bytes]:
        """What ``token`` is before its own, last merge: two parts, or more if merging never makes it."""
        parts, own = [token[i:i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= own:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def border(self, token: int) -> tuple[list[int], list[int]] | None:
        """Tokens at the left and at the right end of ``token`` as it grows; None if merging never makes it."""
        if token not in self._borders:
            text = self.tokens[token]
            if len(text) == 1:
                self._borders[token] = [token], [token]
            elif len(halves := self._halves(text)) != 2:
                self._borders[token] = None
            else:
                left, right = (self.border(self.ranks[h]) for h in halves)
                self._borders[token] = (left[0] + [token], right[1] + [token]) if left and right else None
        return self._borders[token]

    def stays_apart(self, left: list[int], right: list[int]) -> bool:
        i = j = 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else NEVER
            next_right = right[j + 1] if j + 1 < len(right) else NEVER
            across = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], NEVER)
            # Of equal merges the leftmost comes first.
            if across < next_left and across <= next_right and across < NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes that the ids stand for; an id outside the vocabulary raises KeyError."""
        return b"".join(map(self.tokens.__getitem__, ids))


class _Follows(dict):
    """By pair of tokens: whether the encoding of their bytes together is these two tokens."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs

    def __missing__(self, key: tuple[int, int]) -> bool:
        first, second = map(self.pairs.border, key)
        self[key] = out = bool(first and second) and self.pairs.stays_apart(first[1], second[0])
        return out


class Encoding:
    """The encoding of one byte string, which can grow and be edited."""

    def __init__(self, pairs: BytePairs, text: bytes = b""):
        self.pairs, self.text, self.last = pairs, b"", []
        self.append(text)

    def append(self, more: bytes) -> None:
        self.text += more
        self._extend(len(self.text))

    def _extend(self, length: int) -> None:
        """Store the last token of each further prefix, up to ``length`` bytes."""
        text, last, follows, token_of = self.text, self.last, self.pairs.follows, self.pairs.ranks.get
        for end in range(len(last) + 1, length + 1):
            for start in range(max(0, end - self.pairs.longest), end):
                token = token_of(text[start:end])
                if token is not None and (follows[last[start - 1], token] if start else self.pairs.border(token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for byte {text[end - 1]}")

    def change_to(self, text: bytes) -> None:
        """Encode ``text`` instead, keeping what it shares with the present text's beginning."""
        shared = len(os.path.commonprefix([self.text, text]))
        del self.last[shared:]
        self.text = text
        self._extend(len(text))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in the place of bytes ``start`` to ``stop``; return how many prefixes were computed anew."""
        kept = self.last[stop:]
        self.text = self.text[:start] + new + self.text[stop:]
        del self.last[start:]
        same, done = 0, 0
        while len(self.last) < len(self.text):
            self._extend(len(self.last) + 1)
            done += 1
            behind = len(self.last) - start - len(new)
            same = same + 1 if behind > 0 and self.last[-1] == kept[behind - 1] else 0
            # A prefix looks back no further than the longest token.
            if same >= self.pairs.longest:
                self.last += kept[behind:]
        return done

    def ids(self) -> list[int]:
        out, end = [], len(self.text)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.pairs.tokens[out[-1]])
        return out[::-1]


@lru_cache(maxsize=2)
def rank_file(path: str) -> tuple[BytePairs, WordwiseEncoder]:
    """The vocabulary of a rank file (base64 token and rank per line) and an encoder of whole texts with it.

    Each match of ``SPLIT`` is encoded separately; one that is itself a token stays whole.
    """
    with open(path, "rb") as lines:
        pairs = BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
    split = regex.compile(SPLIT)

    def encode(chunks: list[str]) -> list[bytes]:
        pieces = [[piece.encode("utf-8", "replace") for piece in split.findall(chunk)] for chunk in chunks]
        ids, state = {}, Encoding(pairs)
        for piece in sorted({piece for own in pieces for piece in own}):  # neighbours share their beginnings
            if piece in pairs.ranks:
                ids[piece] = ID.type(pairs.ranks[piece]).tobytes()
            else:
                state.change_to(piece)
                ids[piece] = np.array(state.ids(), ID).tobytes()
        return [b"".join([ids[piece] for piece in own]) for own in pieces]

    return pairs, WordwiseEncoder(encode)
