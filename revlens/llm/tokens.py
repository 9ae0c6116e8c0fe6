"""Byte-level BPE token ids of whole texts, with a cache of words already encoded."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

#: How the vocabulary's tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text that has this string gets its own id there, the first one after the vocabulary.
MARKER = "<|endoftext|>"
#: Words kept in a worker's cache, some 100 MB; a full cache starts anew.
CACHED = 600_000

_SPLIT = re.compile(r"(?<=\S) ")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary file, by default from the folder named by TOKENIZER_DIR; the driver sends it to tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    A token never runs from a character that isn't white space into a space. Texts are cut at
    such places, and each word, with the space before it, is encoded once while it stays cached.
    """

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bpe = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.opens = np.zeros(max(table.values()) + 1, bool)
        self.opens[[rank for token, rank in table.items() if token.startswith(b" ")]] = True
        self.marker = np.uint32(len(table)).tobytes()
        self.cache: dict[str, bytes | None] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words together; None marks those after which a text can't be cut."""
        if len(self.cache) > CACHED:
            self.cache.clear()
        new = []
        for word in words:
            if word and not word[-1].isspace():
                new.append(word)
            else:
                self.cache[word] = None
        if not new:
            return
        ids = np.array(self.bpe.encode_ordinary(" " + " ".join(new)), "<u4")
        cuts = np.flatnonzero(self.opens[ids]) * 4
        data = ids.tobytes()
        ends = [*cuts[1:].tolist(), len(data)]
        self.cache.update(zip(new, [data[a:b] for a, b in zip(cuts.tolist(), ends, strict=True)], strict=True))

    def _encode(self, text: str, words: list[str]) -> bytes:
        if words[0] and not words[0][-1].isspace():
            try:
                return self._plain(words[0]) + b"".join(map(self.cache.__getitem__, words[1:]))
            except (KeyError, TypeError):  # white space before a space, or no longer cached
                pass
        first, *rest = _SPLIT.split(text)
        return self._plain(first) + b"".join([self.cache.get(w) or self._plain(" " + w) for w in rest])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null and empty texts have none."""
        out = []
        for at in range(0, len(texts), 256):
            part = [t or "" for t in texts[at : at + 256]]
            words = [t.split(" ") for t in part]
            seen: set[str] = set()
            for w in words:
                seen.update(w[1:])
            self._learn(seen.difference(self.cache))
            if seen.difference(self.cache):
                self._learn(seen)
            for text, w in zip(part, words, strict=True):
                if MARKER in text:
                    out.append(self.marker.join([b"".join(self.encode([p])) for p in text.split(MARKER)]))
                else:
                    out.append(self._encode(text, w))
        return out


_encoders: dict[int, Encoder] = {}


def encoder(ranks: bytes) -> Encoder:
    """One encoder for each vocabulary and worker process, so that its cache outlives a task."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks)
    return _encoders[key]
