"""Token ids of whole texts, at the speed a corpus needs."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""Unicode white space, as tokenizers split at it."""

CHUNK = re.compile(rf"[{SPACE}]*(?:[^\W\d_]++(?=[!-/:-@\[-`{{-~])|[^{SPACE}]+)|[{SPACE}]+")
"""White space and what follows it: the letters before a punctuation mark, or all up to the next space."""
CACHED_CHUNKS = 400_000
SPARE_CHUNKS = 100_000
"""Words a process remembers for good, and how many more it gathers before it forgets those."""
CHUNKS_AT_ONCE = 1000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of frequent words.

    Tokenizers never join letters with the space or punctuation mark after them, so a
    text's ids are those of its chunks.  Strings of special
    tokens inside a text are ordinary text.  A null text is empty.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.ignores_case = self._ids("A") == self._ids("a")
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of new chunks.  Those that start with a space are encoded as one text."""
        spaced = [c for c in chunks if c[0] in " \n" and not c[-1].isspace()]
        for start in range(0, len(spaced), CHUNKS_AT_ONCE):
            some = spaced[start:start + CHUNKS_AT_ONCE]
            found = self.tokenizer.encode("".join(some), add_special_tokens=False)
            begins = np.fromiter((o[0] for o in found.offsets), dtype=np.int64, count=len(found))
            ids = np.array(found.ids, dtype="<u4").tobytes()
            cuts = (4 * np.searchsorted(begins, np.cumsum([0, *map(len, some)]))).tolist()
            self.known.update(zip(some, [ids[i:j] for i, j in zip(cuts, cuts[1:])]))
        self.known.update((c, self._ids(c)) for c in chunks.difference(spaced))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.ignores_case:
            # Bytes fold ASCII letters alone; the tokenizer folds the others.
            texts = [(t or "").encode().lower().decode() for t in texts]
        cut = [CHUNK.findall(t or "") for t in texts]
        self._learn(set().union(*cut).difference(self.known))
        encoded = [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]
        if len(self.known) > CACHED_CHUNKS + SPARE_CHUNKS:
            for c in list(self.known)[CACHED_CHUNKS:]:
                del self.known[c]
        return encoded


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file."""
    return TextEncoder(path)
