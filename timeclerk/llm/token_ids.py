"""Token ids of whole texts, with a memory of words seen before."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

from timeclerk.llm.storage import WORD

ID_TYPE = np.dtype("<u4")
# Stands between the words of one call. Words that hold it are encoded on their own.
MARK = "\x01"
# Remembered words take some 250 bytes each.
MOST_WORDS = 300_000


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that drop white space and never join words across it."""

    def __init__(self, definition: str):
        """`definition` is the content of a tokenizer's JSON file. Special tokens in a text are ordinary text."""
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.mark = self._encode(MARK)
        self.known: dict[str, bytes] = {}
        self.words = re.compile(WORD)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit numbers; null counts as empty."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        words = [self.words.findall(text or "") for text in texts]
        self._learn([word for word in set().union(*words) if word not in self.known])
        return [b"".join(map(self.known.__getitem__, each)) for each in words]

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if MARK not in word] if len(self.mark) == 1 else []
        for start in range(0, len(plain), 5_000):
            part = plain[start : start + 5_000]
            ids = self._encode(f" {MARK} ".join(part))
            cuts = np.flatnonzero(ids == self.mark[0]) * ID_TYPE.itemsize
            data = ids.tobytes()
            self.known.update(zip(part, (data[a:b] for a, b in zip([0, *(cuts + ID_TYPE.itemsize).tolist()], [*cuts.tolist(), len(data)]))))
        for word in words:
            if word not in self.known:
                self.known[word] = self._encode(word).tobytes()
