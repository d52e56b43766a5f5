"""Token ids of whole texts, equal to those of the ``tokenizers`` library and several times faster."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How word-end vocabularies split a lower-cased text, for plain texts.
WORD_END_SPLIT = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Texts with such characters go to the ``tokenizers`` library, whose Unicode rules are then its own.
NOT_PLAIN = re.compile(r"[^\t-\r\x20-~¡-±´-¸º»¿-ɏ‐-‧€]")
#: A space beside other white space, by which byte-level vocabularies split a text differently.
WIDE_SPACE = re.compile(r" \s|\s ")
#: Stretches between spaces whose ids a process remembers.
REMEMBERED = 400_000


def default_path(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The character by which byte-level vocabulary files write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenIds:
    """Encodes texts with a byte-level or a word-end BPE vocabulary file.

    Names of special tokens inside a text become their ids, as in the library,
    or are ordinary text with ``special_as_text``.
    """

    def __init__(self, path: str, special_as_text: bool = False) -> None:
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = special_as_text
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        self.special = () if special_as_text else tuple(special)
        symbols = byte_symbols()
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                whole = token.removesuffix(self.word_end) if self.word_end else token
                # The end of a word is written as a zero byte, which no plain text holds.
                ranks[bytes(symbols[c] for c in whole) + b"\0" * (whole != token)] = rank
        split = "[^\0]+\0" if self.word_end else BYTE_LEVEL_SPLIT
        self.fast = tiktoken.Encoding("vocabulary", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self.marks = np.zeros(1 + max(ranks.values(), default=0), bool)
        ends = [r for t, r in ranks.items() if (t.endswith(b"\0") and len(t) > 1 if self.word_end else t.startswith(b" "))]
        self.marks[ends] = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as 32-bit integers; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        if NOT_PLAIN.search(text) or any(name in text for name in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        if self.word_end:
            return self._look_up(text.lower().split())
        if WIDE_SPACE.search(text):
            return np.asarray(self.fast.encode_to_numpy(text), np.uint32)
        first, *others = text.split(" ")
        return np.concatenate((self.fast.encode_to_numpy(first), self._look_up(others))).astype(np.uint32)

    def _look_up(self, stretches: list[str]) -> np.ndarray:
        """The ids of stretches between spaces; only those new to the process are encoded."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        if new := list(set(stretches).difference(self.known)):
            if self.word_end:
                words = [WORD_END_SPLIT.findall(stretch) for stretch in new]
                ids = self.fast.encode_to_numpy("".join([word + "\0" for own in words for word in own]))
                # Every word ends with a marked id, so the n-th word ends at the n-th mark.
                ends = np.append(0, np.flatnonzero(self.marks[ids]) + 1)[np.cumsum([len(own) for own in words])]
            else:
                ids = self.fast.encode_to_numpy("".join([" " + stretch for stretch in new]))
                # Every stretch starts with a marked id, that of its space.
                ends = np.append(np.flatnonzero(self.marks[ids])[1:], len(ids))
            raw, start = np.asarray(ids, np.uint32).tobytes(), 0
            for stretch, end in zip(new, (ends * 4).tolist(), strict=True):
                self.known[stretch], start = raw[start:end], end
        return np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.uint32)


@lru_cache(maxsize=4)
def load(path: str, special_as_text: bool = False) -> TokenIds:
    """The encoder of a vocabulary file, built once in each process."""
    return TokenIds(path, special_as_text)
