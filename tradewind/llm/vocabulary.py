"""Read a byte-pair tokenizer file: its merge list, token ids and special strings."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import regex

# White space as Unicode defines it, which is what the tokenizer libraries
# split on. Python's own \s also takes the four ASCII separators U+001C-U+001F.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, small enough to send to every executor."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the rest take the letters
    from U+0100 on, in byte order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-pair vocabulary in its file's own spelling."""

    ranks: dict[tuple[str, str], int]
    ids: dict[str, int]
    special: dict[str, int]
    word_end: str

    def special_pattern(self) -> regex.Pattern | None:
        """Finds special strings inside a text, the longest first."""
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile("|".join(map(regex.escape, names))) if names else None


@lru_cache(maxsize=4)
def parse_tokenizer(text: str) -> Vocabulary:
    """Parse a tokenizer file's text; cached, so a Python worker does it once."""
    data = json.loads(text)
    model = data["model"]
    if model["type"] != "BPE":
        raise ValueError(f"not a byte-pair tokenizer: {model['type']}")
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return Vocabulary(
        ranks={(a, b): i for i, (a, b) in enumerate(pairs)},
        ids=model["vocab"],
        special={t["content"]: t["id"] for t in data.get("added_tokens") or ()},
        word_end=model.get("end_of_word_suffix") or "",
    )


class Remembered(dict):
    """Results of ``work`` by string, kept for the strings met most recently.

    Two generations of at most ``size`` entries bound the memory; strings over
    ``longest`` characters are worked out each time.
    """

    def __init__(self, work: Callable, size: int = 100_000, longest: int = 48):
        super().__init__()
        self.work, self.size, self.longest, self.earlier = work, size, longest, {}

    def __missing__(self, key: str):
        value = self.earlier.get(key)
        if value is None:
            value = self.work(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.earlier = self.copy()
                self.clear()
            self[key] = value
        return value
