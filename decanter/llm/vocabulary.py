"""Byte-pair vocabularies read from the files of public tokenizers.

A vocabulary is a file of bounded size. It is read once, where the job is
planned, and sent to the tasks, so workers need no access to the file.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

import regex

# Splits a text into words; pairs are merged inside a word only.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
_UNASSIGNED = regex.compile(r"\p{Cn}")


@dataclass
class Vocabulary:
    """Token ids by their bytes, merge order of adjacent tokens, and special strings."""

    ids: dict[bytes, int]
    merges: dict[tuple[bytes, bytes], int]
    specials: list[str] = field(default_factory=list)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words_of(text: str) -> list[str]:
    """The words of a text; joined, they give the text again.

    Letters that the pattern's Unicode tables don't know yet are split by the
    tokenizer library, whose tables are newer.
    """
    if text.isascii() or not _UNASSIGNED.search(text):
        return _SPLIT.findall(text)
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in JSON vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the code points from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def read_json(path: str) -> Vocabulary:
    """Vocabulary, merge list and added tokens of a ``tokenizers`` file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = byte_letters()

    def plain(token: str) -> bytes:
        return bytes(letters[c] for c in token)

    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    specials = [t["content"] for t in content["added_tokens"]]
    return Vocabulary(
        ids={plain(t): i for t, i in content["model"]["vocab"].items() if t not in specials},
        merges={(plain(a), plain(b)): rank for rank, (a, b) in enumerate(pairs)},
        specials=specials,
    )


def read_ranks(path: str) -> Vocabulary:
    """Vocabulary of a rank file; two tokens merge if their joined bytes are a token."""
    with open(path, "rb") as file:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    merges = {
        (token[:cut], token[cut:]): rank
        for token, rank in ids.items()
        for cut in range(1, len(token))
        if token[:cut] in ids and token[cut:] in ids
    }
    return Vocabulary(ids=ids, merges=merges)


class PerWorker:
    """A vocabulary to broadcast, with the helper each worker process makes from it once.

    A worker runs many tasks, and the helper's kept words serve all of them.
    """

    def __init__(self, make: Callable[[Vocabulary], Any], vocabulary: Vocabulary) -> None:
        self.make = make
        self.vocabulary = vocabulary
        self.made: Any = None

    def get(self) -> Any:
        if self.made is None:
            self.made = self.make(self.vocabulary)
        return self.made
