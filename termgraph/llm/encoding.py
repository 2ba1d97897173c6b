"""Byte-level BPE encoding of whole documents inside Spark tasks.

The vocabulary comes from a ``tokenizers`` JSON file. Merges of such a file are ranked by token
id, so the same vocabulary drives the ``tiktoken`` encoder, which is about five times as fast and
gives the same ids.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import tiktoken

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Splits a text into the pieces that are merged separately (the GPT-2 pattern).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts without runs of white space, where the look-ahead changes nothing.
SINGLE_SPACE_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")

_SPACE_RUN = re.compile(r"\s\s")
#: Runs of white space on which the look-ahead would run out of stack.
_LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def vocabulary_json(folder: str | None = None) -> str:
    """The vocabulary file's content, read once where the job is planned.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``. Shipping the content
    (about 1.5 MB) means that executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character.

    Bytes that print stay themselves; the others take the characters from code point 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class DocumentEncoder:
    """Encodes whole texts; the vocabulary's added tokens, such as an end mark, keep their own ids."""

    def __init__(self, vocabulary: str):
        to_byte = _byte_of_char()
        model = json.loads(vocabulary)
        self.added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(to_byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in self.added}
        self.general = tiktoken.Encoding("general", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.single = tiktoken.Encoding("single", pat_str=SINGLE_SPACE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        longest_first = sorted(self.added, key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None

    def encode(self, text: str | None) -> array:
        """The ids of ``text`` as unsigned 32-bit integers; none for null or empty."""
        if not text:
            return array("I")
        if not any(token in text for token in self.added):
            return self._encode_plain(text)
        ids = array("I")
        for part in filter(None, self.parts.split(text)):
            ids.extend([self.added[part]] if part in self.added else self._encode_plain(part))
        return ids

    def _encode_plain(self, text: str) -> array:
        if not _SPACE_RUN.search(text):
            return array("I", self.single.encode_ordinary(text))
        ids, done = array("I"), 0
        for run in _LONG_RUN.finditer(text):
            # A run is one piece, but for its last character if a word follows.
            end = run.end() - (run.end() < len(text))
            ids.extend(self.general.encode_ordinary(text[done : run.start()]))
            ids.extend(self.single.encode_ordinary(text[run.start() : end]))
            done = end
        ids.extend(self.general.encode_ordinary(text[done:]))
        return ids


@functools.lru_cache(maxsize=2)
def document_encoder(vocabulary: str) -> DocumentEncoder:
    """One encoder per Python worker and vocabulary."""
    return DocumentEncoder(vocabulary)
