"""Token ids of long texts, fast, from the tokenizers library.

The library needs about a microsecond a byte.  Words repeat, so their ids are
remembered: a text is split before its spaces and each distinct chunk encoded
once per Python worker.  New plain words are encoded together, since a call
costs as much as a word, and without the punctuation that follows them.  Where
the tokenizer's own normalisation makes line ends spaces and capitals small,
that is done first, so that fewer chunks differ.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
from collections.abc import Iterable
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from cairn.llm.common import keep_only

#: Chunks to remember; then a worker starts afresh.  About 200 MB.
REMEMBERED = 1_000_000
# Splitting before a space is right unless that space lies inside a run of white space or ends the text in one.
_UNSPLITTABLE = re.compile(r"\s \s|\s \Z")
# Tokens never span a letter or digit and one of these.
_ENDINGS = ".,;:!?#*$%&)"
_MARK = "|"
_TOGETHER = 1_000
# Marks that may compose with a letter before them, some only with the small one.
_COMBINING = re.compile("[\u0300-\u036f]")


def _normalizers(spec: str) -> list[dict]:
    """The steps by which a tokenizer normalises texts."""
    found = json.loads(spec).get("normalizer") or {}
    return found["normalizers"] if found.get("type") == "Sequence" else [found]


def _small_letters(text: str) -> str:
    """A-Z as a-z, unless the text has combining marks."""
    if text.isascii():
        return text.lower()
    return text if _COMBINING.search(text) else text.encode("utf-8").lower().decode("utf-8")


def _is_plain(word: str) -> bool:
    """Only letters and digits, of alphabets that every version of Unicode classifies alike.

    The same must hold in lower case, as some tokenizers see it: there a dotted capital I gains a combining mark.
    """
    return word.isalnum() and word.lower().isalnum() and max(word) < "\u0530"


class ChunkEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does, without truncation or padding."""

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._endings: dict[str, bytes] = {"": b""}
        self._mark = self._encode([_MARK])[0]
        steps = _normalizers(spec)
        one_space = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        #: White space has no ids and only parts words, whatever its kind and length.
        self._only_parts = one_space in steps and not self._encode([" "])[0]
        self._ignores_case = {"type": "Lowercase"} in steps

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        even = text.replace("\n", " ") if self._only_parts else text
        if self._ignores_case:
            even = _small_letters(even)
        # Neither may a special string be lost nor one arise.
        if any(s in text or s in even for s in self._special) or not self._only_parts and _UNSPLITTABLE.search(text):
            return self._encode([text])[0]
        first, *chunks = even.split(" ")
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
            self._endings = {"": b""}
        new = set(chunks).difference(known)
        if new:
            self._learn(new)
        return self._encode([first])[0] + b"".join(map(known.__getitem__, chunks))

    def _learn(self, chunks: Iterable[str]) -> None:
        """Remembers the ids of each chunk with a space before it."""
        known, endings = self._known, self._endings
        words = {c: c.rstrip(_ENDINGS) for c in chunks}
        if len(self._mark) == 4:
            self._learn_words([w for w in set(words.values()).difference(known) if _is_plain(w)])
        other = [c for c, w in words.items() if c not in known and not (w in known and _is_plain(w))]
        known.update(zip(other, self._encode([" " + c for c in other])))
        for chunk, word in words.items():
            if chunk not in known:
                ending = chunk[len(word):]
                if ending not in endings:
                    endings[ending] = self._encode([ending])[0]
                known[chunk] = known[word] + endings[ending]

    def _learn_words(self, words: list[str]) -> None:
        """Encodes plain words in few calls, a mark after each."""
        mark = int.from_bytes(self._mark, "little")
        for at in range(0, len(words), _TOGETHER):
            part = words[at:at + _TOGETHER]
            raw = self._encode(["".join(f" {w}{_MARK}" for w in part)])[0]
            start = 0
            for word, end in zip(part, (4 * np.flatnonzero(np.frombuffer(raw, "<u4") == mark)).tolist(), strict=True):
                self._known[word] = raw[start:end]
                start = end + 4


def read_spec(path: str | None, name: str) -> str:
    """The tokenizer file at ``path``, by default ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


def digest(spec: str) -> str:
    return hashlib.sha256(spec.encode()).hexdigest()


@functools.lru_cache(maxsize=1)
def _encoder(spec: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(spec)


def encoder(spec: str) -> ChunkEncoder:
    """One encoder per Python worker, which outlives a task."""
    keep_only("encoder", _encoder.cache_clear)
    return _encoder(spec)
