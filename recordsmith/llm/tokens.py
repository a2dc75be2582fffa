"""Token ids of whole texts, encoded inside Arrow batches by the tokenizers library."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

# A byte-level or word-level pre-tokenizer never joins what lies on both sides
# of such a space: it opens a new piece.  So the ids of a text are the ids of
# its parts, and a part that was seen before needs no second encoding.
PART = re.compile(r" (?=\S)")
# So many parts are remembered; parts of word vocabularies are shorter and have fewer ids.
_MOST_PARTS = 600_000
_MOST_WORD_PARTS = 1_000_000
# Texts are split and their new parts encoded together, so many characters at a time.
_TOGETHER = 1_000_000
_RUN = 2000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts; a worker process remembers the ids of the parts between spaces.

    Where the vocabulary marks the ends of words, white space only separates them.
    Most new parts are then a word with or without marks behind it, which are a
    piece of their own.  Their distinct words are encoded in long runs, which costs
    far less than one by one, and the marked ends tell whose ids are whose.
    """
    _made: dict[str, Encoder] = {}

    def __new__(cls, definition: str) -> Encoder:
        if definition not in cls._made:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self = cls._made[definition] = super().__new__(cls)
            self.tokenizer = tokenizer = Tokenizer.from_str(definition)
            self.known, self.words, self.marks = {}, {}, {}
            self.lowers = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("A") == "a"
            suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
            self.marks_ends = bool(suffix)
            if suffix:
                vocabulary = tokenizer.get_vocab()
                self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
                self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return cls._made[definition]

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """``encode`` for each text, in order."""
        held, size = [], 0
        for text in texts:
            held.append(["", *(text or "").replace("\n", " ").split(" ")] if self.marks_ends else self._parts(text or ""))
            size += len(text or "")
            if size >= _TOGETHER or not self.marks_ends:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _parts(self, text: str) -> list[str]:
        """``PART.split(text)``, which takes far longer than a split at every space and is seldom needed."""
        parts = text.split(" ")
        # Known parts never begin with white space.
        if any(not part or part[0].isspace() for part in set(parts[1:]).difference(self.known)):
            return PART.split(text)
        return parts

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        parts = {part for text in texts for part in text[1:]}
        if new := parts.difference(self.known):
            if len(self.known) > (_MOST_WORD_PARTS if self.marks_ends else _MOST_PARTS):
                self.known.clear()
                self.words.clear()
                self.marks.clear()
                new = parts
            if self.marks_ends:
                self._learn(new)
            else:
                new = list(new)
                self.known.update(zip(new, self._each([" " + part for part in new])))
        for first, *rest in texts:
            head = self.tokenizer.encode(first, add_special_tokens=False).ids if first else []
            yield array("I", head).tobytes() + b"".join(map(self.known.__getitem__, rest))

    def _each(self, texts: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    def _learn(self, parts: Iterable[str]) -> None:
        simple, others = {}, []
        for part in parts:
            word = part.rstrip(string.punctuation)
            if word.isalpha():
                simple[part] = word.lower() if self.lowers and word.isascii() else word, part[len(word):]
            else:
                others.append(part)
        self.known.update(zip(others, self._each([" " + part for part in others])))
        new = list({word for word, _ in simple.values()}.difference(self.words))
        for at in range(0, len(new), _RUN):
            run = new[at:at + _RUN]
            ids = np.array(self.tokenizer.encode_batch_fast(
                [" " + " ".join(run)], add_special_tokens=False)[0].ids, np.uint32)
            bounds = np.append(0, np.flatnonzero(self.ends[ids]) + 1)
            # A letter that becomes several pieces shows as an end too many: then each word is encoded by itself.
            exact = len(bounds) == len(run) + 1 and bounds[-1] == len(ids)
            whole, ends = ids.tobytes(), (bounds * 4).tolist()
            self.words.update(zip(run, map(whole.__getitem__, map(slice, ends, ends[1:])) if exact
                                  else self._each([" " + word for word in run])))
        words, marks = self.words, self.marks
        new = list({mark for _, mark in simple.values()}.difference(marks))
        marks.update(zip(new, self._each(new)))
        self.known.update((part, words[word] + marks[mark]) for part, (word, mark) in simple.items())


def definition(path: str) -> str:
    """A tokenizer file's contents, which travel to the workers with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()
