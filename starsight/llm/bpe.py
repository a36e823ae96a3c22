"""Byte-pair encoding with an automaton built from the merge list, and decoding.

The automaton reads token sequences and accepts exactly those that byte-pair encoding can
produce.  It starts with one state that loops on every single symbol.  Each merge (u, v) of
the list then adds its gadget: the state reached by u is replaced by a copy without the arc
v, and wherever u could be read, the new token uv can be read too, leading to where v led.
States are not written out as full rows of 50,000 arcs; the tables hold only what each
merge removed and when, which determines every arc (:meth:`Automaton.follows`).

A word has exactly one accepted path, which encoding finds by table look-ups from left to
right.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words whose ids a Python worker remembers, in about 300 MB.  Beyond it the
#: memory starts afresh; results don't depend on it.
REMEMBERED = 1_500_000

#: Stands for the end of a word inside the automaton; no byte has it as its symbol.
_END = "\ue000"


class Automaton:
    """The merge automaton over token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], end: str):
        # The end mark becomes a symbol of its own, so that a token that holds it matches
        # only at the end of a word.
        spelled = {t.removesuffix(end) + _END * t.endswith(end): i for t, i in vocabulary.items()}
        self.length = {i: len(t) for t, i in spelled.items()}
        self.paths = ahocorasick.Automaton()
        #: The longest token that starts each beginning of a token, and the next shorter one.
        self.first: dict[str, int] = {"": -1}
        self.shorter: dict[int, int] = {}
        for token in sorted(spelled, key=len):
            self.paths.add_word(token, True)
            for stop in range(1, len(token) + 1):
                start = token[:stop]
                if start not in self.first:
                    self.first[start] = spelled.get(start, self.first[start[:-1]])
            self.shorter[spelled[token]] = self.first[token[:-1]]
        size = max(vocabulary.values(), default=-1) + 1
        self.born, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.removed: list[dict[int, int]] = [{} for _ in range(size)]
        self.steps = size
        for step, (a, b) in enumerate(merges):
            u, v, joined = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.removed[u][v] = step
            self.born[joined], self.left[joined], self.right[joined] = step, u, v
        self.known: dict[int, bool] = {}

    def follows(self, token: int, after: int) -> bool:
        """Whether the state reached by ``after`` has an arc for ``token``."""
        key = after << 32 | token
        found = self.known.get(key)
        if found is None:
            if len(self.known) >= 2_000_000:
                self.known.clear()
            found = self.known[key] = self._arc(token, after)
        return found

    def _arc(self, token: int, after: int) -> bool:
        born, until = self.born, self.steps
        while True:
            gone = self.removed[after].get(token)
            if gone is not None and gone < until:
                return False
            if born[token] < born[after]:
                # The arc is older than the state, which began as a copy of the state
                # that the right half had led to just then.
                after, until = self.right[after], born[after]
            elif born[token] < 0:
                return True
            else:
                # The arc came with a merge, to all states that could read its left half.
                token, until = self.left[token], min(until, born[token] + 1)

    def encode(self, symbols: str) -> list[int]:
        """Ids of one word, given as its symbols.

        From each state the longest readable token is tried first.  Only one path reaches
        the end of the word; where another one stops short, the search steps back, and no
        position is left twice from the same state.
        """
        reach, first, shorter, length, follows = self.paths.longest_prefix, self.first, self.shorter, self.length, self.follows
        rest = whole = symbols + _END
        path: list[int] = []
        stuck: set[tuple[int, int]] = set()
        at, state, token = 0, -1, first[whole[: reach(whole)]]
        while rest:
            while token >= 0 and (state >= 0 and not follows(token, state) or stuck and (at + length[token], token) in stuck):
                token = shorter[token]
            if token >= 0:
                path.append(token)
                at, state = at + length[token], token
                rest = whole[at:]
                token = first[rest[: reach(rest)]]
            else:
                stuck.add((at, state))
                last = path.pop()
                at, state, token = at - length[last], path[-1] if path else -1, shorter[last]
        return path


def _byte_symbols() -> dict[int, str]:
    """The printable stand-in of every byte: itself where printable, else 256 and up."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


#: Texts with characters from here on, or with the four ASCII separators that languages
#: disagree on, are normalised and split by the tokenizer file's own rules.
_PLAIN_BELOW = 0x180
_UNUSUAL = re.compile(f"[^\\x00-\\x1b\\x20-{chr(_PLAIN_BELOW - 1)}]")


def _plain_words() -> re.Pattern:
    """The word pattern of the tokenizer file, for characters below ``_PLAIN_BELOW``."""
    of = lambda kind: "".join(re.escape(chr(c)) for c in range(_PLAIN_BELOW) if unicodedata.category(chr(c))[0] == kind)
    letters, numbers = of("L"), of("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\\s{letters}{numbers}]+")


class WordEncoder:
    """Encodes texts as the tokenizer file says: lower-cased words with an end mark."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.own = Tokenizer.from_str(definition)  # normalises and pre-splits unusual texts
        self.automaton = Automaton(model["vocab"], map(tuple, model["merges"]), model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.words, self.symbols = _plain_words(), {b: s for b, s in _byte_symbols().items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.labels}
        self.chunks: dict[str, bytes] = {}

    def _ids(self, symbols: str) -> bytes:
        return b"".join([self.packed[i] for i in self.automaton.encode(symbols)])

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a stretch without blanks.  They are remembered, as are its words, which
        often come back with other punctuation."""
        if len(self.chunks) >= REMEMBERED:
            self.chunks.clear()
        found = []
        for word in self.words.findall(chunk):
            ids = self.chunks.get(word)
            if ids is None:
                plain = word.isascii() and word.isprintable()
                ids = self._ids(word if plain else word.encode().decode("latin-1").translate(self.symbols))
                if len(word) < 64:
                    self.chunks[word] = ids
            found.append(ids)
        ids = b"".join(found)
        if len(chunk) < 64:
            self.chunks[chunk] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        if _UNUSUAL.search(text):
            split = self.own.pre_tokenizer.pre_tokenize_str(self.own.normalizer.normalize_str(text))
            return b"".join([self._ids(w) for w, _ in split])
        known, chunk = self.chunks.get, self._chunk
        return b"".join([known(c) or chunk(c) for c in text.lower().split()])

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null text.
        The strings of special tokens stand for these tokens."""
        if not text:
            return b""
        if "<" not in text or not self.marks.search(text):
            return self._plain(text)
        parts = self.marks.split(text)
        return b"".join(
            self.packed[self.special[p]] if i % 2 else self._plain(p) for i, p in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The labels of the ids, special tokens included, with blanks between them."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def shared_definition(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file, sent to the executors once; a file of fixed size."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(definition: Broadcast) -> WordEncoder:
    """This Python worker's encoder; it outlives the task."""
    return _encoder(definition.value)


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str | None]]:
    """(id, text) of each row of two-column Arrow batches."""
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            yield key.as_py(), text.as_py()
