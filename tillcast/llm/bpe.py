"""Byte-pair encoding and decoding of whole documents.

The encoder does not replay merges. It walks a piece from left to right, taking
the longest vocabulary entry that starts at each byte (found by an Aho-Corasick
automaton of all entries) and keeps an entry only if the pair it forms with the
entry before is one that merging could have left standing. If it is not, the
next shorter entry is tried, and if none fits, the entry before is given up. A
byte position from which no continuation exists is never visited twice, so the
work is linear in the piece and the result equals that of applying the merges
in order. Pair verdicts are remembered, which makes them a growing
compatibility table.

The decoder looks ids up in one block of bytes through a table of offsets.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Splits text into the pieces that merges never cross (contractions, letters,
# digits, other signs, white space).
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A coarser split at the same white space: every piece lies in one of these.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED_WORDS = 300_000
LONG_WORD = 200
CACHED_PAIRS = 1_000_000


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Remembered(dict):
    """Results of a function by argument; all are forgotten when there are ``limit`` of them."""

    def __init__(self, function: Callable, limit: int):
        self.function, self.limit = function, limit

    def __missing__(self, key: object) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


class ByteBpe:
    """Encoder and decoder for one vocabulary file (byte-level BPE, JSON)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        self.letters = dict(enumerate(letters))
        values = {letter: byte for byte, letter in enumerate(letters)}
        vocabulary = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        contents = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, contents)) + ")") if contents else None

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merge_rank: dict[tuple[int, int], int] = {}
        # How each entry was made: (order of the merge, left part, right part).
        self.made: dict[int, tuple[int, int, int]] = {}
        for order, (left, right) in enumerate(pairs):
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merge_rank[a, b] = order
            self.made.setdefault(whole, (order, a, b))

        self.matcher = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            self.matcher.add_word(text, (len(text), token))
        self.matcher.make_automaton()
        # Merging an entry's own text always gives the entry back.
        self.whole = vocabulary
        self.length = {token: len(text) for text, token in vocabulary.items()}
        self.widest = max(self.length.values())
        # The next shorter entry with which an entry begins.
        self.shorter: dict[int, int | None] = {}
        for text, token in vocabulary.items():
            cut = len(text) - 1
            while cut and text[:cut] not in vocabulary:
                cut -= 1
            self.shorter[token] = vocabulary[text[:cut]] if cut else None

        self.compatible = lru_cache(CACHED_PAIRS)(self._stay_apart)
        self.encode_piece = Remembered(self._encode_piece, CACHED_WORDS).__getitem__
        self.encode_word = Remembered(self._encode_word, CACHED_WORDS).__getitem__

        words = {token: bytes(values[c] for c in text) for text, token in vocabulary.items()}
        words |= {token: text.encode() for text, token in self.added.items()}
        size = max(words) + 1
        lengths = np.zeros(size + 1, dtype=np.int64)
        for token, word in words.items():
            lengths[token + 1] = len(word)
        self.offsets = np.cumsum(lengths)
        self.block = np.frombuffer(b"".join(words.get(i, b"") for i in range(size)), dtype=np.uint8)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging in order can leave ``left`` and ``right`` side by side."""
        # Undo the merges of both sides from the latest back. While two parts
        # face each other, a merge of them would have won if it comes before
        # the merge that took one of them away.
        leaf = (-1, 0, 0)
        taken = len(self.merge_rank)
        while True:
            joined = self.merge_rank.get((left, right))
            if joined is not None and joined < taken:
                return False
            made_left, made_right = self.made.get(left, leaf), self.made.get(right, leaf)
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_left[0] > made_right[0]:
                taken, left = made_left[0], made_left[2]
            else:
                # Of two equal merges the one further left happens first.
                taken, right = made_right[0] + 1, made_right[1]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        text = piece.encode().decode("latin-1").translate(self.letters)
        if text in self.whole:
            return (self.whole[text],)
        end = len(text)
        at = 0
        out: list[int] = []
        # Often the longest entry at each place is right for a good part of the piece.
        for last, (length, token) in self.matcher.iter_long(text):
            if last + 1 - length != at or (out and not self.compatible(out[-1], token)):
                break
            out.append(token)
            at = last + 1
        dead = bytearray(end + 1)
        token = self._longest_at(text, at)
        while at < end:
            while token is not None:
                after = at + self.length[token]
                if not dead[after] and (not out or self.compatible(out[-1], token)):
                    break
                token = self.shorter[token]
            if token is not None:
                out.append(token)
                at = after
                token = self._longest_at(text, at)
            else:
                if not out:
                    raise ValueError(f"the vocabulary cannot spell {piece[:40]!r}")
                dead[at] = 1
                token = out.pop()
                at -= self.length[token]
                token = self.shorter[token]
        return tuple(out)

    def _longest_at(self, text: str, at: int) -> int | None:
        """The longest vocabulary entry that starts at ``at``."""
        for last, (length, token) in self.matcher.iter_long(text[at : at + self.widest]):
            return token if last + 1 == length else None
        return None

    def _encode_word(self, word: str) -> tuple[int, ...]:
        encode = self.encode_piece if len(word) <= LONG_WORD else self._encode_piece
        return tuple(chain.from_iterable(map(encode, PIECES.findall(word))))

    def encode(self, text: str) -> list[int]:
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        out: list[int] = []
        for part in parts:
            if part in self.added:
                out.append(self.added[part])
                continue
            words = WORDS.findall(part)
            # Long runs without white space hardly repeat; remembering them would only fill memory.
            usual = max(map(len, words), default=0) <= LONG_WORD
            encode = self.encode_word if usual else self._encode_word
            out.extend(chain.from_iterable(map(encode, words)))
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ``ids``, gathered through the offset table."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        if not len(ids):
            return b""
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths)
        places += np.arange(ends[-1])
        return self.block[places].tobytes()


@lru_cache(maxsize=2)
def _codec(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def read_definition(path: str) -> str:
    """The text of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_token_ids(docs: DataFrame, definition: str, column: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``column`` added as an array of integers.

    A null text has no ids. A text that spells an added token (such as an end
    mark) gets that token's id there. ``definition`` is the vocabulary file's
    text; it is a fixed input of a few MB and is sent to every executor. A
    column already named ``to`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = docs.drop(to)
    place = kept.columns.index(column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [codec.encode(t) if t else [] for t in part.column(place).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(offsets[-1]))
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, to])

    schema = T.StructType([*kept.schema.fields, T.StructField(to, T.ArrayType(T.IntegerType()))])
    return kept.mapInArrow(encode, schema)


def with_decoded_text(docs: DataFrame, definition: str, column: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``column`` stand for (null ids: empty text)."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = docs.drop(to)
    place = kept.columns.index(column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = part.column(place)
                texts = [
                    codec.decode(row.values.to_numpy()).decode("utf-8", "replace") if row.is_valid else ""
                    for row in rows
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, to])

    schema = T.StructType([*kept.schema.fields, T.StructField(to, T.StringType())])
    return kept.mapInArrow(decode, schema)
