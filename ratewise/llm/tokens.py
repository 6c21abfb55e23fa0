"""Token ids of whole texts, with each common word encoded once per worker."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratewise.llm.words import SPACED, text_buffer

#: White space outside ASCII and control characters that some tokenizers treat like it.
_RARE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: White space, if any, and Latin or Cyrillic letters.
_LETTERS = re.compile("[\t-\r ]*[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+")
#: A control character that stands between words of letters when many are encoded at once.
_BORDER = "\x01"
_CACHED_WORDS = 400_000
_CACHED_LENGTH = 48
_ENCODED_AT_ONCE = 500

_BYTES = np.arange(256)
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in _BYTES])
_PUNCTUATION = SPACED & ~_ALNUM & (_BYTES > 32) & (_BYTES < 127)


class Encoder:
    """Encodes texts by a tokenizer's JSON definition, without adding special tokens.

    The tokenizer must never join a word to white space that follows it, nor a
    letter or digit to punctuation that follows it, as word-level and
    byte-level pair encodings don't.  The parts between such places are then
    encoded apart and their ids remembered.  Texts with special tokens or white
    space outside ASCII are encoded as a whole.
    """

    _by_definition: dict[str, Encoder] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.separator, self.separator_id = next(iter(special.items()), (None, None))
        self.border_ids = self.tokenizer.encode(_BORDER, add_special_tokens=False).ids
        self.whole = "|".join([_RARE_SPACE, *map(re.escape, special)])
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The worker's encoder for a definition; its words stay known between tasks."""
        if definition not in cls._by_definition:
            cls._by_definition[definition] = cls(definition)
        return cls._by_definition[definition]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, words: list[str], border: str, border_id: int) -> list[bytes]:
        """Words encoded many at once, with a text between them that has one id and joins neither side."""
        out = []
        for start in range(0, len(words), _ENCODED_AT_ONCE):
            some = words[start:start + _ENCODED_AT_ONCE]
            raw, = self._encode([border.join(some)])
            ends = 4 * np.flatnonzero(np.frombuffer(raw, "<u4") == border_id)
            if len(ends) != len(some) - 1:
                out += self._encode(some)
                continue
            begin = 0
            for end in [*ends.tolist(), len(raw)]:
                out.append(raw[begin:end])
                begin = end + 4
        return out

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        letters = [w for w in words if _LETTERS.fullmatch(w)] if len(self.border_ids) == 1 else []
        out = dict(zip(letters, self._encode_joined(letters, _BORDER, *self.border_ids))) if letters else {}
        other = [w for w in words if w not in out]
        return out | dict(zip(other, self._encode(other) if self.separator is None else
                              self._encode_joined(other, self.separator, self.separator_id)))

    def _encode_by_words(self, column: pa.Array) -> list[bytes]:
        data, offsets = text_buffer(column)
        if not len(data):
            return [b""] * len(column)
        space = ~SPACED[data]
        begins = np.empty(len(data), bool)
        begins[1:] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[data[1:]] & _ALNUM[data[:-1]])
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        different = words.dictionary.to_pylist()
        new = self._encode_words([w for w in different if w not in self.known])
        ids = [self.known[w] if w in self.known else new[w] for w in different]
        if len(self.known) + len(new) > _CACHED_WORDS:
            self.known = {}  # the words of this block are the next ones known
            new = dict(zip(different, ids))
        self.known.update((w, raw) for w, raw in new.items() if len(w) <= _CACHED_LENGTH)
        placed = pa.array(ids, pa.large_binary()).take(words.indices)
        ends = np.frombuffer(placed.buffers()[1], np.int64)[np.searchsorted(starts, offsets)].tolist()
        raw = placed.buffers()[2]
        return [raw[a:b].to_pybytes() for a, b in zip(ends[:-1], ends[1:])]

    def encode_column(self, column: pa.Array) -> list[bytes]:
        """The ids of each text of a column, as little-endian unsigned 32-bit integers; null counts as empty."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(column, self.whole)
        by_words = iter(self._encode_by_words(column.filter(pc.invert(whole))))
        at_once = iter(self._encode(column.filter(whole).to_pylist()))
        return [next(at_once if w else by_words) for w in whole.to_pylist()]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return self.encode_column(pa.array(texts, pa.large_string()))


def read_definition(path: str) -> str:
    """A tokenizer's JSON file as text, to be broadcast: executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
