"""Fast byte-level BPE ids for whole documents.

The tokenizer never merges across the start of a run of white space that
follows a visible character, nor from a letter into punctuation, so a
document is the concatenation of its units (white space, then a word or
other visible characters). Words repeat: each distinct unit is encoded once
by the tokenizers library and looked up afterwards, which gives the same ids
as encoding the whole document. Many documents are cut and put together at
once as arrays, so that only distinct units become Python objects.
"""

from __future__ import annotations

import gc
import os
import string
from array import array
from collections.abc import Iterator

import numpy as np

MAX_CACHED_UNITS = 250_000
MAX_CACHED_LENGTH = 60

# Byte-level vocabularies write printable bytes as themselves and the others as letters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTABLE))}
_SPACE_LETTER, _LINE_LETTER = chr(_LETTERS[32]), chr(_LETTERS[10])

_PUNCTUATION, _LATIN = (np.isin(np.arange(256), list(x)) for x in (b".,;:!?*#$%&", string.ascii_letters.encode()))

_encoders: dict[str, "UnitEncoder"] = {}


def unit_bounds(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the units of joined UTF-8 texts start, and the end of the last; `ends` are the texts' own bounds.

    A unit starts at ASCII white space after a visible character, and at
    punctuation after a Latin letter. Where the last two bytes of a character
    may be those of white space beyond ASCII, the unit goes on.
    """
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[ends] = True
    here, last, lead = data[2:], data[1:-1], data[:-2]
    space = (here == 32) | (here - np.uint8(9) < 5)
    hidden = (last <= 32) | (last > 127) & ((lead == 0xC2) | (lead == 0x9A) | (lead == 0x80) | (lead == 0x81))
    starts[2:-1] |= space & ~hidden
    at = np.flatnonzero(_PUNCTUATION[here])
    last, lead = last[at], lead[at]
    starts[at[_LATIN[last] | (lead == 0xC3) & (last != 0x97) & (last != 0xB7)] + 2] = True
    return np.flatnonzero(starts)


class UnitEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.size = self._tokenizer.get_vocab_size()
        self._recent: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def _merged(self, units: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        merge, rest = self._tokenizer.model.tokenize, []
        for unit in units:
            text = unit.decode()
            if text[0] in " \n" and text[1:].isalpha():  # a single word, which needs no further splitting
                word = text[1:] if unit.isascii() else unit[1:].decode("latin-1").translate(_LETTERS)
                tokens = merge(_SPACE_LETTER + word) if text[0] == " " else merge(_LINE_LETTER) + merge(word)
                yield unit, array("I", [token.id for token in tokens]).tobytes()
            else:
                rest.append(unit)
        for at in range(0, len(rest), 20_000):
            part = rest[at:at + 20_000]
            found = self._tokenizer.encode_batch_fast([unit.decode() for unit in part], add_special_tokens=False)
            yield from ((unit, array("I", encoding.ids).tobytes()) for unit, encoding in zip(part, found))

    def _look_up(self, units: list[bytes], most_units: int) -> list[bytes]:
        """Ids of distinct units; those that don't come back for long make room for others."""
        if len(self._recent) > most_units // 2:
            self._recent, self._earlier = {}, self._recent
        earlier, ids = self._earlier, list(map(self._recent.get, units))
        absent = [unit for unit, known in zip(units, ids) if known is None]
        found = {unit: earlier[unit] for unit in absent if unit in earlier}
        found.update(self._merged([unit for unit in absent if unit not in found]))
        self._recent.update(x for x in found.items() if len(x[0]) <= MAX_CACHED_LENGTH)
        return [found[unit] if known is None else known for unit, known in zip(units, ids)]

    def encode(self, texts: list[str | None], most_units: int | None = None) -> list[bytes]:
        """One value per text; a null text counts as empty. About `most_units` units stay known for later calls."""
        import pyarrow as pa

        parts = [(text or "").encode() for text in texts]
        ends, data = np.cumsum([0, *map(len, parts)]), b"".join(parts)
        bounds = unit_bounds(np.frombuffer(data, np.uint8), ends)
        units = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(distinct, most_units or MAX_CACHED_UNITS), pa.large_binary()).take(units.indices)
        _, offsets, values = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[np.searchsorted(bounds, ends)].tolist()
        values = memoryview(values or b"")
        return [values[low:high].tobytes() for low, high in zip(at, at[1:])]


def encoder(path: str) -> UnitEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same Python worker."""
    if path not in _encoders:
        _encoders[path] = UnitEncoder(path)
    return _encoders[path]


def forget_encoders() -> None:
    """Free the encoders of this Python worker, with all units that they know."""
    _encoders.clear()
    gc.collect()


def slices(texts: list[str | None], size: int = 1_000_000):
    """Ranges of rows holding about `size` characters, so memory doesn't follow the batch."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
