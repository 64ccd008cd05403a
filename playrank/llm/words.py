"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A-Z count as a-z. Which bytes belong to words is a table of 256 booleans;
every byte of a non-ASCII character is above 127, so such a table splits
UTF-8 text as the same rule over characters would.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Lower case of every byte: only A-Z change.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words are what stands between blanks: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_BLANK = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Words are runs of letters: a-z and everything outside ASCII.
LETTERS = ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)
#: Words are runs of letters and digits 0-9.
LETTERS_DIGITS = LETTERS | ((_BYTES >= 48) & (_BYTES <= 57))

#: Texts are taken in slices of about this many bytes; a longer single text is a slice of its own.
#: A task's arrays over a slice take about 40 times as much memory, 16 of which it keeps.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a slice: word i is ``data[start[i]:end[i]]`` and belongs to text ``text[i]``; text t has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def slices(batches, column: str, limit: int = SLICE_BYTES):
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of ``column``; yields (batch, column without nulls)."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), len(texts))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, member: np.ndarray) -> Words:
    """Split every text of a large_string array without nulls into runs of the bytes that ``member`` allows."""
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = LOWER[data]
    inside = member[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]  # a word ends where its text ends
    begins[offsets[:-1][full]] = inside[offsets[:-1][full]]
    ends[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, np.repeat(np.arange(n), np.diff(first)), first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, taken from running sums over the whole slice."""
    up, down = _powers(len(words.data))
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * up[:len(words.data)], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * down[words.start])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column over flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
