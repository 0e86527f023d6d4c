"""Fill-in-the-middle texts: the middle of a document moves behind its end.

A text is cut at two places between tokens, and its three parts change places
behind marks, so that a model learns to write what belongs between two given
parts.  All texts of a batch are handled as one run of bytes: the cuts set how far
each part moves, running sums over those steps give every byte its new place, and
one scatter writes them all.  Putting a text together again reads the parts' places
from the marks and gathers the bytes back in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = np.frombuffer((PREFIX + SUFFIX + MIDDLE).encode(), np.uint8).reshape(3, 3)
FORMS = np.array(["plain", "psm", "spm"])
#: Order of the parts behind their marks, each by its place in ``MARKS``.
ORDER = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
#: Bytes of text that are moved at a time; a longer text is moved by itself.
AT_ONCE = 2_000_000
FIELDS = [("text", pa.string()), ("form", pa.string()), ("tokens", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts and ends there; null counts as empty."""
    found = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = found.buffers()
    offsets = np.frombuffer(offsets, np.int64)[found.offset : found.offset + len(found) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def strings_of(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def in_pieces(texts: pa.Array) -> Iterator[slice]:
    """Stretches of the array with about ``AT_ONCE`` bytes each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE)) + 1
    return (slice(i, j) for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]))


def shifts(starts: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """How far each of ``size`` bytes moves, if those from ``starts[i]`` to the next start move by ``moves[i]``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(moves, prepend=0))
    return np.cumsum(steps[:-1])


def marks_in(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks start, and the text each is in."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero((data[:-2] == MARKS[0, 0]) & (data[2:] == MARKS[0, 2]))
    at = at[np.isin(data[at + 1], MARKS[:, 1])]
    owner = np.searchsorted(offsets, at, "right") - 1
    inside = at + 3 <= offsets[owner + 1]
    return at[inside], owner[inside]


def rearrange(texts: pa.Array, draws: np.ndarray, share: int, suffix_first: int) -> pa.StructArray:
    data, offsets = bytes_of(texts)
    begin, end = offsets[:-1], offsets[1:]
    letter = (data | 32) - np.uint8(97) < 26
    lead = data & 0xC0 != 0x80
    inner = np.append(False, letter[1:] & letter[:-1])[: len(data)]  # the letter before belongs to the same token,
    inner[begin[begin < end]] = False  # unless a text starts here
    tokens = np.flatnonzero(lead & ~inner)
    before = np.searchsorted(tokens, offsets)
    n = np.diff(before)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    first, second = np.append(tokens, len(data))[before[:-1, None] + cuts].T

    _, marked = marks_in(data, offsets)
    form = np.where(draws[:, 3] % 100 < suffix_first, 2, 1)
    form[(n == 0) | (draws[:, 2] % 100 >= share)] = 0
    form[marked] = 0
    moved = form > 0
    out_offsets = offsets + np.append(0, np.cumsum(9 * moved))
    out = np.empty(out_offsets[-1], np.uint8)
    # New places of the prefix, the middle and the suffix.
    prefix, suffix = first - begin, end - second
    to = np.column_stack([out_offsets[:-1] + 3 + np.where(form == 2, suffix + 3, 0), out_offsets[:-1] + 9 + prefix + suffix, out_offsets[:-1] + 3 + np.where(form == 1, prefix + 3, 0)])
    starts = np.column_stack([begin, first, second])
    moves = np.where(moved[:, None], to - starts, (out_offsets[:-1] - begin)[:, None])
    out[np.arange(len(data)) + shifts(starts.ravel(), moves.ravel(), len(data))] = data
    for part, mark in ((0, 0), (1, 2), (2, 1)):
        out[(to[moved, part] - 3)[:, None] + np.arange(3)] = MARKS[mark]

    chars = np.append(0, np.cumsum(lead))
    count = lambda a, b: pa.array(chars[b] - chars[a], pa.int64(), mask=~moved)
    return pa.StructArray.from_arrays([strings_of(out, out_offsets), pa.array(FORMS[form]), pa.array(n), count(begin, first), count(first, second)], [name for name, _ in FIELDS])


def put_back(texts: pa.Array, forms: pa.Array) -> pa.Array:
    data, offsets = bytes_of(texts)
    form = np.array(forms.to_pylist())
    moved = np.isin(form, list(ORDER))
    at, owner = marks_in(data, offsets)
    at = at[moved[owner]]
    if len(at) != 3 * moved.sum():
        raise ValueError("a text does not have one mark of each kind")
    at, end = at.reshape(-1, 3), offsets[1:][moved]
    sizes = np.column_stack([at[:, 1:], end]) - at - 3
    back = np.where((form[moved] == "spm")[:, None], [1, 2, 0], [0, 2, 1])  # where the prefix, the middle and the suffix stand now
    at, sizes = np.take_along_axis(at + 3, back, 1), np.take_along_axis(sizes, back, 1)

    out_offsets = offsets - np.append(0, np.cumsum(9 * moved))
    starts, source = np.repeat(out_offsets[:-1, None], 3, 1), np.repeat(offsets[:-1, None], 3, 1)
    starts[moved] += np.cumsum(sizes, 1) - sizes
    source[moved] = at
    size = int(out_offsets[-1])
    return strings_of(data[np.arange(size) + shifts(starts.ravel(), (source - starts).ravel(), size)], out_offsets)


def by_pieces(work: Callable[..., pa.Array], kind: pa.DataType, texts: pa.Array, *others) -> pa.Array:
    return pa.concat_arrays([work(texts[s], *(x[s] for x in others)) for s in in_pieces(texts)]) if len(texts) else pa.array([], kind)


def draws(id_col: Column, seed: int = 1) -> Column:
    """Four repeatable numbers below 2**32 for a document: two for its cuts, two for its form."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(name, i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25)])


def fill_in_middle(text: Column, numbers: Column, moved: int = 90, suffix_first: int = 20) -> Column:
    """The rearranged ``text`` with its form, tokens and the length of its prefix and middle in characters.

    ``numbers`` are those of ``draws``.  A token is a run of Latin letters
    without accents or any other single character.  ``moved`` percent of the
    texts are cut, and of those ``suffix_first`` percent have the form ``spm``
    (suffix, prefix, middle), the others ``psm``.  Empty texts, null ones
    included, and those that hold a mark already stay ``plain``; a plain text
    has no lengths (null).
    """

    @F.arrow_udf("text string, form string, tokens long, prefix_chars long, middle_chars long")
    def rearranged(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        drawn = numbers.flatten().to_numpy().reshape(-1, 4)
        return by_pieces(lambda t, d: rearrange(t, d, moved, suffix_first), pa.struct(FIELDS), texts, drawn)

    return rearranged.asNondeterministic()(text, numbers)  # so that each field does not cut the text again


def restore(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``text`` from."""

    @F.arrow_udf("string")
    def restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return by_pieces(put_back, pa.string(), texts, forms)

    return restored(text, form)
