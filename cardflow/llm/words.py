"""Words of whole texts as 64-bit hashes, computed for many documents at once.

A word is a run of bytes other than ASCII white space (space and \\x09 to \\x0D). Texts
are handled as one UTF-8 buffer, cut into pieces at white space, so memory does not grow
with the length of a document and no Python code runs per word. Equal words have equal
hashes; different words share one only by chance, as any two 64-bit numbers do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
LONG_WORD = 256
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Byte maps for ``bytes.translate``: A-Z to a-z, and the same with every other ASCII
#: character that is no letter or digit turned into a space.
FOLD_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LETTERS_AND_DIGITS = bytes(
    FOLD_CASE[b] if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)
)


def text_slices(batch: pa.RecordBatch, most: int = 2 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most)))
        yield batch.slice(at, end - at)
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _pieces(data: bytes) -> Iterable[tuple[int, int]]:
    """Cut ``data``, which ends in white space, into pieces that end in white space."""
    start = 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end - 1]]:
            end += 1
        yield start, end
        start = end


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word, taking in eight bytes of all words at a time."""
    inside = ~_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = mix(lengths)
    now, at, left = slice(None), starts, lengths
    for _ in range(LONG_WORD // 8):
        block = blocks[at] & _FIRST_BYTES[np.minimum(left, 8)]
        mixed = (hashes[now] ^ block) * np.uint64(0x9FB21C651E98DF25)
        hashes[now] = mixed ^ (mixed >> np.uint64(32))
        more = np.flatnonzero(left > 8)
        if not len(more):
            break
        now = more if isinstance(now, slice) else now[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = data[starts[i] : starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return mix(hashes), starts


def word_hashes(texts: Iterable[str | None], table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts``, and where each text's words begin.

    Text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``. A null text has no words.
    ``table`` is applied to the bytes first (``FOLD_CASE`` or ``LETTERS_AND_DIGITS``).
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter((len(t) + 1 for t in encoded), np.int64, len(encoded))
    data = b"\n".join([*encoded, b""])
    if table:
        data = data.translate(table)
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for lo, hi in _pieces(data):
        h, s = _hash_piece(data[lo:hi])
        hashes.append(h)
        starts.append(s + lo)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def runs_at(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each start on."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(width):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[starts + k]
    return mix(total)


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` consecutive words inside one text, as ``runs_at`` gives it.

    Returns the hashes and, for each, the index of its first word in ``hashes``.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[k : k + n]
    last = np.repeat(offsets[1:], np.diff(offsets))[:n] - width
    starts = np.flatnonzero(np.arange(n) <= last)
    return mix(total[starts]), starts


def text_of(indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which text each word index belongs to."""
    return np.searchsorted(offsets, indices, side="right") - 1
