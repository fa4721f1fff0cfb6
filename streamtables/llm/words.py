"""64-bit hashes of the words of many texts at once, with numpy.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), with
A-Z lower-cased. Its hash is a polynomial over random 64-bit values of its
bytes, modulo 2^64, taken from a running sum over the whole buffer, then mixed.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20  # bytes hashed at a time
WHITE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(
    1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(WHITE)] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base % 2**64))
    out[0] = 1
    return np.multiply.accumulate(out)


_up = _powers(_BASE, PIECE + 4096)
_down = _powers(pow(_BASE, -1, 2**64), PIECE + 4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_buffer(buffer: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and last two bytes of the words of a buffer that white space surrounds."""
    global _up, _down
    data = np.frombuffer(buffer, np.uint8)
    if len(data) > len(_up):  # one word longer than a piece
        _up, _down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    sums = np.cumsum(_VALUES[data] * _down[:len(data)], dtype=np.uint64)
    last = _LOWER[data[ends - 2]].astype(np.int64) << 8 | _LOWER[data[ends - 1]]
    return mix((sums[ends - 1] - sums[starts - 1]) * _up[starts]), starts, last


def _cut(text: bytes) -> list[bytes]:
    """Cut a long text at white space into pieces of about PIECE bytes."""
    out = []
    while len(text) > PIECE:
        at = max(text.rfind(w, 0, PIECE) for w in (b" ", b"\n"))
        if at <= 0:
            at = min((p for w in WHITE if (p := text.find(bytes([w]), PIECE)) >= 0), default=-1)
        if at < 0:
            break
        out.append(text[:at])
        text = text[at:]
    return [*out, text]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than ``texts``: the words of text i are
    ``hashes[begin[i]:begin[i + 1]]``.
    """
    return words_and_endings(texts)[:2]


def words_and_endings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, and the last two bytes of every word as one number."""
    found, counts = [np.empty(0, np.uint64)], np.zeros(len(texts) + 1, np.int64)
    endings = [np.empty(0, np.int64)]
    group: list[bytes] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        nonlocal held
        if group:
            hashes, starts, last = _hash_buffer(b"\n" + b"\n".join(group) + b"\n")
            begin = np.cumsum([0] + [len(x) + 1 for x in group])
            np.add.at(counts, np.array(owners) + 1, np.diff(np.searchsorted(starts, begin + 1)))
            found.append(hashes)
            endings.append(last)
        group.clear()
        owners.clear()
        held = 0

    for i, text in enumerate(texts):
        for piece in _cut(text) if len(text) > PIECE else (text,):
            if held + len(piece) > PIECE:
                flush()
            group.append(piece)
            owners.append(i)
            held += len(piece) + 1
    flush()
    return np.concatenate(found), np.cumsum(counts), np.concatenate(endings)
