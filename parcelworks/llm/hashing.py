"""64-bit hashes of words and word sequences for many texts at once, in numpy."""

from __future__ import annotations

from parcelworks.functions.workers import ship_by_value

BASE = 0x5851F42D4C957F2D  # odd, so that its powers have inverses modulo 2**64
SPACES = (9, 10, 11, 12, 13, 32)


def mixed(values, seed: int = 0):
    """Spread the bits of uint64 values; each seed gives another hash."""
    import numpy as np

    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, size: int):
    import numpy as np

    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def range_hashes(values, starts, ends):
    """Hashes of the slices ``values[start:end]``: equal for equal slices wherever they stand."""
    import numpy as np

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])
    return (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(values) + 1)[starts]


def word_hashes(texts: list[bytes]):
    """For each word of the texts, in order: its hash, its text's number, and its start and end in the joined texts.

    Words are runs of bytes other than ASCII white space.
    """
    import numpy as np

    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    table = np.zeros(256, bool)
    table[list(SPACES)] = True
    space = table[joined]
    change = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = change[::2], change[1::2]
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    owner = np.searchsorted(first, starts, "right") - 1
    hashes = mixed(range_hashes(joined.astype(np.uint64) + np.uint64(1), starts, ends), 1)
    return mixed(hashes + (ends - starts).astype(np.uint64), 2), owner, starts, ends


ship_by_value(__name__)
