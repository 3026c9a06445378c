"""Hashing, grouping and packing of integer arrays inside tasks."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all ``columns`` keep their value."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable sort order of 64-bit hashes.

    Sorting values is three times as fast as sorting indices, so each index rides in its hash's low
    bits. The second sort then has next to nothing left to do.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)
    order = (np.sort(tagged) & low_bits).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, end to end, and each value's offset in them."""
    values = values.cast(pa.large_binary())
    _, bounds, content = values.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between ``offsets``, as one binary value each."""
    bounds = pa.py_buffer(offsets.astype(np.int64) * content.itemsize)
    buffers = [None, bounds, pa.py_buffer(np.ascontiguousarray(content))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`cut_bytes`, with each count in as many bytes of seven bits as it needs."""
    widths = np.ones(len(counts), np.int8)
    for shift in range(7, int(counts.max(initial=0)).bit_length(), 7):
        widths += counts >= 1 << shift
    starts = lengths_to_offsets(widths)
    content = np.empty(starts[-1], np.uint8)
    places = starts[:-1]
    while len(counts):
        more = counts > 127
        content[places] = counts.astype(np.uint8) | more.view(np.uint8) << 7
        counts = counts[more] >> 7
        places = places[more] + 1
    return split_bytes(content, starts[offsets])


def unpack_counts(packed: pa.Array) -> np.ndarray:
    """All counts in a column made by :func:`pack_counts`, end to end."""
    content, _ = flatten_bytes(packed)
    places = np.flatnonzero(content < 128)
    counts = content[places].astype(np.int64)
    widths = np.diff(places, prepend=-1)
    for back in range(1, widths.max(initial=0)):
        wide = np.flatnonzero(widths > back)
        counts[wide] = counts[wide] << 7 | content[places[wide] - back] & 127
    return counts
