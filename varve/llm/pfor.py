"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers.

Segment layout (all integers are little-endian):

    "PFOR", u32 value count
    u32 offset of each block from the start of the segment
    blocks of 128 values, with the last block padded by repeating its final value

Block layout:

    u32 minimum, u8 bit width, u8 exception count, u8 size in bytes of each exception's high bits
    the low `width` bits of each delta (value - minimum), least significant bit first
    for each exception (a delta wider than `width`): u8 position in the block, followed by its high bits
"""

import math

import numpy as np

from varve.llm.batches import lengths_to_offsets, concat_ranges

MAGIC = b"PFOR"
BLOCK = 128
PERCENTILE = 90.0

_SEGMENT_HEADER_BYTES = 8
_BLOCK_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _exception_records(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception record."""
    counts = headers["exceptions"].astype(np.int64)
    block_idx = np.repeat(np.arange(len(headers)), counts)
    base_offsets = (
        starts + _BLOCK_HEADER.itemsize + headers["width"].astype(np.int64) * BLOCK // 8
    )
    return block_idx, base_offsets[block_idx] + concat_ranges(
        np.zeros_like(counts), counts
    ) * (1 + headers["high_bytes"][block_idx])


def _pack_low_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low `width` bits of each block's values into 32-bit words, using `width` words per 32 values."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & ((1 << width) - 1)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 32)
        words[word_idx] |= lane << shift
        if shift + width > 32:
            words[word_idx + 1] |= lane >> (32 - shift)
    return words.T.reshape(len(blocks), -1)


def pack(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode `values` as a segment. Each block uses the smallest width that fits `percentile` percent of its deltas."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK)
    blocks = np.concatenate([values, padding]).astype("<u4").reshape(-1, BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    minimums = sorted_blocks[:, 0]
    deltas = blocks - minimums[:, None]
    widths = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK * percentile / 100) - 1] - minimums
    )
    high_bytes = (_bit_length(sorted_blocks[:, -1] - minimums) - widths + 7) // 8
    is_exception = deltas > ((1 << widths) - 1).astype(np.uint32)[:, None]
    exception_counts = is_exception.sum(axis=1)

    headers = np.rec.fromarrays(
        [minimums, widths, exception_counts, high_bytes], dtype=_BLOCK_HEADER
    )
    sizes = (
        _BLOCK_HEADER.itemsize
        + widths * BLOCK // 8
        + exception_counts * (1 + high_bytes)
    )
    offsets = _SEGMENT_HEADER_BYTES + 4 * len(blocks) + lengths_to_offsets(sizes)
    starts = offsets[:-1]
    segment = np.zeros(offsets[-1], np.uint8)
    segment[: offsets[0]] = np.frombuffer(
        MAGIC + np.append(len(values), starts).astype("<u4").tobytes(), np.uint8
    )
    header_offsets = (starts[:, None] + np.arange(_BLOCK_HEADER.itemsize)).ravel()
    segment[header_offsets] = np.frombuffer(headers.tobytes(), np.uint8)

    word_view = np.ndarray(len(segment) - 3, "<u4", segment, strides=1)
    for width in np.unique(widths[widths > 0]).tolist():
        indices = np.flatnonzero(widths == width)
        words = _pack_low_bits(deltas[indices], width)
        word_view[
            starts[indices, None]
            + (_BLOCK_HEADER.itemsize + 4 * np.arange(words.shape[1]))
        ] = words

    block_idx, record_offsets = _exception_records(headers, starts)
    exception_idx = np.flatnonzero(is_exception)
    high_bits = deltas.ravel()[exception_idx] >> widths[block_idx]
    segment[record_offsets] = exception_idx % BLOCK
    for byte_idx in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_idx] > byte_idx
        segment[record_offsets[has_byte] + 1 + byte_idx] = (
            high_bits[has_byte] >> 8 * byte_idx
        ) & 0xFF
    return segment.tobytes()


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the values in the range [`start`, `stop`), decoding only the blocks that contain them."""
    if segment[:4] != MAGIC:
        raise ValueError("not a segment of packed token ids")
    length = int.from_bytes(segment[4:_SEGMENT_HEADER_BYTES], "little")
    stop = length if stop is None else min(stop, length)
    if start >= stop:
        return np.empty(0, "<u4")
    first, last = start // BLOCK, (stop - 1) // BLOCK
    starts = np.frombuffer(
        segment, "<u4", last - first + 1, _SEGMENT_HEADER_BYTES + 4 * first
    ).astype(np.int64)

    # Overlapping strided views allow unaligned reads of a header or an 8-byte word at any offset.
    padded = segment + bytes(8)
    headers = np.ndarray(len(segment), _BLOCK_HEADER, padded, strides=1)[starts]
    word_view = np.ndarray(len(segment) + 1, "<i8", padded, strides=1)

    widths = headers["width"].astype(np.int64)
    deltas = np.zeros((len(starts), BLOCK), "<u4")
    for width in np.unique(widths[widths > 0]):
        indices = np.flatnonzero(widths == width)
        bit_offsets = np.arange(BLOCK) * width
        words = word_view[
            starts[indices, None] + (_BLOCK_HEADER.itemsize + bit_offsets // 8)
        ]
        deltas[indices] = (words >> bit_offsets % 8) & ((1 << width) - 1)

    block_idx, record_offsets = _exception_records(headers, starts)
    words = word_view[record_offsets]
    high_bits = (words >> 8) & (
        (1 << 8 * headers["high_bytes"][block_idx].astype(np.int64)) - 1
    )
    deltas[block_idx, words & 0xFF] |= (high_bits << widths[block_idx]).astype(
        np.uint32
    )
    deltas += headers["minimum"][:, None]
    return deltas.ravel()[start - first * BLOCK : stop - first * BLOCK]
