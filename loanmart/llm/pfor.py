"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from its minimum, bit-packed at the width that fits a given
percentile of them. Values that need more bits are exceptions, whose high bits are stored separately:

    minimum u32, width u8, exceptions u8, 16 * width bytes of low bits,
    exception positions (u8 each), exception high bits (u32 each)

All numbers are little-endian. The last block is padded by repeating the last value.
"""

import math

import numpy as np

from loanmart.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128
# A group of 32 values fills a whole number of 32-bit words at any bit width.
_LANES = 32
# Blocks are processed in batches, padded to their maximum size, and stored without the padding.
_BLOCKS_PER_BATCH = 2048
_BLOCK_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")]
)
_PADDED_BLOCK_DTYPE = np.dtype(
    [
        ("head", _BLOCK_HEADER_DTYPE),
        ("low", "u1", 4 * BLOCK_SIZE),
        ("positions", "u1", BLOCK_SIZE),
        ("high", "<u4", BLOCK_SIZE),
    ]
)


def pack(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode `values` and return the blocks with their byte offsets, including the end offset."""
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    block_values = (
        np.concatenate([values, padding]).astype("<u4").reshape(-1, BLOCK_SIZE)
    )
    chunks, block_sizes = [], []
    for batch_start in range(0, len(block_values), _BLOCKS_PER_BATCH):
        blocks = _pack_blocks(
            block_values[batch_start : batch_start + _BLOCKS_PER_BATCH], percentile
        )
        used_mask = _used_byte_mask(blocks["head"])
        chunks.append(blocks.view(np.uint8)[used_mask.ravel()].tobytes())
        block_sizes += np.count_nonzero(used_mask, axis=1).tolist()
    return b"".join(chunks), lengths_to_offsets(block_sizes)


def unpack(
    encoded: bytes | memoryview, offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Decode the values in `[start, end)`, using `offsets` to locate their blocks."""
    data = np.frombuffer(encoded, np.uint8)
    offsets = offsets[start // BLOCK_SIZE : math.ceil(end / BLOCK_SIZE) + 1]
    block_values = np.empty((len(offsets) - 1, BLOCK_SIZE), "<u4")
    for batch_start in range(0, len(block_values), _BLOCKS_PER_BATCH):
        bounds = offsets[batch_start : batch_start + _BLOCKS_PER_BATCH + 1]
        headers = (
            data[bounds[:-1, None] + np.arange(_BLOCK_HEADER_DTYPE.itemsize)]
            .view(_BLOCK_HEADER_DTYPE)
            .ravel()
        )
        blocks = np.zeros(len(headers), _PADDED_BLOCK_DTYPE)
        blocks.view(np.uint8)[_used_byte_mask(headers).ravel()] = data[
            bounds[0] : bounds[-1]
        ]
        block_values[batch_start : batch_start + len(blocks)] = _unpack_blocks(blocks)
    return block_values.ravel()[start % BLOCK_SIZE :][: end - start]


def _pack_blocks(block_values: np.ndarray, percentile: float) -> np.ndarray:
    blocks = np.zeros(len(block_values), _PADDED_BLOCK_DTYPE)
    headers = blocks["head"]
    headers["minimum"] = block_values.min(axis=1)
    deltas = block_values - headers["minimum"][:, None]
    percentile_deltas = np.sort(deltas, axis=1)[
        :, math.ceil(BLOCK_SIZE * percentile / 100) - 1
    ]
    headers["width"] = np.frexp(percentile_deltas)[1]
    for width in np.unique(headers["width"]).tolist():
        block_indices = np.flatnonzero(headers["width"] == width)
        blocks["low"][block_indices, : width * BLOCK_SIZE // 8] = _pack_low_bits(
            deltas[block_indices], width
        )
    high_bits = deltas >> headers["width"][:, None]
    exception_blocks, positions = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(exception_blocks, minlength=len(block_values))
    exception_mask = np.arange(BLOCK_SIZE) < headers["exceptions"][:, None]
    blocks["positions"][exception_mask] = positions
    blocks["high"][exception_mask] = high_bits[exception_blocks, positions]
    return blocks


def _unpack_blocks(blocks: np.ndarray) -> np.ndarray:
    headers = blocks["head"]
    deltas = np.empty((len(blocks), BLOCK_SIZE), "<u4")
    for width in np.unique(headers["width"]).tolist():
        block_indices = np.flatnonzero(headers["width"] == width)
        deltas[block_indices] = _unpack_low_bits(
            blocks["low"][block_indices, : width * BLOCK_SIZE // 8], width
        )
    exception_mask = np.arange(BLOCK_SIZE) < headers["exceptions"][:, None]
    exception_blocks = np.nonzero(exception_mask)[0]
    deltas[exception_blocks, blocks["positions"][exception_mask]] |= (
        blocks["high"][exception_mask] << headers["width"][exception_blocks]
    )
    return deltas + headers["minimum"][:, None]


def _pack_low_bits(block_values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low `width` bits of each value into contiguous bytes, one row per block."""
    lanes = np.ascontiguousarray(block_values.reshape(-1, _LANES).T) & (1 << width) - 1
    words = np.zeros((width + 2, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word_idx, shift = divmod(lane * width, 32)
        words[word_idx] |= values << shift
        words[word_idx + 1] |= values >> 32 - shift
    return words[:width].T.ravel().view(np.uint8).reshape(len(block_values), -1)


def _unpack_low_bits(packed: np.ndarray, width: int) -> np.ndarray:
    """Unpack the `width`-bit values written by `_pack_low_bits`."""
    words = np.zeros((width + 2, len(packed) * BLOCK_SIZE // _LANES), "<u4")
    words[:width] = packed.ravel().view("<u4").reshape(words.shape[1], width).T
    lane_offsets = (divmod(lane * width, 32) for lane in range(_LANES))
    lanes = np.array(
        [
            words[word_idx] >> shift | words[word_idx + 1] << 32 - shift
            for word_idx, shift in lane_offsets
        ]
    )
    return (lanes & (1 << width) - 1).T.reshape(-1, BLOCK_SIZE)


def _used_byte_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are stored from each padded block."""
    width = headers["width"].astype(np.int16)
    n_exceptions = headers["exceptions"].astype(np.int16)
    used_bytes = (
        np.full_like(width, _BLOCK_HEADER_DTYPE.itemsize),
        width * BLOCK_SIZE // 8,
        n_exceptions,
        4 * n_exceptions,
    )
    field_positions = (
        np.arange(_PADDED_BLOCK_DTYPE[name].itemsize, dtype=np.int16)
        for name in _PADDED_BLOCK_DTYPE.names
    )
    return np.hstack(
        [
            positions < count[:, None]
            for positions, count in zip(field_positions, used_bytes, strict=True)
        ]
    )
