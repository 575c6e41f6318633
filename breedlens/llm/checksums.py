"""Vectorized masked CRC-32C checksums for batches of byte strings.

A CRC is linear, so strings are split into short blocks whose remainders are computed independently.
Each remainder is then shifted past the blocks that follow it, and the results are XORed per string.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from breedlens.llm.arrays import lengths_to_offsets, expand_runs

# The reflected Castagnoli polynomial and the TFRecord CRC masking constant.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
# This prefix takes a zeroed register to all ones, the initial value of CRC-32C.
_PRELUDE = bytes.fromhex("54641f64")
_BLOCK_DOUBLINGS = 4
_BLOCK_BYTES = 4 << _BLOCK_DOUBLINGS


@cache
def _shift_tables(doublings: int) -> np.ndarray:
    """Build lookup tables that advance each half of a register by ``4 << doublings`` zero bytes."""
    if doublings:
        return _advance_registers(_shift_tables(doublings - 1), doublings - 1)
    registers = np.arange(2**16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers


def _advance_registers(registers: np.ndarray, doublings: int) -> np.ndarray:
    low, high = _shift_tables(doublings)
    return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)


def crc32c(payloads: Sequence[bytes]) -> np.ndarray:
    padded = [
        bytes(-(len(payload) + 4) % _BLOCK_BYTES) + _PRELUDE + payload
        for payload in payloads
    ]
    blocks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _BLOCK_BYTES // 4)
    registers = np.zeros(len(blocks), np.uint32)
    for column in blocks.T:
        registers = _advance_registers(registers ^ column, 0)

    n_blocks = np.array([len(payload) // _BLOCK_BYTES for payload in padded], np.int64)
    payload_idx, block_idx = expand_runs(n_blocks)
    remaining_blocks = n_blocks[payload_idx] - 1 - block_idx
    for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
        to_advance = np.flatnonzero(remaining_blocks >> bit & 1)
        registers[to_advance] = _advance_registers(
            registers[to_advance], _BLOCK_DOUBLINGS + bit
        )
    return ~np.bitwise_xor.reduceat(registers, lengths_to_offsets(n_blocks)[:-1])


def masked_crc32c(payloads: Sequence[bytes]) -> list[int]:
    """Return CRCs masked by a rotation and offset, to stay reliable on data with embedded CRCs."""
    crc = crc32c(payloads)
    return ((crc >> 15 | crc << 17) + np.uint32(_MASK_DELTA)).tolist()
