"""Stateless, deterministic pseudo-random number generation for NumPy arrays."""

from __future__ import annotations

import numpy as np

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def uniform_at(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return uniform [0, 1) values at ``indices`` in each seed's stream. Inputs must be 64-bit."""
    bits = mix64(seeds.view(np.uint64) + indices.view(np.uint64) * GOLDEN_GAMMA)
    return (bits >> 11).view(np.int64) * 2.0**-53
