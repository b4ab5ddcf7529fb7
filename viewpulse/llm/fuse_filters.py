"""Static binary fuse filters: about nine bits a key tell whether a set may hold it.

Each key has one slot in each of three neighbouring segments of an array of bytes.  The array
is filled so that the three bytes, combined by exclusive or, give the key's own check byte.  A
key of the set is always found; another one passes with a chance of 1 in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from viewpulse.llm.words import MIX, mix


@dataclass(frozen=True)
class FuseFilter:
    """A filter over 64-bit keys: its seed, segment length (a power of two) and bytes."""

    seed: int
    segment: int
    slots: bytes

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key], np.uint64))[0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether the set may hold each of ``keys``."""
        if not self.slots:
            return np.zeros(len(keys), bool)
        places, checks = _places(keys, self.seed, self.segment, len(self.slots))
        slots = np.frombuffer(self.slots, np.uint8)
        return slots[places[0]] ^ slots[places[1]] ^ slots[places[2]] == checks


def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three slots and its check byte."""
    hashes = mix(mix(keys + np.uint64(seed * int(MIX) % 2**64)))
    starts = size // segment - 2
    first = (((hashes >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)).astype(np.int64) * segment
    within = [(hashes >> np.uint64(shift) & np.uint64(segment - 1)).astype(np.int64) for shift in (0, 14)]
    third = (mix(hashes) & np.uint64(segment - 1)).astype(np.int64)
    places = np.stack([first + within[0], first + segment + within[1], first + 2 * segment + third])
    return places, (mix(hashes + MIX) >> np.uint64(56)).astype(np.uint8)


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots) such that each key alone holds its slot once earlier rounds are gone."""
    keys_left = places.shape[1]
    load = np.bincount(places.ravel(), minlength=size)
    # The exclusive or of the keys in a slot names the key once only one is left.
    names = np.zeros(size, np.int64)
    for row in places:
        np.bitwise_xor.at(names, row, np.arange(places.shape[1]))
    rounds, open_slots = [], np.flatnonzero(load == 1)
    while len(open_slots):
        keys, at = np.unique(names[open_slots], return_index=True)
        rounds.append((keys, open_slots[at]))
        keys_left -= len(keys)
        touched = places[:, keys]
        np.subtract.at(load, touched.ravel(), 1)
        np.bitwise_xor.at(names, touched.ravel(), np.tile(keys, 3))
        touched = np.unique(touched)
        open_slots = touched[load[touched] == 1]
    return None if keys_left else rounds


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of 64-bit keys; repeated keys count once."""
    keys = np.unique(keys)
    n = len(keys)
    if not n:
        return FuseFilter(0, 0, b"")
    segment = min(2 ** int(math.log(n) / math.log(3.33) + 2.25), 2**14) if n > 1 else 4
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    size = max(3, math.ceil(n * spare / segment) + 2) * segment
    for seed in range(1, 200):
        places, checks = _places(keys, seed, segment, size)
        rounds = _peel(places, size)
        if rounds is None:
            continue
        slots = np.zeros(size, np.uint8)
        for found, own in reversed(rounds):
            others = slots[places[0, found]] ^ slots[places[1, found]] ^ slots[places[2, found]] ^ slots[own]
            slots[own] = checks[found] ^ others
        return FuseFilter(seed, segment, slots.tobytes())
    raise RuntimeError(f"no seed gives a filter of {n} keys")
