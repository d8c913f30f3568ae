"""Random variates that are a function of a key.

`rand` and `randn` depend on how rows are partitioned. Hashing the identity of a draw gives the same value on
every run, on every cluster size and in every retried task.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_WORDS_PER_DIGEST = 4
# The primes of XXH64, and the seed of SQL's `xxhash64`.
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64,
    (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ),
)
_HASH_SEED = np.uint64(42)
_ANGLE_TABLE_BITS = 14
_TABLE_ANGLES = 2 * np.pi * np.arange(2**_ANGLE_TABLE_BITS) / 2**_ANGLE_TABLE_BITS
_ARC_COSINES = np.cos(_TABLE_ANGLES)
_ARC_SINES = np.sin(_TABLE_ANGLES)


def uniform(key: str, index: int) -> str:
    """The key's `index`-th independent uniform variate, strictly between 0 and 1."""
    digest_no, word_no = divmod(index, _WORDS_PER_DIGEST)
    digest = f"md5(concat({key}, '#{digest_no}'))" if digest_no else f"md5({key})"
    return f"((double(conv(substr({digest}, {8 * word_no + 1}, 8), 16, 10)) + 0.5D) / 4294967296D)"


def normal(key: str, index: int) -> str:
    """The key's `index`-th independent standard normal variate, by the transform of Box and Muller (1958)."""
    pair, side = divmod(index, 2)
    wave = "sin" if side else "cos"
    return f"(sqrt(-2D * ln({uniform(key, 2 * pair)})) * {wave}(2D * pi() * {uniform(key, 2 * pair + 1)}))"


def chi_square(key: str, degrees: int, first_index: int) -> str:
    """A chi-square variate that is independent of the key's normal variates below `first_index`."""
    return (
        "("
        + " + ".join(f"pow({normal(key, first_index + i)}, 2)" for i in range(degrees))
        + ")"
    )


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    turned = words << bits
    turned |= words >> (64 - bits)
    return turned


def _xxh64_finalize(
    words: np.ndarray, factor: np.uint64, offset: np.uint64
) -> np.ndarray:
    """The last steps of XXH64, in place."""
    words *= factor
    words += offset
    words ^= words >> 33
    words *= _P2
    words ^= words >> 29
    words *= _P3
    words ^= words >> 32
    return words


@lru_cache(maxsize=4)
def _counter_hash_terms(count: int) -> np.ndarray:
    return _rotate_left(np.arange(count, dtype=np.uint64) * _P1, 23)


def _key_hash_terms(keys: np.ndarray) -> np.ndarray:
    keyed = _rotate_left(keys * _P2, 31)
    keyed *= _P1
    keyed ^= _HASH_SEED + _P5 + np.uint64(8)
    seeds = _xxh64_finalize(_rotate_left(keyed, 27), _P1, _P4)
    seeds += _P5 + np.uint64(4)
    return _rotate_left(seeds, 23)


def _combine_hash_terms(key_parts: np.ndarray, number_parts: np.ndarray) -> np.ndarray:
    """SQL's `xxhash64(key, number)` of bigint keys and int numbers, unsigned, from the part that each contributes."""
    return _xxh64_finalize(key_parts ^ number_parts, _P2, _P3)


def _bits_to_uniform(bits: np.ndarray, whole: float) -> np.ndarray:
    """The midpoints of the numbered ones of 2^52 equal parts of a whole."""
    fractions = bits.view(np.int64).astype(float)
    fractions += 0.5
    fractions *= whole * 2.0**-52
    return fractions


def _box_muller(
    radius_hashes: np.ndarray, angle_hashes: np.ndarray
) -> Iterator[np.ndarray]:
    """The two variates of Box and Muller's transform, one after the other.

    Cosine and sine come from a tabulated arc and a short series for the rest of the angle. That is right to about
    1e-15, and faster than NumPy's own functions.
    """
    radius = np.sqrt(-2 * np.log(_bits_to_uniform(radius_hashes >> 12, 1.0)))
    arc = (angle_hashes >> (64 - _ANGLE_TABLE_BITS)).view(np.int64)
    arc_cos = _ARC_COSINES.take(arc, mode="clip")
    arc_sin = _ARC_SINES.take(arc, mode="clip")
    rest = _bits_to_uniform(
        angle_hashes << _ANGLE_TABLE_BITS >> (_ANGLE_TABLE_BITS + 12), 2 * np.pi
    )
    square = rest * rest
    along = radius * (1 - square * 0.5)
    across = radius * rest * (1 - square * (1 / 6))
    yield arc_cos * along - arc_sin * across
    yield arc_sin * along + arc_cos * across


def normal_triples(key: int, count: int) -> list[np.ndarray]:
    """Three arrays of `count` independent standard normal variates, for draws that are too many to become rows.

    As in `normal`, draw n transforms uniforms 0 to 3, here the top 52 bits of `xxhash64(xxhash64(key, n), index)`.
    """
    draws = _key_hash_terms(
        _combine_hash_terms(
            _key_hash_terms(np.array([key], np.int64).view(np.uint64)),
            _counter_hash_terms(count),
        )
    )
    hashes = [_combine_hash_terms(draws, index) for index in _counter_hash_terms(4)]
    return [*_box_muller(*hashes[:2]), next(_box_muller(*hashes[2:]))]
