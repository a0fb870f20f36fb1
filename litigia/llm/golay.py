"""Hash keys from the perfect binary Golay code of 23 bits.

Every word of 23 bits lies within three bits of exactly one codeword, whose
12 message bits name it. The keys of a word are the names of the codewords
nearest to the word itself and to its 23 neighbours at one bit: one or six
different ones. Two words at most two bits apart have a common neighbour
(or are neighbours), so they always share a key.
"""

from __future__ import annotations

import numpy as np

BITS, MESSAGE_BITS = 23, 12
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
KEYS = 6


def _remainders(words: np.ndarray) -> np.ndarray:
    """The words modulo the generator polynomial: 11 bits each, zero for codewords."""
    rest = words.copy()
    for shift in range(BITS - 1, BITS - MESSAGE_BITS - 1, -1):
        rest = np.where(rest >> shift & 1, rest ^ (GENERATOR << (shift - 11)), rest)
    return rest


def correction_table() -> np.ndarray:
    """For each remainder the one error pattern of at most three bits that leaves it."""
    single = 1 << np.arange(BITS)
    i, j, k = np.meshgrid(single, single, single)
    errors = np.unique(np.concatenate([[0], (i | j | k).ravel()]))
    table = np.zeros(1 << (BITS - MESSAGE_BITS), dtype=np.int64)
    table[_remainders(errors)] = errors
    return table


def nearest_codewords(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The message bits of the codeword within three bits of each word."""
    return (words ^ table[_remainders(words)]) >> (BITS - MESSAGE_BITS)


def fuzzy_keys(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Six keys per word, repeated where it has fewer; words at most two bits apart share one."""
    around = words[:, None] ^ np.concatenate([[0], 1 << np.arange(BITS)])[None, :]
    names = np.sort(nearest_codewords(around.ravel(), table).reshape(around.shape), axis=1)
    fresh = np.concatenate([np.ones((len(words), 1), bool), names[:, 1:] != names[:, :-1]], axis=1)
    place = np.cumsum(fresh, axis=1) - 1
    keys = np.repeat(names[:, :1], KEYS, axis=1)
    keys[np.nonzero(fresh)[0], place[fresh]] = names[fresh]
    return keys
