"""Fuzzy hashing with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, its *nearest*. A
word at distance exactly 3 has five more codewords at distance 4. After a single bit flip, the
original nearest codeword is therefore among these one or six *nearby* codewords of the new word.

A codeword consists of a 12-bit index followed by 11 check bits.
"""

from functools import cache
from itertools import combinations

from tallyfit.llm.ranges import constant

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial. The result is 0 for codewords."""
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR << word.bit_length() - GENERATOR.bit_length()
    return word


def nearby_codewords(word: str) -> str:
    """Build SQL for the indices of codewords within Hamming distance 4 of an INT, nearest first."""
    check_bits, corrections = _build_decoding_tables()
    index = f"shiftright({word}, {CHECK_BITS})"
    word_syndrome = f"({word} & {2**CHECK_BITS - 1}) ^ {check_bits}[{index}]"
    return (
        f"transform({corrections}[{word_syndrome}], correction -> {index} ^ correction)"
    )


@cache
def _build_decoding_tables() -> tuple[str, str]:
    """Build SQL lookup tables of check bits by index and corrections by syndrome.

    The corrections are the index bits of all error patterns with Hamming weight up to 4.
    """
    check_bits = [syndrome(index << CHECK_BITS) for index in range(2**INDEX_BITS)]
    corrections = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(WORD_BITS), weight):
            error = sum(1 << bit for bit in bits)
            corrections[syndrome(error)].append(error >> CHECK_BITS)
    return constant(check_bits, "ARRAY<INT>"), constant(
        corrections, "ARRAY<ARRAY<INT>>"
    )
