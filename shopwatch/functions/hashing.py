"""Hash function that maps a visitor ID to a bitmap offset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default visitor bitmap size in bits, and default hash multiplier.
BITMAP_BITS = 2**29
HASH_MULTIPLIER = 61

_MAX_DIGITS = len(str(2**63))
_MAX_BITS = 2**48


def bitmap_offset(
    id_column: str, num_bits: int = BITMAP_BITS, multiplier: int = HASH_MULTIPLIER
) -> Column:
    """Return the polynomial hash of a 64-bit ID's decimal string, modulo `num_bits`.

    The polynomial is unrolled per digit with precomputed modular powers. Unlike a fold over the
    characters, this supports Spark code generation and cannot overflow.
    """
    if not 0 < num_bits <= _MAX_BITS:
        raise ValueError(
            f"The bitmap needs between 1 and {_MAX_BITS} bits, got {num_bits}."
        )
    id_sql = f"`{id_column}`"
    powers = [pow(multiplier, place, num_bits) for place in range(_MAX_DIGITS + 1)]
    digit_terms = (
        f"abs({id_sql} DIV {10**place}L % 10) * {powers[place]}L"
        for place in range(_MAX_DIGITS)
    )
    # The hash uses character codes, so add the code of "0" per digit and of any leading "-".
    lengths = range(1, _MAX_DIGITS + 1)
    unsigned = [ord("0") * sum(powers[:length]) for length in lengths]
    signed = [0] + [
        unsigned[length - 1] + ord("-") * powers[length] for length in lengths
    ]

    def lookup_by_length(offsets: list[int]) -> str:
        literals = ", ".join(f"{offset % num_bits}L" for offset in offsets)
        return f"element_at(array({literals}), length(string({id_sql})))"

    ascii_offset = (
        f"IF({id_sql} < 0, {lookup_by_length(signed)}, {lookup_by_length(unsigned)})"
    )
    return F.expr(f"({' + '.join(digit_terms)} + {ascii_offset}) % {num_bits}L")
