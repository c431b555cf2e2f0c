"""Overlap and set size bounds for a Jaccard similarity threshold."""

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard similarity threshold and its bounds, computed with exact integer arithmetic.

    The methods accept integers or NumPy arrays. `holds` also accepts Spark columns.
    """

    least: Fraction

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        return cls(Fraction(threshold).limit_denominator(10_000))

    def holds(self, overlap, size, other_size):
        union_size = size + other_size - overlap
        return overlap * self.least.denominator >= union_size * self.least.numerator

    def least_overlap(self, size):
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return -(-size * self.least.numerator // self.least.denominator)

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that can match with `overlap` shared tokens."""
        return overlap * self.least.denominator // self.least.numerator + overlap - size
