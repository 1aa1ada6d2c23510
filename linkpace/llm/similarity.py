"""Size and overlap bounds for a Jaccard threshold, using an integer ratio so rounding never drops an exact tie."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor


class JaccardThreshold:
    """Minimum Jaccard similarity. The predicates accept both Spark columns and NumPy arrays."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("a similarity must be above 0 and at most 1")
        self.parts, self.whole = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )

    def reached(self, overlap, size, other_size):
        """Return whether two sets sharing `overlap` items meet the threshold."""
        return overlap * (self.parts + self.whole) >= (size + other_size) * self.parts

    def within_reach(self, max_overlap, size):
        """Return whether a set sharing at most `max_overlap` items with another set can meet the threshold."""
        return max_overlap * self.whole >= size * self.parts

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix filter length: under any global ordering, every match shares an item in this prefix."""
        return (size - ceil(size.cast("long") * self.parts / self.whole) + 1).cast(
            "int"
        )

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of another set that meets the threshold when sharing `overlap` items."""
        return floor(overlap * (self.parts + self.whole) / self.parts) - size
