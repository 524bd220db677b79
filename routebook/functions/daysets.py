"""Date bitsets, stored as arrays of 64-bit words with one bit per date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from routebook.functions.columns import ColumnOrName

# Leave the sign bit unused so that a word can be negated without overflow.
_DAYS_PER_WORD = 63


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the given bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


@dataclass(frozen=True)
class DateBitsets:
    """Column expressions for bitsets of the dates ``first`` through ``last``. A null bitset is treated as empty.

    Building a bitset is a fixed-width aggregation. A customer's full history fits in a few words
    regardless of row count, and is shuffled as a single row.
    """

    first: date
    last: date

    def collect(self, day: ColumnOrName) -> Column:
        """Aggregate dates into a bitset, ignoring nulls."""
        word_index, bit_index = self._place(day)
        return F.array(
            *(
                F.bit_or(F.when(word_index == i, bit_mask(bit_index)).otherwise(0))
                for i in self._words
            )
        )

    def has(self, bitset: ColumnOrName, day: ColumnOrName) -> Column:
        """Check whether ``bitset`` contains ``day``."""
        word_index, bit_index = self._place(day)
        return F.bit_get(F.get(bitset, word_index), bit_index).eqNullSafe(1)

    def next_after(self, bitset: ColumnOrName, day: ColumnOrName) -> Column:
        """Return the earliest date in ``bitset`` after ``day``, or null if there is none."""
        offsets = [
            F.when(
                word != 0, F.bit_count(word.bitwiseAND(-word) - 1) + i * _DAYS_PER_WORD
            )
            for i, word in enumerate(self._words_after(bitset, day))
        ]
        return F.date_add(F.lit(self.first), F.coalesce(*offsets))

    def count_after(self, bitset: ColumnOrName, day: ColumnOrName) -> Column:
        """Count the dates in ``bitset`` after ``day``."""
        return sum(
            map(F.bit_count, self._words_after(bitset, day)), F.lit(0).cast("bigint")
        )

    def _words_after(self, bitset: ColumnOrName, day: ColumnOrName) -> list[Column]:
        word_index, bit_index = self._place(F.date_add(day, 1))
        masks = (
            F.when(word_index < i, -1).when(word_index == i, -bit_mask(bit_index))
            for i in self._words
        )
        return [
            F.coalesce(F.get(bitset, i).bitwiseAND(mask), F.lit(0))
            for i, mask in enumerate(masks)
        ]

    @property
    def _words(self) -> range:
        return range(max((self.last - self.first).days, 0) // _DAYS_PER_WORD + 1)

    def _place(self, day: ColumnOrName) -> tuple[Column, Column]:
        offset = F.datediff(day, F.lit(self.first))
        return F.floor(offset / _DAYS_PER_WORD).cast("int"), F.pmod(
            offset, _DAYS_PER_WORD
        )
