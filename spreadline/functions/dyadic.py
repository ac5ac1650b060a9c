"""Dyadic interval decomposition, which turns a point-in-range predicate into an equi-join key.

At a given `level`, cell `n` covers the 2**level integers starting at `n * 2**level`. A range
decomposes into at most two cells per level, and a point belongs to one cell per level. They share
exactly one cell if the point is in the range, and none otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, explode, lit, sequence, when


def explode_levels(max_length: int) -> Column:
    """Generate one row per level needed to cover ranges of up to `max_length` integers."""
    return explode(sequence(lit(0), lit(max(max_length, 1).bit_length() - 1)))


def cell_index(point: Column, level: Column) -> Column:
    """Return the index of the cell containing `point` at `level`."""
    return call_function("shiftright", point.cast("long"), level)


def is_odd(cell: Column) -> Column:
    """Check whether a cell index is odd, meaning the cell is the upper half of its parent."""
    return cell.bitwiseAND(1) == 1


def covering_cells(start: Column, stop: Column, level: Column) -> Column:
    """Return the two cells at `level` in the decomposition of `[start, stop)`; null if unused."""
    first = cell_index(start - 1, level) + 1
    last = cell_index(stop, level) - 1
    return when(
        first <= last, array(when(is_odd(first), first), when(~is_odd(last), last))
    )
