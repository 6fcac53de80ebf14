"""Edit distance of two sequences within a band around the diagonal."""

from __future__ import annotations

from collections.abc import Sequence

# Half the width of the first band; it grows until the distance fits.
FIRST_BAND = 32


def _in_band(longer: Sequence, shorter: Sequence, most: int) -> int | None:
    """The distance if it is at most `most`.

    A column of the alignment table is held as bits of two integers: where it
    rises and where it falls by one.  Bit b stands for the row that lies
    b - most rows below the diagonal.
    """
    width = 2 * most + 1
    full, tracked = (1 << width) - 1, 1 << most + len(longer) - len(shorter)
    rises, falls = full ^ ((1 << most) - 1), 0
    distance = len(longer) - len(shorter)
    # For each item, the rows of the band that hold it, as of a certain column.
    seen: dict = {}
    for row in range(min(most, len(longer))):
        bits, _ = seen.get(longer[row], (0, 0))
        seen[longer[row]] = bits | 1 << most + 1 + row, 0
    for column, item in enumerate(shorter, 1):
        entering = column + most - 1
        if entering < len(longer):
            bits, since = seen.get(longer[entering], (0, column))
            seen[longer[entering]] = bits >> column - since | 1 << width - 1, column
        bits, since = seen.get(item, (0, column))
        same = bits >> column - since
        level = (((same & rises) + rises ^ rises) | same | falls) & full
        right_rises, right_falls = falls | full & ~(level | rises), level & rises
        distance += not level & tracked
        if distance > most:
            return None
        level >>= 1
        rises, falls = right_falls | full & ~(level | right_rises), level & right_rises
    return distance


def edit_distance(a: Sequence, b: Sequence, most: int) -> int | None:
    """Fewest items to insert, delete or replace to turn `a` into `b`; None if over `most`."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    if len(longer) - len(shorter) > most:
        return None
    band = max(FIRST_BAND, len(longer) - len(shorter))
    while True:
        found = _in_band(longer, shorter, min(band, most))
        if found is not None or band >= most:
            return found
        band *= 4
