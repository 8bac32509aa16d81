"""Document fingerprints by one-permutation MinHash, in DataFrame functions alone.

Every word shingle is hashed once. The upper bits choose one of 128 bins, and each bin keeps its
smallest value. An empty bin borrows from the filled bin that comes first in an order of its own
(optimal densification). Of each value, only the eight lowest bits are kept: as two hexadecimal digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS, VALUE_BITS = 7, 8
BINS = 1 << BIN_BITS
_SHIFT = 63 - BIN_BITS
_LOW = (1 << VALUE_BITS) - 1
_NONE = (1 << _SHIFT) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once and use it many times, inside other functions too."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column, words: int = 5) -> Column:
    """Fingerprint of a text as 256 hexadecimal digits.

    Words are runs of anything but ASCII white space, in lower case. A text with fewer than `words`
    words has its whole sequence as its only shingle. Null, empty and blank texts have no shingles:
    their fingerprints are all zeros. Equal texts have equal fingerprints.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return _let(F.transform(split, lambda w: F.xxhash64(w)), lambda hashes: _packed(_bins(hashes, words)))


def _bins(hashes: Column, words: int) -> Column:
    """Smallest value of each bin with the bin's number above it, in order; `_NONE` for empty bins."""
    shingle = lambda h, i: F.shiftrightunsigned(F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, words)]), 1)
    count = F.when(F.size(hashes) > 0, F.greatest(F.size(hashes) - (words - 1), F.lit(1))).otherwise(0)
    ends = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
                       lambda b: F.shiftleft(b, _SHIFT) + F.lit(_NONE))
    ordered = F.sort_array(F.concat(F.slice(F.transform(hashes, shingle), 1, count), ends))
    first = lambda s: F.filter(
        s, lambda x, i: (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get(s, i - 1), _SHIFT))
    )
    return _let(ordered, first)


def _packed(bins: Column) -> Column:
    empty = lambda x: x.bitwiseAND(F.lit(_NONE)) == _NONE

    def dense(all_bins: Column) -> Column:
        def fill(filled: Column) -> Column:
            borrowed = lambda i: F.array_min(F.transform(filled, lambda x: F.xxhash64(i, F.shiftright(x, _SHIFT))
                                                         .bitwiseAND(F.lit(~_LOW)).bitwiseOR(x.bitwiseAND(F.lit(_LOW)))))
            value = lambda x, i: F.when(empty(x), F.coalesce(borrowed(i), F.lit(0))).otherwise(x)
            digits = lambda x, i: F.lpad(F.hex(value(x, i).bitwiseAND(F.lit(_LOW))), VALUE_BITS // 4, "0")
            return F.array_join(F.transform(all_bins, digits), "")

        return _let(F.filter(all_bins, lambda x: ~empty(x)), fill)

    return _let(bins, dense)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' texts, from 0 to 1.

    Values of different shingles agree in their kept bits by chance once in 256 times; the estimate
    is corrected for that. Two texts without words have likeness 1. Null if either is null.
    """
    digits = VALUE_BITS // 4
    pair = lambda text, i: F.substring(text, i, F.lit(digits))
    places = F.sequence(F.lit(1), F.lit(BINS * digits), F.lit(digits))
    equal = F.size(F.filter(places, lambda i: pair(a, i) == pair(b, i))) / BINS
    chance = 1 / (1 << VALUE_BITS)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))
