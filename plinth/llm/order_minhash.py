"""Order MinHash: fingerprints that notice edits and changes of order.

Each word of a text is numbered among its equals, so repeats count.  The
hashes of these numbered words are dealt to 32 cells; in each cell the two
smallest are chosen, put back into text order and hashed together.  A cell with
one word borrows the next cell's smallest, so short texts keep their order too.
Two texts agree in a cell only if they share both words, as often and in the
same order.

Everything is built-in array functions on one row at a time: no Python, and no
shuffle of words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS, CHOSEN = 32, 2
#: Low bits of a packed number that hold a word's place; above them is its hash.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1


def _packed(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(_PLACE)))


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _cell(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - (CELLS - 1).bit_length())


def order_minhash(text: Column, k: int = 1) -> Column:
    """The cells that have words, as longs (cell number above a 32-bit hash).

    ``k`` is the number of words in a k-mer.  A text with fewer words, an
    empty or a null one gives an empty array.  Places repeat beyond 16.7
    million words; equal texts have equal fingerprints all the same.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")

    def kmers(w: Column) -> Column:
        if k == 1:
            return F.transform(w, lambda x, i: _packed(F.xxhash64(x), i))
        return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - (k - 1), F.lit(0))),
                           lambda _, i: _packed(F.xxhash64(*[F.get(w, i + j) for j in range(k)]), i))

    def numbered(s: Column) -> Column:
        """Equal hashes stand together in ``s``: number each run and hash word and number."""
        firsts = F.filter(F.transform(s, lambda x, i: F.when((i == 0) | (_hash(x) != _hash(F.get(s, i - 1))), i)), lambda i: i.isNotNull())
        return _with(firsts, lambda f: F.flatten(F.transform(f, lambda a, r: F.transform(
            F.slice(s, a + 1, F.coalesce(F.get(f, r + 1), F.size(s)) - a),
            lambda x, n: _packed(F.xxhash64(_hash(x), n), x.bitwiseAND(F.lit(_PLACE)))))))

    def signature(s: Column) -> Column:
        chosen = F.filter(s, lambda x, i: (i < CHOSEN) | (_cell(F.get(s, i - CHOSEN)) != _cell(x)))
        return _with(chosen, lambda c: F.filter(F.transform(c, lambda x, i: F.when(
            (i == 0) | (_cell(F.get(c, i - 1)) != _cell(x)), _tuple(c, x, i))), lambda h: h.isNotNull()))

    def _tuple(c: Column, x: Column, i: Column) -> Column:
        own = F.array_distinct(F.array(x, F.get(c, (i + 1) % F.size(c))))
        in_order = F.transform(F.array_sort(F.transform(own, lambda y: F.struct(y.bitwiseAND(F.lit(_PLACE)).alias("at"), _hash(y).alias("h")))), lambda y: y["h"])
        return F.shiftleft(_cell(x), 32).bitwiseOR(F.xxhash64(in_order).bitwiseAND(F.lit(0xFFFFFFFF)))

    return _with(words, lambda w: _with(F.sort_array(kmers(w)), lambda s: _with(F.sort_array(numbered(s)), signature)))


def _with(value: Column, then) -> Column:
    """``then`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def fingerprint_text(cells: Column) -> Column:
    """A fingerprint as lower-case hex, ten digits for each cell with words."""
    return F.array_join(F.transform(cells, lambda c: F.lower(F.lpad(F.hex(c), 10, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the cells used by either text in which both agree; 1 for two empty texts."""
    used = F.size(F.array_union(F.transform(a, lambda c: F.shiftright(c, 32)), F.transform(b, lambda c: F.shiftright(c, 32))))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)
