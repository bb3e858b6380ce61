"""Document fingerprints that follow the order of the text: Order MinHash.

The k-mers of a text are its pairs of neighbouring words, each numbered by how
often it has occurred before, so repeats count. Each numbered pair is hashed
and falls into one of 64 classes; of every class the pair with the least hash
is selected. Classes go together by two: the two selected pairs, in the order
in which the text has them, form one entry of the signature. Texts that share
words but not their order share few entries, so the share of equal entries
follows the edit distance.

Everything is an expression over the text column; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.llm.text import WORD

# A hashed pair is one bigint: its hash in the high bits, its place in the low ones.
PLACE_BITS = 26
PLACES = (1 << PLACE_BITS) - 1
CLASS_BITS = 6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _hash(pair: Column) -> Column:
    return F.shiftright(pair, PLACE_BITS)


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.bitwiseAND(F.lit(PLACES)))


def _class(pair: Column) -> Column:
    return F.shiftright(pair, 64 - CLASS_BITS)


def _candidates(pairs: Column) -> Column:
    """The least pair of each class and all repeats, from ``pairs`` sorted by hash and place."""

    def wanted(pair: Column, i: Column) -> Column:
        differs = pair.bitwiseXOR(F.get(pairs, i - 1))
        return (i == 0) | (_class(differs) != 0) | (_hash(differs) == 0)

    return F.filter(pairs, wanted)


def _renumbered(candidates: Column) -> Column:
    """Gives each repeat a hash of its own, made from the pair's hash and its number among equal ones.

    What isn't the least of its class is a repeat, and repeats of one pair stand together.
    """
    leading = lambda rows, of: lambda x, i: ~of(x).eqNullSafe(of(F.get(rows, i - 1)))

    def numbered(repeats: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(repeats) - 1), lambda i: leading(repeats, _hash)(F.get(repeats, i), i))
        run = lambda start, end: F.transform(
            F.slice(repeats, start + 1, end - start), lambda x, i: _packed(F.xxhash64(_hash(x), i), x)
        )
        return _let(
            starts, lambda s: F.flatten(F.transform(s, lambda start, i: run(start, F.coalesce(F.get(s, i + 1), F.size(repeats)))))
        )

    repeats = F.filter(candidates, lambda x, i: ~leading(candidates, _class)(x, i))
    least = F.filter(candidates, leading(candidates, _class))
    return F.concat(least, _let(repeats, lambda r: F.when(F.size(r) > 0, numbered(r)).otherwise(r)))


def _entries(least: Column) -> Column:
    """The signature's entries: class pair, then both hashes in text order; ``least`` has one pair per class, sorted."""
    group = lambda pair: F.shiftright(pair, 65 - CLASS_BITS)
    digits = lambda pair: F.lpad(F.hex(_hash(pair).bitwiseAND(F.lit(0xFFFF))), 4, "0")
    place = lambda pair: pair.bitwiseAND(F.lit(PLACES))

    def entry(x: Column, i: Column) -> Column:
        other = F.get(least, i + 1)
        both = F.when(place(x) < place(other), F.concat(digits(x), digits(other))).otherwise(
            F.concat(digits(other), digits(x))
        )
        name = F.lpad(F.hex(group(x).bitwiseAND(F.lit(0xFF))), 2, "0")
        return F.when(
            ~group(x).eqNullSafe(group(F.get(least, i - 1))),
            F.concat(name, F.when(group(x).eqNullSafe(group(other)), both).otherwise(digits(x))),
        )

    return F.array_join(F.transform(least, entry), " ")


def signature(text: Column) -> Column:
    """The text's signature: up to 32 entries divided by spaces.

    Equal texts have equal signatures. The last word also counts on its own,
    so a text of one word has an entry. Null counts as empty; the signature of
    a text without words is empty.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
    pairs = _let(words, lambda w: F.transform(w, lambda x, i: _packed(F.xxhash64(x, F.get(w, i + 1)), i.cast("long"))))
    numbered = _let(_let(F.sort_array(pairs), _candidates), lambda c: F.sort_array(_renumbered(c)))
    least = _let(numbered, lambda n: F.filter(n, lambda x, i: ~_class(x).eqNullSafe(_class(F.get(n, i - 1)))))
    return _let(least, _entries)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries among the classes that either signature has, from 0 to 1; 1 for two empty ones."""
    entries = lambda signature: F.filter(F.split(signature, " "), lambda x: x != "")
    classes = lambda signature: F.transform(entries(signature), lambda x: F.substring(x, 1, 2))
    either = F.size(F.array_union(classes(a), classes(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(entries(a), entries(b))) / either)
