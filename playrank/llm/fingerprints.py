"""Fingerprints of texts that tell how much of one text is in another, however unequal their lengths.

A shingle is a word with up to four words before it. The fingerprint keeps the hash
of every shingle that is below a fixed share of all hash values, so a long text keeps
more than a short one, and what two texts have in common is kept by both or by
neither. Short texts would keep next to nothing; they keep their smallest hashes
instead. Fingerprints of parts can be merged to that of the whole.

All functions here are column expressions; nothing is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.columns import let

#: Words in a shingle.
SHINGLE_WORDS = 5
#: One in so many shingle hashes is kept.
KEEP_ONE_IN = 16
#: A fingerprint holds at least so many hashes, or those of all shingles.
LEAST_KEPT = 16

_TOP = 1 << 63
#: Hashes are signed 64-bit numbers; this many from the smallest on are a share of one in KEEP_ONE_IN.
_LIMIT = -_TOP + 2 * _TOP // KEEP_ONE_IN
_BLANKS = r"[\x20\x09-\x0D]+"


def _cut(hashes: Column) -> Column:
    """The part of ``hashes`` that a fingerprint keeps, each once and in order."""
    def keep(low: Column) -> Column:
        return F.when(F.size(low) >= LEAST_KEPT, low).otherwise(F.slice(F.array_sort(F.array_distinct(hashes)), 1, LEAST_KEPT))

    return let(F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < _LIMIT))), keep)


def sketch(text: Column) -> Column:
    """The kept shingle hashes of ``text`` as an ordered array; empty for a null text or one without words.

    Words stand between blanks, and upper and lower case count the same.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BLANKS), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        # A place before the first word gives null, which leaves a hash as it is.
        before = lambda i: [F.get(hashes, i - k) for k in range(SHINGLE_WORDS - 1, 0, -1)]
        return F.transform(hashes, lambda h, i: F.xxhash64(*before(i), h))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), shingles), _cut)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts together, from their sketches."""
    return let(F.array_union(a, b), _cut)


def _reach(hashes: Column) -> Column:
    """The value up to which a sketch holds every hash of its text."""
    return F.when(F.size(hashes) < LEAST_KEPT, F.lit(_TOP - 1)).otherwise(F.greatest(F.lit(_LIMIT - 1), F.element_at(hashes, -1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of the first text's different shingles that the second holds, from their sketches.

    Without shingles to compare, it is 1 for equal sketches and 0 for others.
    """
    def share(reach: Column) -> Column:
        seen = F.filter(a, lambda h: h <= reach)
        both = F.filter(F.array_intersect(a, b), lambda h: h <= reach)
        return F.when(F.size(seen) > 0, F.size(both) / F.size(seen)).otherwise(F.when(a == b, 1.0).otherwise(0.0))

    return let(F.least(_reach(a), _reach(b)), share)


def as_text(hashes: Column) -> Column:
    """A sketch as text: its hashes in order, each in 16 hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprint_texts(documents: DataFrame, **texts: str) -> DataFrame:
    """``documents`` with a sketch of each text column in ``texts``, given as ``new_name="column"``.

    Columns of the new names are replaced. Equal texts have equal sketches, and every row has one.
    """
    return documents.withColumns({name: sketch(F.col(f"`{column}`")) for name, column in texts.items()})
