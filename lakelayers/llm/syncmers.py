"""Document fingerprints from closed syncmers, in DataFrame expressions only.

A run of ``RUN`` words is a closed syncmer if its smallest word hash is that
of its first or last word. Whether a run is chosen depends on the run alone, so
an edit elsewhere in a text moves no anchor, and shared passages share theirs.
All anchors are kept with their places: about one for each ``RUN`` / 2 words,
and at least one among any ``RUN`` - 1 neighbouring runs. So changing a single
word always changes the fingerprint of a text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 16
#: Thai, Chinese, Japanese and all later characters, as many of their scripts have no spaces. Each one is a word.
UNSPACED = r"([\x{E00}-\x{10FFFF}])"


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_hashes(text: Column) -> Column:
    """A hash of each word of a text, in order; a null text has none."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $1 ")
    return F.transform(F.filter(F.split(spaced, r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def fingerprint(text: Column) -> Column:
    """All closed syncmers of a whole text: ``anchors``, their hashes, and ``gaps``.

    A gap is the number of words from the anchor before, for the first one from
    the start of the text. A text of fewer than ``RUN`` words is one run; a null
    text or one without words has no anchors.
    """

    inner = F.lit(list(range(RUN - 2)))

    def on_edge(h: Column, i: Column) -> Column:
        # Most runs have a word below both ends among the first few. Slices would copy all words each time.
        below = lambda k: (F.get(h, i + k) < F.get(h, i - 1)) & (F.get(h, i + k) < F.get(h, i + (RUN - 2)))
        return ~F.exists(inner, below)

    def chosen(h: Column) -> Column:
        runs = F.sequence(F.lit(1), F.greatest(F.size(h) - RUN + 1, F.lit(1)))
        places = F.when(F.size(h) < RUN, F.slice(F.array(F.lit(1)), 1, F.least(F.size(h), F.lit(1)))).otherwise(F.filter(runs, lambda i: on_edge(h, i)))
        return bound(places, lambda p: described(h, p))

    def described(h: Column, places: Column) -> Column:
        hashes = F.transform(places, lambda i: F.hash(F.slice(h, i, RUN)))
        gaps = F.transform(places, lambda i, n: (i - F.coalesce(F.get(places, n - 1), F.lit(1))).cast("tinyint"))
        return F.struct(hashes.alias("anchors"), gaps.alias("gaps"))

    return bound(word_hashes(text), chosen)


def as_string(made: Column) -> Column:
    """A fingerprint in hexadecimal: two digits for each gap, then eight for its anchor."""
    digits = lambda x, n, bits: F.lpad(F.lower(F.hex(x.cast("bigint").bitwiseAND(F.lit(bits)))), n, "0")
    return F.array_join(F.zip_with(made["gaps"], made["anchors"], lambda g, a: F.concat(digits(g, 2, 0xFF), digits(a, 8, 0xFFFFFFFF))), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of different anchors that two texts have in common.

    It is 1 for equal fingerprints, also for two texts without words.
    """
    common = F.size(F.array_intersect(a["anchors"], b["anchors"]))
    either = F.size(F.array_union(a["anchors"], b["anchors"]))
    return F.when(either == 0, 1.0).otherwise(common / either)
