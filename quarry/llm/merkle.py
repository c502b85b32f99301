"""Document fingerprints as Merkle trees over passages, paragraphs and sections.

A text is a list of paragraphs (lines), a paragraph a list of passages, and a section a run
of paragraphs. Passages end with a sentence. Longer sentences are also cut after words that
a hash of the last few picks, and long runs without spaces, such as Chinese prose or
minified code, after characters picked likewise. An edit so changes only the passages near
it. Each node hashes its children. The fingerprint is the root followed by the short hashes
of all passages, grouped by paragraph, so equal roots mean equal texts and the differing
branches show where two texts differ. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = 16
# The space stays with its sentence, so that the passages together are the text.
PASSAGE_END = r"(?<=[.!?;] )"
SHORT = 8
# Sentences and words of more characters are cut further.
LONG = 64
# One word in so many, or one character in a run without spaces, ends a passage.
WORDS = 8
CHARACTERS = 32
# Text that repeats itself may offer no such place; it is cut after this many characters.
LONGEST = 256


def _cut(passages: Column, where: Callable[[Column], Column], how: Callable[[Column], Column]) -> Column:
    """The passages, those that ``where`` picks cut at the line breaks that ``how`` adds; they hold no others."""
    return F.flatten(F.transform(passages, lambda passage: F.when(where(passage), F.array_remove(F.split(how(passage), "\n", -1), "")).otherwise(F.array(passage))))


def _marked(units: Column, between: str, window: int, every: int) -> Column:
    """The words or characters joined again, with a line break after those where the last few have a certain hash."""

    def joined(units: Column) -> Column:
        def mark(unit: Column, i: Column) -> Column:
            last = [F.get(units, i - back) for back in range(1, window)]
            return F.when(F.pmod(F.xxhash64(unit, *last), F.lit(every)) == 0, F.concat(unit, F.lit("\n"))).otherwise(unit)

        return F.array_join(F.transform(units, mark), between)

    # A one-element list keeps the text from being split anew for every unit.
    return F.transform(F.array(units), joined)[0]


def _passages(paragraph: Column) -> Column:
    """The sentences of a paragraph, long ones in pieces."""
    passages = _cut(F.split(paragraph, PASSAGE_END, -1), lambda passage: F.length(passage) > LONG, lambda passage: _marked(F.split(passage, " ", -1), " ", 3, WORDS))
    passages = _cut(passages, lambda passage: (F.length(passage) > LONG) & passage.rlike(rf"\S{{{LONG}}}"), lambda passage: _marked(F.split(passage, ""), "", 4, CHARACTERS))
    return _cut(passages, lambda passage: F.length(passage) > LONGEST, lambda passage: F.regexp_replace(passage, rf"(?s)(.{{{LONGEST}}})(?=.)", "$1\n"))


def _tree(text: Column) -> Column:
    """The hashes of all passages, by paragraph."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.transform(paragraphs, lambda paragraph: F.transform(_passages(paragraph), lambda passage: F.md5(passage)))


def _from_tree(tree: Column) -> Column:
    nodes = F.transform(tree, lambda passages: F.md5(F.array_join(passages, "")))
    starts = F.sequence(F.lit(1), F.size(tree), F.lit(SECTION))
    sections = F.transform(starts, lambda start: F.md5(F.array_join(F.slice(nodes, start, SECTION), "")))
    leaves = F.transform(tree, lambda passages: F.array_join(F.transform(passages, lambda p: F.substring(p, 1, SHORT)), " "))
    return F.concat(F.md5(F.array_join(sections, "")), F.lit("/"), F.array_join(leaves, "."))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; null counts as empty.

    The form is ``root/passage passage.passage ...``: a root of 32 hex digits, then 8 hex
    digits for each passage, with a full stop between paragraphs.
    """
    # The tree is used three times; a one-element list keeps it from being built as often.
    return F.transform(F.array(_tree(text)), _from_tree)[0]


def _root(value: Column) -> Column:
    return F.substring_index(value, "/", 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two fingerprints have in common, from 0 to 1; equal roots give 1."""
    left, right = (F.split(F.substring_index(x, "/", -1), "[ .]", -1) for x in (a, b))
    shared = F.size(F.array_intersect(left, right))
    most = F.greatest(F.size(F.array_distinct(left)), F.size(F.array_distinct(right)))
    return F.when(_root(a) == _root(b), F.lit(1.0)).otherwise(shared / most)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the paragraphs of the second text that the first does not hold.

    Paragraphs are aligned by their hashes, not by their places, so that one put in or taken
    out leaves the others unchanged. Empty if the roots agree, and also if paragraphs
    were only taken out or moved; swap the arguments to see those taken out.
    """
    left, right = (F.split(F.substring_index(x, "/", -1), r"\.", -1) for x in (a, b))
    marked = F.transform(right, lambda paragraph, i: F.when(~F.array_contains(left, paragraph), i))
    return F.when(_root(a) == _root(b), F.array().cast("array<int>")).otherwise(F.array_compact(marked))
