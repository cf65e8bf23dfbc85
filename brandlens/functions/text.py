"""Text column functions: ASCII folding, word splitting and topic tokens.

All of them are built-in Spark expressions (``translate``,
``regexp_replace``, ``split`` and higher-order array functions), so they run
inside the JVM with no Python per row.
"""

from __future__ import annotations

import json
import string
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"

# Characters without a compatibility decomposition that still have a usual
# ASCII spelling, as the post store writes them.
EXTRA_FOLDS = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe",
    "ø": "o", "Ø": "O", "ł": "l", "đ": "d",
    "‘": "'", "’": "'", "“": '"', "”": '"',
    "–": "-", "—": "-", "…": "...",
}


@lru_cache(maxsize=1)
def fold_tables() -> tuple[dict[str, str], dict[str, str]]:
    """Build the folding tables from Unicode data.

    A character whose NFKD form is ASCII characters plus combining marks folds
    to those ASCII characters.  Returns ``(single, multi)``: characters that
    fold to exactly one character (handled by one ``translate``) and those
    that fold to several (handled by a map lookup).
    """
    single: dict[str, str] = {}
    multi: dict[str, str] = {}
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFKD", ch)
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if base and all(ord(c) < 128 for c in base):
            (single if len(base) == 1 else multi)[ch] = base
    for ch, rep in EXTRA_FOLDS.items():
        single.pop(ch, None)
        multi.pop(ch, None)
        (single if len(rep) == 1 else multi)[ch] = rep
    return single, multi


def _char_class(chars) -> str:
    """A regex character class of non-ASCII characters, written as ranges of code points."""
    ranges: list[list[int]] = []
    for cp in sorted(ord(c) for c in chars):
        if ranges and cp == ranges[-1][1] + 1:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    body = "".join(chr(a) if a == b else f"{chr(a)}-{chr(b)}" for a, b in ranges)
    return f"[{body}]"


def ascii_fold(col: Column) -> Column:
    """Transliterate a string column to ASCII.

    Letters with marks lose the marks (``é`` to ``e``), compatibility forms
    are expanded (``ﬁ`` to ``fi``), typographic quotes and dashes become their
    ASCII forms, and every other non-ASCII character is removed.  ASCII text is
    returned unchanged.  The multi-character replacements only run on values
    that contain one of their characters.
    """
    single, multi = fold_tables()
    src = "".join(single)
    dst = "".join(single[c] for c in src)
    multi_map = F.from_json(F.lit(json.dumps(multi)), "map<string,string>")
    multi_class = _char_class(multi)
    # Characters that expand to several letters are rare: a cheap translate
    # finds the texts that hold one, and only those are cut around such
    # characters with each cut-out piece mapped.
    has_multi = F.length(F.translate(col, "".join(multi), "")) < F.length(col)
    pieces = F.split(col, f"(?={multi_class})|(?<={multi_class})", -1)
    expanded = F.array_join(
        F.transform(pieces, lambda p: F.coalesce(F.try_element_at(multi_map, p), p)), ""
    )
    step = F.when(has_multi, expanded).otherwise(col)
    step = F.translate(step, src, dst)
    return F.when(col.rlike("[^\\x00-\\x7F]"), F.regexp_replace(step, "[^\\x00-\\x7F]", "")).otherwise(col)


def words(col: Column) -> Column:
    """Split text into words for scoring.

    Pieces between white space, with ASCII punctuation stripped from both
    ends; empty pieces are dropped.  Case is kept.
    """
    stripped = F.transform(
        F.split(col, WHITESPACE_CLASS + "+"),
        lambda w: F.btrim(w, F.lit(string.punctuation)),
    )
    return F.filter(stripped, lambda w: w != F.lit(""))


def topic_tokens(col: Column, min_len: int = 4) -> Column:
    """Tokens for topic modelling.

    Lower-case, split at white space, ``;``, ``,`` and ``#``, and keep the
    pieces made only of ASCII letters with at least ``min_len`` of them, in
    order and with repeats.  ``great!`` and ``@nike`` are dropped, not cleaned.
    """
    pieces = F.split(F.lower(col), "[ \\t\\n\\r\\f\\x0B;,#]")
    return F.filter(pieces, lambda t: t.rlike(f"^[a-z]{{{min_len},}}\\z"))


def whole_word_pattern(keywords: list[str]) -> str:
    """A case-insensitive regex that finds any keyword as a whole word.

    The characters next to a match must not be letters or digits (or must be
    the ends of the text): ``#Nike``, ``NIKE`` and ``Nike's`` match,
    ``Applesauce`` does not.
    """
    alternatives = "|".join("\\Q" + k.replace("\\E", "\\E\\\\E\\Q") + "\\E" for k in keywords)
    return f"(?iu)(?<![\\p{{L}}\\p{{N}}])(?:{alternatives})(?![\\p{{L}}\\p{{N}}])"
