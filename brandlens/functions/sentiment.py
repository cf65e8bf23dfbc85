"""Lexicon-and-rules sentiment scoring, as Spark expressions.

The score follows the five heuristics of the VADER paper (Hutto and Gilbert,
ICWSM 2014) over a caller-supplied lexicon and modifier table:

1. words are the white-space-separated pieces of the text with ASCII
   punctuation stripped from both ends, looked up in lower case;
2. an all-capitals lexicon word in a text that also has a word that is not
   all capitals moves 0.733 away from zero;
3. a booster or dampener one, two or three words earlier moves the value by
   its weight times 1, 0.95 or 0.9 (away from zero for a booster, towards it
   for a dampener), nearest first;
4. a negator among those three words multiplies the value by -0.74, once;
5. with a ``but`` in the text, values before its first occurrence are halved
   and values after it are multiplied by 1.5.

The sum ``s`` then moves 0.292 away from zero per ``!`` (at most four) and the
score is ``s / sqrt(s*s + 15)`` rounded half away from zero to four decimals.

Scoring is row-local: the lexicon is a size-checked, hashed literal and every step
is a higher-order array function, so it needs no shuffle and runs unchanged on
a stream.  Sums are exact fixed-point integers, so no summation order can move
a score across a label threshold.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.functions.text import words
from brandlens.session import bounded_rows

# Constants of the scoring rules (VADER paper defaults).
CAPS_INCREMENT = "0.733"
NEGATION_FACTOR = "-0.74"
EXCLAMATION_INCREMENT = "0.292"
MAX_EXCLAMATIONS = 4
DISTANCE_SCALES = ["1", "0.95", "0.9"]
BUT_BEFORE = "0.5"
BUT_AFTER = "1.5"
NORMALIZATION_ALPHA = 15

# Label thresholds: below NEG is 'neg', above POS is 'pos', both bounds 'neu'.
NEG_THRESHOLD = -0.25
POS_THRESHOLD = 0.25

# Valences are summed as integers in units of 1e-10: every rule constant has
# few decimals, so all intermediate values are exact and no summation order
# can move a score across a label threshold.
_SCALE = 10**10
_V = "bigint"


def _dec(x: str) -> Column:
    return F.lit(int(Decimal(x) * _SCALE))


def _times(v: Column, factor: str) -> Column:
    """``v * factor`` for a decimal factor, exact for values on the fixed-point grid."""
    num, den = Decimal(factor).as_integer_ratio()
    return (v * num / den).cast(_V)


def _sign(v: Column) -> Column:
    """-1 for a negative value, else 1 (zero counts as positive)."""
    return F.when(v < 0, F.lit(-1)).otherwise(F.lit(1))


def json_literal(value, ddl: str) -> Column:
    """A constant column of type ``ddl`` from a JSON-able Python value.

    One string literal parsed by ``from_json``, which the optimizer folds into
    a single constant; far cheaper to plan than thousands of literal nodes.
    """
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _lexicon_lookup(lexicon: DataFrame, most: int):
    """A function from a word column to its valence (or null), as a hashed-bucket literal.

    Terms are spread over a power-of-two number of buckets by ``xxhash64``; a
    lookup hashes the word, fetches its bucket by index and searches the few
    terms in it, so each lookup costs the same whatever the lexicon's size.
    """
    rows = bounded_rows(
        lexicon.select("term", "valence", F.xxhash64("term").alias("h")), most, "lexicon"
    )
    seen: set[str] = set()
    entries = []
    for r in rows:
        if r["term"] is not None and r["valence"] is not None and r["term"] not in seen:
            seen.add(r["term"])
            entries.append((r["term"], int(round(float(r["valence"]) * _SCALE)), r["h"]))
    n_buckets = 16
    while n_buckets < 2 * len(entries):
        n_buckets *= 2
    terms: list[list[str]] = [[] for _ in range(n_buckets)]
    values: list[list[int]] = [[] for _ in range(n_buckets)]
    for term, valence, h in entries:
        terms[h % n_buckets].append(term)
        values[h % n_buckets].append(valence)
    bucket_terms = json_literal(terms, "array<array<string>>")
    bucket_values = json_literal(values, f"array<array<{_V}>>")

    def lookup(word: Column) -> Column:
        idx = (F.pmod(F.xxhash64(word), F.lit(n_buckets)) + 1).cast("int")
        pos = F.array_position(F.element_at(bucket_terms, idx), word)
        return F.when(pos > 0, F.element_at(F.element_at(bucket_values, idx), pos.cast("int")))

    return lookup


def _modifier_lookups(modifiers: DataFrame, most: int) -> tuple[Column, Column]:
    mod_rows = bounded_rows(modifiers.select("term", "kind", "weight"), most, "modifiers")
    boost: dict[str, str] = {}
    negators: list[str] = []
    for r in mod_rows:
        if r["term"] is None:
            continue
        term = r["term"].lower()
        if r["kind"] in ("booster", "dampener") and r["weight"] is not None:
            boost.setdefault(term, repr(float(r["weight"])))
        elif r["kind"] == "negator":
            negators.append(term)
    boost_map = json_literal({k: int(round(float(v) * _SCALE)) for k, v in boost.items()}, f"map<string,{_V}>")
    neg_arr = json_literal(sorted(set(negators)), "array<string>")
    return boost_map, neg_arr


def with_sentiment_score(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    modifiers: DataFrame,
    out: str = "score",
    most_terms: int = 200_000,
    most_modifiers: int = 10_000,
) -> DataFrame:
    """Add the compound sentiment score of ``text_col`` as column ``out``.

    ``lexicon`` has ``term`` and ``valence``; ``modifiers`` has ``term``,
    ``kind`` (``booster``, ``dampener``, ``negator``) and ``weight``.  A text
    without lexicon words scores 0.  Both tables go into the plan of every task, so tables of more than
    ``most_terms`` and ``most_modifiers`` rows are refused; raise these for larger ones.
    """
    valence = _lexicon_lookup(lexicon, most_terms)
    boost_map, neg_arr = _modifier_lookups(modifiers, most_modifiers)
    w, lw, mx, fb = "_sc_words", "_sc_lower", "_sc_mixed", "_sc_but"
    df = df.withColumn(w, words(F.col(text_col)))
    # Row-level facts, computed once per text rather than once per word.
    df = df.withColumns(
        {
            lw: F.transform(F.col(w), lambda x: F.lower(x)),
            mx: F.exists(F.col(w), lambda x: x.rlike("\\p{L}") & (x != F.upper(x))),
        }
    )
    df = df.withColumn(fb, F.array_position(F.col(lw), "but"))
    mixed = F.col(mx)

    def caps(v: Column, i: Column) -> Column:
        raw = F.get(F.col(w), i)
        shout = raw.rlike("\\p{L}") & (raw == F.upper(raw)) & mixed
        return F.when(shout, v + _sign(v) * _dec(CAPS_INCREMENT)).otherwise(v)

    def adjusted(values: Column, rule: Callable[[Column, Column], Column]) -> Column:
        """``values`` after a rule; most words have no value, and none of the rules is worked out for them."""
        return F.transform(values, lambda v, i: F.when(v.isNotNull(), rule(v, i)))

    # Each step is its own array pass, so no value is looked up twice.
    values = adjusted(F.transform(F.col(lw), valence), caps)

    def booster_at(d: int, scale: str):
        def boosted(v: Column, i: Column) -> Column:
            b = F.coalesce(F.try_element_at(boost_map, F.get(F.col(lw), i - d)), F.lit(0).cast(_V))
            return v + _sign(v) * _times(b, scale)

        return boosted

    for d, scale in enumerate(DISTANCE_SCALES, start=1):
        values = adjusted(values, booster_at(d, scale))

    def negation(v: Column, i: Column) -> Column:
        negated = F.lit(False)
        for d in (1, 2, 3):
            negated = negated | F.coalesce(F.array_contains(neg_arr, F.get(F.col(lw), i - d)), F.lit(False))
        return F.when(negated, _times(v, NEGATION_FACTOR)).otherwise(v)

    def contrast(v: Column, i: Column) -> Column:
        first_but, pos = F.col(fb), i + 1
        return (
            F.when(first_but == 0, v)
            .when(pos < first_but, _times(v, BUT_BEFORE))
            .when(pos > first_but, _times(v, BUT_AFTER))
            .otherwise(v)
        )

    values = adjusted(adjusted(values, negation), contrast)
    total = F.aggregate(values, F.lit(0).cast(_V), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast(_V)))
    tot, emph = "_sc_total", "_sc_emph"
    text = F.col(text_col)
    bangs = F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(MAX_EXCLAMATIONS))
    df = df.withColumns({tot: total, "_sc_bump": _dec(EXCLAMATION_INCREMENT) * bangs})
    t, bump = F.col(tot), F.col("_sc_bump")
    df = df.withColumn(emph, F.when(t > 0, t + bump).when(t < 0, t - bump).otherwise(t).cast("double") / _SCALE)
    s = F.col(emph)
    score = F.coalesce(F.round(s / F.sqrt(s * s + F.lit(float(NORMALIZATION_ALPHA))), 4), F.lit(0.0))
    keep = [F.col(c) for c in df.columns if c not in (w, lw, mx, fb, tot, emph, "_sc_bump")]
    return df.select(*keep, score.alias(out))


def sentiment_label(score: Column) -> Column:
    """'neg' below -0.25, 'pos' above 0.25, otherwise 'neu' (both bounds are 'neu')."""
    return (
        F.when(score < NEG_THRESHOLD, F.lit("neg"))
        .when(score > POS_THRESHOLD, F.lit("pos"))
        .when(score.isNotNull(), F.lit("neu"))
    )
