"""Porter's stemmer on the examples of its paper, and the stems that drive sentiment."""

import math

import pytest

from brandlens.functions.stem import porter_stem
from brandlens.operators.drivers import sentiment_drivers

# Examples of the 1980 paper, taken through all of its steps.
EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "feed": "feed", "agreed": "agre",
    "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing", "conflated": "conflat",
    "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss",
    "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat",
    "conditional": "condit", "rational": "ration", "valenci": "valenc", "digitizer": "digit", "radicalli": "radic",
    "vietnamization": "vietnam", "operator": "oper", "feudalism": "feudal", "hopefulness": "hope",
    "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic",
    "formative": "form", "electrical": "electr", "goodness": "good", "revival": "reviv", "allowance": "allow",
    "adjustable": "adjust", "replacement": "replac", "adoption": "adopt", "communism": "commun", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "generalizations": "gener", "oscillators": "oscil", "battery": "batteri", "batteries": "batteri",
}


@pytest.mark.parametrize("word", EXAMPLES)
def test_published_examples(word):
    assert porter_stem(word) == EXAMPLES[word]


def test_stems_count_posts_once(spark):
    rows = [
        ("Nike", "neg", 1, ["battery", "batteries", "batteries"]),
        ("Nike", "neg", 2, ["battery"]),
        ("Nike", "pos", 1, ["great", "battery"]),
        ("Nike", "pos", 3, []),
        ("Nike", "neu", 4, ["great"]),
        ("Coke", "pos", 5, ["great"]),
    ]
    found = {tuple(r)[:5]: r.log_odds for r in sentiment_drivers(spark.createDataFrame(rows, "brand string, sentiment string, id long, tokens array<string>")).collect()}
    assert set(found) == {("Nike", "batteri", "battery", 1, 2), ("Nike", "great", "great", 1, 0), ("Coke", "great", "great", 1, 0)}
    assert math.isclose(found["Nike", "batteri", "battery", 1, 2], math.log(2.5 / 0.5) - math.log(1.5 / 1.5))
