"""Feed validation, tagging, dates, folding and scoring.

Scores and folding are checked against plain-Python versions of the same
rules over every status of the sf0.01 feed; validation against hand-made
records with known answers.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import string
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from brandlens.functions.sentiment import with_sentiment_score
from brandlens.functions.text import ascii_fold, fold_tables
from brandlens.operators import feed as feed_ops
from brandlens.plans import feed as jobs
from brandlens.sources.feed import FEED_SCHEMA
from brandlens.sources.tables import table
from tests.oracle import assert_same

BRANDS = ["Pepsi", "Coke", "Nike", "Apple", "Samsung"]


def _status(i, text="Coke is great", **extra):
    msg = {
        "created_at": "Tue Mar 19 06:29:57 +0000 2024",
        "id": i,
        "id_str": str(i),
        "text": text,
        "user": {"id": 70, "location": "Here"},
        "retweet_count": 2,
        "favorite_count": 3,
        "lang": "en",
    }
    msg.update(extra)
    return json.dumps(msg)


def _feed(spark, values):
    ts = dt.datetime(2024, 3, 19, 7, 0, 0)
    rows = [(0, off, ts, "Brands", v) for off, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_validation_reasons(spark):
    # Made-up feed records, one per rejection reason plus valid ones.
    values = [
        "{oops",
        None,
        "[1, 2]",
        '{"limit": {"track": 3}}',
        '{"delete": {"status": {"id": 1}}}',
        _status(1, id_str=""),
        _status(2, id_str="12a"),
        _status(3, id_str="99999999999999999999"),
        _status(4, created_at="2024-03-19T06:29:57Z"),
        _status(5, created_at="Tue Mar 19 06:29:57 +2500 2024"),
        _status(6, text=5),
        _status(7, user="someone"),
        _status(8, text=None),
        _status(9),
        _status(10, user={}),
        _status(11, user={"id": 5, "location": None}),
    ]
    got = {r.kafka_offset: r.reason for r in feed_ops.validate_feed(_feed(spark, values)).collect()}
    assert [got[i] for i in range(len(values))] == [
        "malformed", "malformed", "malformed", "missing_field", "missing_field", "bad_id", "bad_id", "bad_id",
        "bad_time", "bad_time", "bad_type", "bad_type", "missing_field", None, None, None,
    ]
    parsed = {r.id: r for r in feed_ops.parse_statuses(_feed(spark, values)).collect()}
    assert parsed[9].user_location == "Here" and parsed[9].retweet_count == 2 and parsed[9].fav_count == 3
    assert parsed[10].user_location == "None" and parsed[10].user_id is None
    assert parsed[11].user_location is None


def test_parse_and_quarantine_partition_the_feed(spark, sf001):
    feed = table(spark, sf001, "feed_messages")
    distinct = feed.select("kafka_partition", "kafka_offset").distinct().count()
    parsed = jobs.parse_feed_job(spark, sf001)
    rejected = feed_ops.quarantine(feed)
    assert parsed.count() + rejected.count() == distinct
    assert parsed.join(rejected, feed_ops.RECORD_KEY).count() == 0


def test_feed_dates_use_written_fields(spark):
    values = [
        _status(1, created_at="Wed Oct 10 23:19:24 -0500 2018"),
        _status(2, created_at="Fri Feb 30 01:00:00 +0000 2024"),
        _status(3, created_at=12),
    ]
    rows = {r.kafka_offset: r for r in feed_ops.timestamp_readings(_feed(spark, values)).collect()}
    assert rows[0].created_date == dt.date(2018, 10, 10)
    assert rows[0].created_at == dt.datetime(2018, 10, 11, 4, 19, 24)
    assert rows[1].created_at is None and rows[1].created_date is None
    assert 2 not in rows


def test_tagging_rules(spark):
    # Made-up status texts covering the tagging rules.
    cases = [
        ("Samsung or Apple", None, "Apple", False),
        ("Applesauce", None, "Apple", False),
        ("#Pepsi time", None, "Pepsi", False),
        ("nike NIKE Nïke", None, None, None),
        ("Coke here", "Pepsi", "Coke", False),
        ("awful", "love Nike", "Nike", True),
        ("nothing", None, None, None),
    ]
    values = [
        _status(i, text=t, **({"quoted_status": {"text": q}} if q else {})) for i, (t, q, _, _) in enumerate(cases)
    ]
    statuses = feed_ops.parse_statuses(_feed(spark, values))
    got = {r.id: (r.brand, r.via_quote) for r in feed_ops.tag_brands(statuses, BRANDS).collect()}
    assert [got[i] for i in range(len(cases))] == [(b, v) for _, _, b, v in cases]


def test_track_filter_whole_words(spark):
    # Made-up status texts for the producer's keyword match.
    texts = ["#Nike run", "NIKE!", "Nike's shoe", "Applesauce", "Nïke", "new Coke", "pepsi2"]
    values = [_status(i, text=t) for i, t in enumerate(texts)]
    valid = feed_ops.validate_feed(_feed(spark, values)).filter(F.col("reason").isNull())
    kept = sorted(r.id for r in feed_ops.track_filter(valid, BRANDS, ["en"]).collect())
    assert kept == [0, 1, 2, 5]


# --- plain-Python versions of the folding and scoring rules -------------------

_EXTRA = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "ø": "o", "Ø": "O", "ł": "l", "đ": "d",
          "‘": "'", "’": "'", "“": '"', "”": '"', "–": "-", "—": "-", "…": "..."}


def fold_py(text: str) -> str:
    out = []
    for ch in text:
        if ord(ch) < 128:
            out.append(ch)
        elif ch in _EXTRA:
            out.append(_EXTRA[ch])
        else:
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.category(c).startswith("M"))
            out.append(base if base and all(ord(c) < 128 for c in base) else "")
    return "".join(out)


def test_fold_matches_python_rule(spark, sf001):
    # Made-up strings with accents, ligatures, quotes, emoji and other scripts.
    samples = ["Coke's café", "ﬁne Œuvre ß æ", "“quoted” — déjà vu…", "emoji 😀 𝐀 ①", "日本語 text", "plain\ttext"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    for row in df.select("t", ascii_fold(F.col("t")).alias("f")).collect():
        assert row.f == fold_py(row.t)
    assert fold_py("Coke's café") == "Coke's cafe"
    folded = jobs.fold_text_job(spark, sf001).join(
        feed_ops.parse_statuses(table(spark, sf001, "feed_messages")).select("kafka_partition", "kafka_offset", "text"),
        feed_ops.RECORD_KEY,
    )
    rows = folded.collect()
    assert rows
    for r in rows:
        assert r.folded == fold_py(r.text)
        assert all(ord(c) < 128 for c in r.folded)


def test_fold_tables_cover_rule():
    single, multi = fold_tables()
    assert single["é"] == "e" and multi["ﬁ"] == "fi" and multi["ß"] == "ss"
    assert "Œ" not in single and "Œ" not in multi


_PUNCT = string.punctuation


def score_py(text: str, lexicon: dict, boosters: dict, negators: set) -> float:
    words = [w for w in (piece.strip(_PUNCT) for piece in text.split()) if w]
    lower = [w.lower() for w in words]

    def has_letters(w):
        return any(c.isalpha() for c in w)

    mixed = any(has_letters(w) and w != w.upper() for w in words)
    but = lower.index("but") if "but" in lower else None
    total = Decimal(0)
    for i, w in enumerate(lower):
        if w not in lexicon:
            continue
        v = Decimal(str(lexicon[w]))

        def out(x):
            return Decimal(-1) if x < 0 else Decimal(1)

        if has_letters(words[i]) and words[i] == words[i].upper() and mixed:
            v += out(v) * Decimal("0.733")
        for d, scale in ((1, "1"), (2, "0.95"), (3, "0.9")):
            if i - d >= 0 and lower[i - d] in boosters:
                v += out(v) * Decimal(str(boosters[lower[i - d]])) * Decimal(scale)
        if any(i - d >= 0 and lower[i - d] in negators for d in (1, 2, 3)):
            v *= Decimal("-0.74")
        if but is not None:
            if i < but:
                v *= Decimal("0.5")
            elif i > but:
                v *= Decimal("1.5")
        total += v
    if total != 0:
        bump = Decimal("0.292") * min(4, text.count("!"))
        total += bump if total > 0 else -bump
    s = float(total)
    score = s / math.sqrt(s * s + 15)
    return float(Decimal(repr(score)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def _lookups(spark, folder):
    lex = {r.term: r.valence for r in table(spark, folder, "lexicon").collect()}
    mods = table(spark, folder, "modifiers").collect()
    boosters = {r.term: r.weight for r in mods if r.kind in ("booster", "dampener")}
    negators = {r.term for r in mods if r.kind == "negator"}
    return lex, boosters, negators


def test_scores_match_python_rule(spark, sf001):
    lex, boosters, negators = _lookups(spark, sf001)
    scores = jobs.sentiment_scores_job(spark, sf001)
    texts = feed_ops.parse_statuses(table(spark, sf001, "feed_messages")).select(*feed_ops.RECORD_KEY, "text")
    rows = scores.join(texts, feed_ops.RECORD_KEY).collect()
    assert len(rows) > 1000
    for r in rows:
        assert r.score == pytest.approx(score_py(r.text, lex, boosters, negators), abs=1e-9), r.text
        assert -1 <= r.score <= 1


def test_scoring_worked_examples(spark):
    # A small made-up lexicon with the worked examples of the scoring rules.
    lexicon = spark.createDataFrame(
        [("love", 3.0), ("great", 3.0), ("good", 2.0), ("okay", 0.9), ("awful", -2.0), ("bad", -2.5)],
        "term string, valence double",
    )
    modifiers = spark.createDataFrame(
        [("very", "booster", 0.293), ("not", "negator", -0.74)], "term string, kind string, weight double"
    )
    cases = {
        "Nike love": 0.6124,
        "Nike very good": 0.5095,
        "Nike not bad": 0.4310,
        "Nike GREAT!!": 0.7443,
        "Nike awful": -0.4588,
        "Nike not good": -0.3570,
        "Nike very bad": -0.5849,
        "Nike good but awful": -0.4588,
        "Nike okay": 0.2263,
        "Nike today": 0.0,
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r.text: r.score for r in with_sentiment_score(df, "text", lexicon, modifiers).collect()}
    assert got == cases


def test_ingest_one_row_per_id(spark, sf001):
    posts = jobs.ingest_feed_job(spark, sf001)
    assert posts.count() == posts.select("id").distinct().count() > 0
    assert posts.filter(F.col("brand").isNull()).count() == 0
    labels = {r.sentiment for r in posts.select("sentiment").distinct().collect()}
    assert labels <= {"pos", "neu", "neg"}


SQL_CASES = [
    (jobs.parse_feed_job, jobs.PARSE_FEED_SQL),
    (jobs.feed_quarantine_job, jobs.FEED_QUARANTINE_SQL),
    (jobs.tag_brand_job, jobs.TAG_BRAND_SQL),
    (jobs.feed_dates_job, jobs.FEED_DATES_SQL),
    (jobs.mention_sources_job, jobs.MENTION_SOURCES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_feed_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_only_standard_json_is_valid(spark):
    # Made-up records: one valid status, then the same as text that is not JSON.
    good = '{"id_str":"1","created_at":"Tue Mar 19 06:29:57 +0000 2024","text":"a","user":{"id":1,"location":"x"}}'
    values = [good, good.replace('"', "'"), good.replace(':1,', ":NaN,"), good + ' {"a":1}', good[:-1] + "} junk }"]
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    feed = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    found = {r.kafka_offset: r.reason for r in feed_ops.validate_feed(feed).collect()}
    assert found == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed"}
