"""Ranked search, whitening and language naming against brute-force versions and held-out texts."""

import math
import random
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from brandlens.llm import language, search, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(text or "")]


def best_documents(docs, items, k):
    """Every document scored for every item."""
    bags = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, n_words = len(bags), sum(sum(b.values()) for b in bags.values())
    out = set()
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m, total = 10 + 90 * sum(bag.values()) * n_docs // n_words, 0
            for t in set(terms(text)):
                df = sum(t in b for b in bags.values())
                total += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
            scores.append((-total, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s}
    return out


@pytest.mark.parametrize("block_words", [100_000, 20])
def test_search_finds_the_best_documents(spark, block_words):
    draws = random.Random(3)
    vocabulary = [f"w{int(1.5 ** draws.uniform(0, 14))}" for _ in range(400)]
    # Made-up texts of any length, with copies, ties, blanks and one very long text.
    docs = [(i, " ".join(draws.choices(vocabulary, k=draws.choice([1, 5, 40])))) for i in range(600)]
    docs += [(600 + i, docs[i % 3 + 10][1]) for i in range(200)] + [(900, None), (901, ""), (902, "..."), (903, "W1 é7 w2 " * 4000)]
    items = [(i, " ".join(draws.choices(vocabulary, k=12))) for i in range(12)] + [(20, "É7, é7!"), (21, None), (22, "nowhere"), (23, "-")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, terms string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = search.search_documents(table, queries, k=10, block_words=block_words, first=50)
    assert {tuple(r) for r in found.collect()} == best_documents(docs, items, 10)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "one")], "item_id string, text string")
    assert search.search_documents(docs.where("false"), items).count() == search.search_documents(docs, items.where("false")).count() == 0
    assert [tuple(r)[:3] for r in search.search_documents(docs, items).collect()] == [("1", 1, 1)]


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_are_eigenvectors(size):
    a = np.random.default_rng(size).standard_normal((3 * size, size)) * np.arange(1, size + 1)
    for matrix in (a.T @ a, np.eye(size), np.zeros((size, size)), np.diag(np.arange(size) // 2 + 1.0)):
        values, vectors = whitening.principal_components(matrix, 8)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-11, atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(1, np.abs(matrix).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_whitened_vectors(spark, scale):
    draws = np.random.default_rng(5)
    rows = (draws.standard_normal((300, 12)) @ draws.standard_normal((12, 12)) * scale).tolist()
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] * 12, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*rows, *odd, rows[0]])], "vec_id int, embedding array<double>, n int")
    fit = whitening.fit_whitening(table.repartition(4), components=8)
    x = np.floor(1024 * np.array([*rows, rows[0]])) + 100000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert fit.n == 301 and np.allclose(fit.variances, values[::-1][:8]) and math.isclose(fit.total_variance, values.sum())
    found = {r.vec_id: r for r in whitening.whiten(table, fit).collect()}
    assert sorted(found) == [*range(300), 306]
    assert whitening.identity_error(table, fit) < 1e-9
    expected = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(white), np.abs(expected[:300]), atol=1e-6)
    whole = [[int(v) for v in row] for row in x.tolist()]
    sums = [sum(c) for c in zip(*whole)]
    assert found[7].deviation == Decimal(sum((301 * v - s) ** 2 for v, s in zip(whole[7], sums)))


def test_whitening_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 5.0])], "vec_id int, embedding array<float>")
    assert whitening.fit_whitening(table.where("false")) is None
    assert [len(r.whitened) for r in whitening.whiten(table, whitening.fit_whitening(table)).collect()] == [1, 1]
    one = table.where("vec_id = 1")
    fit = whitening.fit_whitening(one)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(one, fit).collect()] == [(0, [])] and whitening.identity_error(one, fit) == 0


# Sentences written for this test.
SENTENCES = {
    "en": "the old man walked to the market and bought some bread with the money that his daughter had given him this morning",
    "de": "der alte Mann ging heute Morgen zum Markt und kaufte ein Brot mit dem Geld das ihm seine Tochter gegeben hatte",
    "fr": "le vieil homme est allé au marché ce matin et il a acheté du pain avec l'argent que sa fille lui avait donné",
}


def test_language_of_held_out_texts(spark):
    draws = random.Random(1)
    rows = [(i, " ".join(draws.choices(SENTENCES[lang].split(), k=20)), lang) for i in range(300) for lang in [[*SENTENCES][i % 3]]]
    rows.append((499, rows[0][1] + " " + " ".join(SENTENCES["de"].split()[:7]), "en"))  # quotes another language
    odd = [(500, None, None), (501, "", "en"), (502, "12 - 34!", "de"), (503, "THE MONEY OF THE MAN " * 9000, None), (504, "Ж", None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "doc_id long, text string, lang string, score double")
    model = language.train(docs.where("doc_id % 3 != 1 or doc_id % 2 = 0"), sample=150)
    found = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and len(found) == len(rows + odd)
    assert [found[i].lang_pred for i in (500, 501, 502, 503)] == ["und", "und", "und", "en"] and all(0 <= r.score <= 1 for r in found.values())
    untrained = language.train(docs.where("false"))
    assert {(r.lang_pred, r.score) for r in language.predict_language(docs, untrained).collect()} == {("und", 0.0)}


def test_code_lengths_are_exact():
    """Against a tree of dictionaries that is asked byte by byte."""
    texts, order = {"a": [b"abracadabra", b"abba"], "b": [b"banana band"]}, 2
    counts = []
    for own in texts.values():
        grams, starts, ends = language._grams(own, order)
        found, n = np.unique(np.concatenate([grams[a:b] for a, b in zip(starts, ends)]), return_counts=True)
        counts.append((found, n.astype(float)))
    model = language.build_model([*texts], counts, order)
    asked = [b"abrand", b"xyz", b"a"]
    bits = np.add.reduceat(*language.code_lengths(asked, model))
    for i, own in enumerate(texts.values()):
        followed = {}
        for text in own:
            stream = b" " * order + text + b" "
            for at in range(order, len(stream)):
                for length in range(order + 1):
                    followed.setdefault(stream[at - length : at], Counter())[stream[at]] += 1
        for j, text in enumerate(asked):
            stream, total = b" " * order + text + b" ", 0.0
            for at in range(order, len(stream)):
                for length in range(order, -1, -1):
                    seen = followed.get(stream[at - length : at])
                    if seen and (n := seen[stream[at]]):
                        total += math.log2((sum(seen.values()) + len(seen)) / n)
                        break
                    if seen:
                        total += math.log2((sum(seen.values()) + len(seen)) / len(seen))
                else:
                    total += 8
            assert math.isclose(bits[j, i], total, rel_tol=1e-5)
