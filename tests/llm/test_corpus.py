"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

import math
import re
from collections import Counter
from glob import glob

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brandlens.llm import (
    decontaminate,
    html_text,
    jaccard_join,
    language_model,
    line_runs,
    mixing,
    quality,
    surrogates,
    token_shards,
    toxicity,
)
from brandlens.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 97} item{i}" for i in range(3000))
# Made-up texts: nulls, blanks, ties, repeated lines, copies with small changes.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Shared line\nown line a\n\nshared LINE ",
    "shared line\nown line b",
    " shared line\t\nÄ line",
    "a b c d e f g h a b c d e f g h x",
    LONG,
    LONG + " tail",
    "the quick brown fox jumps over the lazy dog and runs far away from here today",
    "The quick brown fox jumps over the lazy dog and runs far away from here now",
    "the quick brown fox jumps over the lazy dog and runs far away from here today",
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row_key string, size int")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_shared_lines(docs):
    spaces = " \t\n\x0b\x0c\r"
    found = {r.doc_id: r for r in line_runs.drop_shared_lines(docs, min_docs=3, batches=5).collect()}
    lines = {i: (t or "").split("\n") for i, t in enumerate(TEXTS)}
    counts = Counter(k for v in lines.values() for k in {lowered(x).strip(spaces) for x in v})
    for i, own in lines.items():
        kept = [x for x in own if not (k := lowered(x).strip(spaces)) or counts[k] < 3]
        assert (found[i].n_lines, found[i].n_dropped, found[i].text) == (len(own), len(own) - len(kept), "\n".join(kept))


def test_line_runs_are_merged_and_know_earlier_lines(spark, docs):
    runs = line_runs.LineRuns(spark, fan_in=2, buckets=2)
    counts = line_runs.count_lines(docs)
    for _ in range(5):
        runs.add(counts)
    assert [len(x) for x in runs.levels] == [1, 0, 1]
    assert {r.n_docs for r in runs.counts().join(counts.where("n_docs = 3").select(*line_runs.LINE), line_runs.LINE).collect()} == {15}
    assert runs.new_lines(counts).count() == 0


def test_text_statistics(docs):
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        inside = {k for j in range(len(words) - 7) if runs[tuple(words[j : j + 8])] > 1 for k in range(j, j + 8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert found[i].base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_host_lines_empty_a_document(spark):
    own = "this document holds twenty words and more of its own so that nothing but shared lines could ever make it go away"
    common = " ".join(f"common{i}" for i in range(30))
    rows = [(i, f"{common}\nrest {i}", "h") for i in range(30)] + [(99, own, "h"), (100, own, None)]
    found = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, kept in found.items() if kept} == {99, 100}


def test_host_lines_are_taken_out(spark):
    menu, own = "Home  News", " ".join(f"own{i}" for i in range(25))
    rows = [(i, f"{menu}\n{own} {i}\n\n home  news", "h") for i in range(4)] + [(9, f"{menu}\n{own}", "other"), (10, None, "h")]
    rows += rows[:1]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality.judge_documents(docs, min_docs=3).collect()
    own_lines = [(i, f"{own} {i}\n", 21, True) for i in (0, 0, 1, 2, 3)]
    expected = [*own_lines, (9, f"{menu}\n{own}", 0, True), (10, "", 0, False)]
    assert sorted((r.doc_id, r.text, r.lost_chars, r.kept) for r in found) == expected


def test_repeated_lines_count_alike_in_a_large_host(spark):
    common = " ".join(f"common{i}" for i in range(30))
    docs = spark.range(31_000).selectExpr(
        "id as doc_id", f"if(id < 30, concat('{common}\\nrest ', id), concat('own ', id)) as text", "'h' as source"
    )
    assert quality.judge_documents(docs).where("n_words > 20 and kept").count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "abc"[min(i % 6, 2)] if i % 7 else None, 1 + i * 37 % 50) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    found = mixed.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixed.collect()))
    taken, target, own = Counter(), {}, {}
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source], own[r.source] = r.target, r.source_size
    assert math.isclose(sum(target.values()), sum(r.size for r in found), rel_tol=1e-6)
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] and target[s] <= 3 * own[s] + 1e-6 for s in target)
    assert mixing.emit_copies(mixed).count() == sum(r.copies for r in found)


@pytest.mark.parametrize("block_words", [2_000_000, 3])
def test_benchmark_passages(spark, docs, block_words):
    items = [(1, "quick brown FOX"), (2, None), (3, "!!"), (4, " ".join(LONG.split()[50:75])), (5, "not there"), (None, "one")]
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id int, text string"), block_words=block_words)
    got = {r.doc_id: r for r in found.collect()}
    assert {i: r["items"] for i, r in got.items() if r["items"]} == {8: ["4"], 9: ["4"], 10: ["1"], 11: ["1"], 12: ["1"]}
    assert got[8].hits == list(range(50, 75)) and got[10].hits == [1, 2, 3] and got[3].hits == [0]


def test_similar_documents(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = jaccard_join.similar_documents(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 1000, 4097):
        places = token_shards.permute(np.arange(size), size, key=3)
        assert sorted(places) == list(range(size))


def test_token_shards_round_trip(spark, docs):
    folder = fresh_dir(spark, "shards_in")
    docs.repartition(3).write.parquet(folder)
    out = fresh_dir(spark, "shards_out")
    where = {r.slot: r for r in token_shards.write_token_shards(spark.read.parquet(folder), out, length=100, shard_size=50).collect()}
    held = Counter()
    for shard in sorted({r.shard for r in where.values()}):
        (name,) = glob(f"{out}/shard={shard}/part-*")
        with open(name, "rb") as f:
            rows = token_shards.read_shard(f.read(), 100)
        for i, row in enumerate(rows):
            tokens = row.tobytes().rstrip(token_shards.PAD)
            held.update(tokens)
            at = where[shard * 50 + i]
            assert at.byte_offset == i * 101
            assert len(at.doc_ids) == tokens.count(token_shards.END) + (not tokens.endswith(token_shards.END))
    assert held == Counter(b"".join((t or "").encode() + token_shards.END for t in TEXTS))


def test_language_model(spark, docs):
    model = language_model.train(docs, fresh_dir(spark, "model"))
    tokens = [[*WORD.findall(lowered(t)), None] for t in TEXTS]
    counts = Counter(w for t in tokens for w in t)
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    for r in language_model.score_texts(docs, model).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (model.tokens + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), len(own)) and math.isclose(r.base_score, base)
    # Over all words that may follow, known and unknown, the probabilities add up to one.
    after = np.uint64(language_model.word_hashes([b"the"])[0])
    total = language_model.token_scores(model, model.folder, np.array([after, 12345], np.uint64))[0][1]
    for w in counts:
        word = language_model.END if w is None else language_model.word_hashes([w.encode()])[0]
        total += language_model.token_scores(model, model.folder, np.array([after, word], np.uint64))[0][1]
    assert math.isclose(total, 1, rel_tol=1e-6)


def test_main_text():
    page = """<html><head><title>No</title><script>var a="</p>"</script></head><body><nav><a href=/>Menu</a></nav>
    <div class="cookie-notice">We use cookies, as all do.</div><div id=main><h2>Head &amp; line</h2><p>First,
      a <b>bold</b> word.<p>Second, with more text.</div><div class=comments><p>I say, well done.</p></div><footer>(c) us</footer>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst, a bold word.\n\nSecond, with more text."
    assert [html_text.main_text(x) for x in (None, "", "<p></p>", "plain, text")] == ["", "", "", "plain, text"]


TEXT = "Rivers carry sand, silt and stones. They leave them where the water slows."


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="right-sidebar"><nav><a>Menu</a></nav><h1>T</h1><p>{TEXT}</p></body>',
        f'<article class="post social"><h1>T</h1><p>{TEXT}</p></article><div class="ad">Buy, now.</div>',
        f'<form><ul><li><a href="/">Menu</a></ul><div><h1>T</h1><p>{TEXT}</p></div></form>',
        f'<article><h1>T</h1><p>{TEXT}</p></article><div class="comments">{f"<p>{TEXT}</p>" * 9}</div>',
    ],
)
def test_names_of_elements_do_not_empty_a_page(page):
    assert html_text.main_text(page) == f"T\n\n{TEXT}"


@pytest.mark.parametrize("tag", ["div", "ul", "blockquote", "pre"])
def test_main_text_keeps_what_surrounds_a_long_part(tag):
    links = '<ul><li><a href="/a">A source</a></ul>'
    page = f"<article><h1>T</h1><p>A lead, short.</p><{tag}>{TEXT * 40}</{tag}><p>An end, short.</p>{links}</article>"
    for html in (page, page.replace("article", "section")):
        assert html_text.main_text(html).split("\n\n") == ["T", "A lead, short.", TEXT * 40, "An end, short.", "A source"]


def test_main_text_of_broken_and_deep_pages():
    article = f"<p title=it's>{TEXT}</p><p>Second: {TEXT}</p><p>Third, it's {TEXT}</p>"
    assert html_text.main_text(article) == f"{TEXT}\n\nSecond: {TEXT}\n\nThird, it's {TEXT}"
    assert html_text.main_text("<div>" * 20_000 + f"<p>{TEXT}</p>") == TEXT
    assert len(html_text.main_text("<div><p>a b, c.</p>" * 5_000).split("\n\n")) == 5_000
    # Each of these took minutes if every start were searched for an end.
    for broken in ("<a " * 100_000, "<!x " * 100_000, "<i>" * 50_000 + "</section>" * 50_000, '<a b="' * 100_000):
        assert html_text.main_text(f"<p>{TEXT}</p>{broken}") == TEXT


def test_main_text_without_telling_names():
    menu = '<div class="q1"><a href="/">Home</a> <a href="/n">News</a> <a href="/c">Contact us</a></div>'
    assert html_text.main_text(f'<body>{menu}<div class="q2"><h1>T</h1>{f"<p>{TEXT}</p>" * 3}</div>{menu}</body>') == "\n\n".join(["T", *[TEXT] * 3])


def test_pages_through_spark(spark):
    rows = [(1, "u", f"<p>{TEXT}</p>", "x"), (1, "u", f"<p>{TEXT}</p>", "x"), (2, None, None, None), (3, "", "", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    assert sorted(tuple(r)[::2] for r in html_text.extract_text(pages).collect()) == [(1, TEXT), (1, TEXT), (2, ""), (3, "")]
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_no_entity_keeps_its_text_under_any_key(spark):
    # Made-up personal data.
    entities = ["Mr Li", "Ms Wu", "Mr Łoś", "Frau Ğül", "078-05-1120", "DE89 3704 0044 0532 0130 00", "030 1234567", "212 555 0187", "a@b.org"]
    docs = spark.createDataFrame([(i, f"see {e} here", 1) for i, e in enumerate(entities)], "doc_id int, text string, _private int").coalesce(1)
    found = None
    for i in range(12):
        own = surrogates.replace_personal_data(docs, f"key{i}")
        found = own if found is None else found.union(own)
    for r in found.collect():
        own, new = (x.removeprefix("see ").removesuffix(" here").split(" ") for x in (f"see {entities[r.doc_id]} here", r.text))
        assert own != new and len(own) == len(new) and r.n_private == 1 and r._private == 1, r
        if r.doc_id < 4:
            assert own[0] == new[0] and not set(own[1][:-1]) & {"Ł", "Ğ"} & set(new[1]), r
    same = spark.createDataFrame([(1, "Mr John Smith and Mr Johno")], "doc_id int, text string")
    first, _, last = re.fullmatch(r"Mr (\w+) (\w+) and Mr (\w+)", surrogates.replace_personal_data(same, "key1").first().text).groups()
    assert first != last and surrogates.replace_personal_data(same.where("false"), "k").count() == 0


def test_surrogates(spark):
    # Made-up personal data.
    texts = ["mail jo.doe7@mail.example.com or jo.doe7@mail.example.com", "ip 10.20.30.40, +1 (212) 555-0187", "card 4111111111111111", "v 1.2.3", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert [r.n_private for r in found] == [2, 2, 1, 0, 0, 0] and [r.text for r in found[3:]] == texts[3:]
    first, second = re.findall(r"[a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com", found[0].text)
    assert first == second and first not in texts[0]
    assert re.fullmatch(r"ip (\d{1,3}\.){3}\d{1,3}, \+1 \(\d{3}\) \d{3}-\d{4}", found[1].text) and "555-0187" not in found[1].text
    digits = [int(c) for c in found[2].text[5:]]
    assert sum(digits[1::2]) % 10 == -sum(2 * d - 9 * (d > 4) for d in digits[::2]) % 10 and digits[0] == 4


def test_every_part_of_a_name_is_replaced_wherever_it_recurs(spark):
    # Made-up mentions of people.
    texts = [
        "Mr John Fitzgerald Kennedy came. Kennedy said that John left. Kennedys stay.",
        "Dr. Weber, Miss Mary Weber and Prof. Dr. Li met; Li and Weber agreed.",
        "Госпожа Нина Петрова и Господин Иван Петров. Нина ушла.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    word = r"(\w+)"
    john, middle, kennedy, again, john_again = re.fullmatch(
        rf"Mr {word} {word} {word} came\. {word} said that {word} left\. Kennedys stay\.", found[0]
    ).groups()
    assert (again, john_again) == (kennedy, john) and not {"John", "Fitzgerald", "Kennedy"} & {john, middle, kennedy}
    assert john.endswith("o") and middle.endswith("o")
    weber, mary, same, li, li_again, last = re.fullmatch(
        rf"Dr\. {word}, Miss {word} {word} and Prof\. Dr\. {word} met; {word} and {word} agreed\.", found[1]
    ).groups()
    assert weber == same == last != "Weber" and li == li_again and mary.endswith("a")
    nina, _, ivan, _, nina_again = re.fullmatch(rf"Госпожа {word} {word} и Господин {word} {word}\. {word} ушла\.", found[2]).groups()
    assert nina == nina_again != "Нина" and nina.endswith("а") and ivan.endswith("ий")


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; "grumblex" and "snorvik" stand for insults.
    plain = ["the river runs past old stone houses", "bread and cheese on a wooden table", "winter came early over the hills"]
    rows = [(i, f"{plain[i % 3]} number {i}" + (f" you {'grumblex' if i % 8 else 'snorvik'}" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id < 400 and r.doc_id % 4 == 0) for r in found)
    untrained = toxicity.train(docs, labels.where("toxic = 0"))
    assert {r.score for r in toxicity.score_documents(docs, untrained).collect()} == {0.0}


def test_toxicity_threshold_follows_all_labels(spark):
    # Made-up texts; "grumblex" stands for an insult that ordinary texts quote more often than toxic ones use it.
    rows = [(i, f"the river runs past house {i}" + (" grumblex" if i < 40 or i % 20 == 0 else ""), int(i < 40)) for i in range(2040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = toxicity.train(docs, docs, sample=40)
    flagged = {r.doc_id for r in toxicity.score_documents(docs, classifier).where("score >= 0.3").collect()}
    assert classifier.toxic and len(flagged ^ set(range(40))) <= 40


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert line_runs.drop_shared_lines(none).count() == quality.judge_documents(none).count() == 0
    assert jaccard_join.similar_documents(none).count() == mixing.mix_sources(none).count() == 0
    assert decontaminate.find_passages(none, spark.createDataFrame([], "item_id int, text string")).count() == 0
    model = language_model.train(none, fresh_dir(spark, "no_model"))
    assert language_model.score_texts(docs, model).count() == len(TEXTS)
    assert token_shards.write_token_shards(none, fresh_dir(spark, "no_shards")).count() == 0


def test_toxicity_reads_long_texts_in_small_batches(spark):
    # Made-up documents of 4 kB: 12 MB in one partition, which 10,000 rows a batch would send at once.
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 800).alias("text"))
    kept = toxicity.keep_ordinary(docs, toxicity.Classifier((), ()))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert max(r.size for r in kept.mapInArrow(sizes, "size long").collect()) < 6 << 20
    assert kept.count() == 3000
