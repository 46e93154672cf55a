"""Learnt operators: gradients, held-out results, brute-force searches."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_rows, words
from trackjoin.llm import class_ngrams, decontaminate, page_text, quality, vectors
from trackjoin.llm.common import read_table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_attention_gradients():
    rng = np.random.default_rng(1)
    bags, starts, labels = rng.normal(size=(7, quality.FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionModel()

    def loss():
        p = model.forward(bags, starts)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(bags, starts, labels).items():
        place = tuple(0 for _ in gradient.shape)
        before = model.w[name][place]
        model.w[name][place] = before + 1e-5
        up = loss()
        model.w[name][place] = before - 1e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient[place], abs=1e-6)
        model.w[name][place] = before


def test_passages_of_texts_read_in_blocks():
    texts = ["word " * 900, "w" * 3000, " \n" * 700, "a", "", "Ends inside a word. " * 77, "\u00e9\u4e2d, 1" * 400]
    for text in (t.encode() for t in texts):
        whole = quality.encode(text, 1 << 20)
        assert whole.shape == (max(-(-len(text) // quality.PASSAGE), 1), quality.FEATURES)
        assert np.array_equal(whole, quality.encode(text, quality.PASSAGE))
    repeated = quality.encode(b"again " * 2000, quality.PASSAGE)
    assert repeated[1:-1, -3].min() == 1  # every word equals the sixth before it


def test_memory_for_a_very_long_text():
    text = b"A sentence of a very long text. " * 200_000
    tracemalloc.start()
    quality.AttentionModel().score(text)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 16 * len(text)


def test_quality_on_held_out_documents(spark, folder):
    labels = read_table(spark, folder, "labels")
    scored = quality.score_documents(read_table(spark, folder, "documents"), labels)
    rows = scored.join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_quality_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    labels = spark.createDataFrame([(1, 1, 0), (8, 0, 0), (3, None, 1)], "doc_id long, quality int, toxic int")
    scores = quality.score_documents(docs, labels).collect()
    assert len(scores) == len(odd_rows()) and all(0 <= r["score"] <= 1 for r in scores)
    assert quality.score_documents(docs, labels.limit(0)).filter("score = 0.5").count() == len(scores)
    assert quality.keep_good(docs.limit(0), docs, labels).columns == docs.columns


def test_leaks_against_substring_search(spark, folder):
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()}
    texts = {r["item_id"]: r["text"] for r in items.collect()}
    want = {(r["doc_id"], i) for r in docs.collect() for i, t in texts.items() if t in r["text"]}
    assert want and want <= got and len(got - want) <= 0.05 * len(want)
    small = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items, most_items=15).collect()}
    assert want <= small
    kept = {r["doc_id"] for r in decontaminate.decontaminate(docs, items).collect()}
    assert kept == {r["doc_id"] for r in docs.collect()} - {i for i, _ in got}


def test_search_finds_every_item_above_the_threshold():
    items = [(i, words(i % 40, 12 + i % 9) + ". " + words(i, 5)) for i in range(120)]
    index = decontaminate.ItemIndex(items, 0.3)
    for seed in range(40):
        passage = set(decontaminate.words_of(words(seed, 30)))
        sums = np.zeros(len(items))
        for w in passage & index.lists.keys():
            for at, score in zip(*index.lists[w][:2]):
                sums[at] += score
        assert sorted(at for at, _ in index.search(passage)) == np.flatnonzero(sums >= 0.3 - 1e-9).tolist()


def test_leaks_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    items = spark.createDataFrame([(1, None), (2, ""), (3, words(1, 60)), (3, words(1, 60))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontaminate.find_leaks(docs, items).collect()) == [1, 2, 2, 8]
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.decontaminate(docs, items.limit(0)).count() == docs.count()


def test_language_model_beats_word_frequencies(spark, folder):
    rows = [r for r in class_ngrams.score(read_table(spark, folder, "documents")).collect() if r["held_out"]]
    assert sum(r["score"] for r in rows) > 0.9 * sum(r["base_score"] for r in rows)


def test_language_model_of_odd_rows(spark):
    rows = class_ngrams.score(documents(spark, odd_rows())).collect()
    assert len(rows) == len(odd_rows()) and all(np.isfinite(r["score"]) and r["score"] <= 0 for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (3, 4, 5)} == {1}
    assert class_ngrams.score(documents(spark, [])).count() == 0


def test_no_single_move_improves_the_exchanged_classes():
    rng = np.random.default_rng(6)
    kind = rng.integers(1, 4, 30)
    pairs = rng.poisson(np.where((kind[:, None] % 3 + 1) == kind, 8.0, 0.7)).astype(float)

    def likelihood(of):
        member = np.eye(4)[of]
        between = member.T @ pairs @ member
        return sum(class_ngrams._x_log_x(x).sum() * sign for x, sign in ((between, 1), (between.sum(0), -1), (between.sum(1), -1)))

    of = class_ngrams.exchange(pairs, 4, rounds=50)
    best = likelihood(of)
    for word in range(1, 30):
        for other in range(1, 4):
            assert likelihood(np.where(np.arange(30) == word, other, of)) <= best + 1e-9
    assert of[0] == 0 and 0 not in of[1:]
    assert best > likelihood(np.append(0, rng.integers(1, 4, 29)))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(1500, 16)).round(3)
    data[700] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = vectors.nearest(table, F.col("vec_id") % 50 == 0, centroids=8).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        mine = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert [r["score"] for r in mine] == pytest.approx([cosine[r["vec_id"]] for r in mine])
        hits += len({r["vec_id"] for r in mine} & set(np.argsort(-cosine)[:5].tolist()))
    assert len(got) == 150 and hits >= 0.9 * 150
    few = vectors.nearest(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert vectors.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_vectors_take_one_rank(spark):
    # Invented vectors: the query and its nearest neighbour are there three times, one id has two vectors.
    rows = [(0, [1.0, 0.0])] * 3 + [(1, [1.0, 0.1])] * 3 + [(i, [1.0, i / 10]) for i in range(2, 9)] + [(8, [1.0, 0.15])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = vectors.nearest(table, F.col("vec_id") == 0, centroids=2).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, 1, 1), (0, 2, 8), (0, 3, 2), (0, 4, 3), (0, 5, 4)]


def test_page_text(spark):
    # Invented pages; the first two have no article element.
    menu = "<div>Home</div><div>Contact us</div>"
    pages = [
        (1, "http://a.example/x/1", f"<body>{menu}<p>First &amp; only</p></body>"),
        (2, "http://a.example/x/2", f"<body>{menu}<p>Second\n text</p><script>var a='</p>'</script>"),
        (3, "http://b.example/1", "<nav>Menu<article><h1>Title</h1><p>One<br>two</p><div class='comments'>Nice!</div></article><p>Out</p>"),
        (4, None, None),
        (5, "not a url", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1)).coalesce(1)
    got = {r["page_id"]: r["text"] for r in page_text.extract(table).collect()}
    assert got[3] == "Title\n\nOne two" and got[4] == got[5] == "" and len(got) == 5
    assert (got[1], got[2]) == ("First & only", "Second text")
    assert page_text.extract(table.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    # Invented pages without an article element; 1 and 2 are copies, as are 4 and 5, alone on their host.
    pages = [
        (1, "http://a.example/x/1", "<div>Home</div><p>First</p>"),
        (2, "http://a.example/x/1/print", "<div>Home</div><p>First</p>"),
        (3, "http://a.example/x/2", "<div>Home</div><p>Second</p>"),
        (4, "http://b.example/1", "<p>Alone</p>"),
        (5, "http://b.example/1", "<p>Alone</p>"),
    ]
    places = [(i, url, page_text.lines_of(html), url.split("/")[2], url[16:]) for i, url, html in pages]
    read = (page_text.Page(i, url, x, page_text.Place(host, path, page_text._marks(x))) for i, url, x, host, path in places)
    want = {1: "First", 2: "First", 3: "Second", 4: "Alone", 5: "Alone"}
    assert {i: text for i, _, text in page_text.texts_of(read)} == want
    table = spark.createDataFrame(pages[3:], "page_id long, url string, html string")
    assert [r["text"] for r in page_text.extract(table).collect()] == ["Alone", "Alone"]


def test_page_text_does_not_depend_on_partitions():
    # Invented pages in order: copies, a page without text, and two hosts.
    bodies = [("a", "Home|1"), ("a", "Home|1"), ("a", ""), ("a", "Home|1"), ("a", "Home|2"), ("a", "Home|3"), ("b", "Top|4"), ("b", "Top|5")]
    pages = []
    for i, (host, body) in enumerate(bodies):
        lines = page_text.lines_of("".join(f"<p>{x}</p>" for x in body.split("|")))
        pages.append(page_text.Page(i, None, lines, page_text.Place(host, f"/{i}", page_text._marks(lines))))
    for cuts in range(2 ** (len(pages) - 1)):
        parts = [[pages[0]]]
        for i, page in enumerate(pages[1:]):
            if cuts >> i & 1:
                parts.append([])
            parts[-1].append(page)
        outer = page_text.outer_neighbours({i: page_text.ends_of(x.place for x in part) for i, part in enumerate(parts)})
        texts = {x[0]: x[2] for i, part in enumerate(parts) for x in page_text.texts_of(iter(part), *outer.get(i, ()))}
        assert [texts[i] for i in range(len(pages))] == ["1", "1", "", "1", "2", "3", "4", "5"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = ([str(x) for x in rng.integers(0, 5, rng.integers(0, 12))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        shared = page_text.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == best[-1, -1] and all(a[i] in rest for i in sorted(shared))
