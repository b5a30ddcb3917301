"""Corpus operators against brute force on small made-up tables."""

import pickle
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from fareclock.llm import decontamination, extraction, labelled, language, mixing, quality, search, simhash, substrings, suffixes, toxicity
from fareclock.llm.filters import hash_filter, passes
from fareclock.llm.sharing import share
from fareclock.llm.text import pieces, split_words, text_bytes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words from a small list, shared passages, copies and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    out = [None, "", " \t\n", "one", "a b c", passage, "la " * 300]
    for i in range(40):
        body = rng.choices(words, k=rng.randint(5, 200))
        body.insert(rng.randrange(len(body)), passage if i % 4 == 0 else "")
        out.append(" ".join(body))
    return out + [out[10], out[12] + " end", out[12].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 5 == 0 else f"s{i % 3}", 0, 1.0)
                                  for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_passages_of_earlier_documents_go(docs, texts):
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s:s + 50]), i)
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - 49) if first[tuple(w[s:s + 50])] < i for k in range(s, s + 50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_bytes_go_everywhere(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[s:s + 200] for d in data for s in range(len(d) - 199))
    got = {r.doc_id: r for r in suffixes.remove_repeated_bytes(docs).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - 199):
            if seen[d[s:s + 200]] > 1:
                gone[s:s + 200] = True
        assert (got[i].n_bytes, got[i].n_removed) == (len(d), gone.sum())
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone, strict=True) if not g)


def test_repeats_between_other_words_never_meet_in_one_task(spark, monkeypatch):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefgh ", k=500))
    texts = ["".join(rng.choices("abcdefgh ", k=300)) + passage + "".join(rng.choices("abcdefgh ", k=300)) for _ in range(60)]
    texts += texts[:2]
    in_task = suffixes._repeats_of_group

    def bounded(window):
        def run(group):
            assert group.groupby("key").size().max() <= 10
            return in_task(window)(group)
        return run

    monkeypatch.setattr(suffixes, "GROUP_SNIPPETS", 10)
    monkeypatch.setattr(suffixes, "_repeats_of_group", bounded)
    test_repeated_bytes_go_everywhere(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(2000):
        text = [rng.randint(0, rng.randint(1, 4)) for _ in range(rng.randint(0, 14))]
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_near_duplicates_link_all_close_fingerprints(docs, texts):
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 4:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, tile_rows=4).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mix_sources(docs).toPandas().sort_values("doc_id")
    again = mixing.mix_sources(docs.repartition(5)).toPandas().sort_values("doc_id")
    assert rows.taken.tolist() == again.taken.tolist()
    assert (rows.taken <= 3 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max()
    assert mixing.source_targets([10, 100], [5, 1], 3) == [30.0, 80.0]


def test_pipeline_keeps_rows_without_id_and_repeated_rows_once(spark):
    rng = random.Random(4)
    rows = [(None if i % 3 == 0 else i, " ".join(rng.choices("abcdefghijklmnop", k=20 + i % 5)), "en", [None, "x", "y"][i % 4 % 3], 40) for i in range(60)]
    docs = spark.createDataFrame(rows + [rows[1]] * 3, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").checkpoint()
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids.pop(None) == 20 and set(ids.values()) == {1}
    mixed = corpus_pipeline.mix_to_weights(spark, kept, "").toPandas()
    assert mixed.text.is_unique and mixed.doc_id.isna().any()
    for _, own in mixed.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 24


def test_leaks_with_other_values_are_found(spark):
    item = "A train leaves Boston at 9 and travels 120 miles before it stops near Denver for 45 minutes to rest."
    other = item.replace("Boston", "Oslo").replace("120", "75").replace("Denver", "Bergen").replace("45", "30")
    mixed = "They said that " + item + " Then " + "nothing else of note took place in that small town."
    docs = spark.createDataFrame([(1, mixed, 0), (2, "So: " + other, 0), (3, "A train leaves the city and never returns.", 0), (4, None, 0)],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {(1, 7): True, (2, 7): False}


def test_leaks_without_usable_templates_are_found(spark):
    item = "A train leaves Boston at 9 and travels 120 miles before it stops near Denver for 45 minutes to rest."
    docs = spark.createDataFrame([(1, "NOW READ: " + item.upper()), (2, "They asked: who wrote Hamlet? Nobody knew."), (3, "Who wrote it? Hamlet did."),
                                  (4, "See Anna Berg 12 Carl Dorn 15 Emil Falk 19 there.")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "Who wrote Hamlet?"), (9, "Anna Berg 12 Carl Dorn 15 Emil Falk 19")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.share, r.verbatim) for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {(1, 7): (1, True), (2, 8): (1, True), (4, 9): (1, True)}


def test_leaks_in_accented_capitals_are_found(spark):
    item = "Où était né le café très aimé après la guerre à Orléans ?"
    docs = spark.createDataFrame([(1, "LU : " + item.upper()), (2, "3 × 4 ÷ 2")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.share) for r in decontamination.contaminated(docs, bench).collect()] == [(1, 1)]


def test_leaks_with_slots_that_partly_disagree_are_found(spark):
    long = ("The farmer sold 14 crates of pears at the market and kept the rest for winter. The buyer who came last "
            "paid with old coins that nobody in the village had seen for many years.")
    short = "Anna has 5 apples in a bag and also 5 pears in a box; how many pieces of fruit does she have?"
    docs = spark.createDataFrame([(1, "So: " + long.replace("The buyer", "A buyer").replace("14", "20")),
                                  (2, short.replace("5 apples", "7 apples").replace("5 pears", "3 pears")), (3, short[:40])], "doc_id long, text string")
    bench = spark.createDataFrame([(7, long), (8, short)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {(1, 7): False, (2, 8): False}


def test_texts_with_other_slots_or_common_words_are_no_leaks(spark):
    tom = " ".join(f"Tom {x}." for x in ("plays with a ball", "runs to the shop", "sits on a chair", "goes for a walk", "comes back by train", "stands near the door", "looks at the clock"))
    names = iter(["Ann", "Bob", "Cid", "Dot", "Eve", "Fay", "Gus"])
    other = " ".join(next(names) if word == "Tom" else word for word in tom.split())
    docs = spark.createDataFrame([(1, other), (2, "He thought that yes would do."), (3, tom.replace("Tom", "Ann")), (4, "Is it so? Yes. It is.")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, tom), (8, "Yes")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()} == {(3, 7), (4, 8)}


def test_best_products_are_exact(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.integers(-20, 20, (120, 8)), np.ones((30, 8), int)])
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + [(999, None, "x")], "id long, vector array<long>, rank string")
    got = search.top_k(rows, "id % 20 = 0", k=5, block_rows=40).toPandas()
    for q in range(0, 150, 20):
        scores = x @ x[q]
        want = [i for i in np.lexsort((np.arange(150), -scores)) if i != q][:5]
        own = got[got.query_id == q].sort_values("rank")
        assert own.vec_id.tolist() == want and own.score.tolist() == scores[want].tolist()


def test_best_products_of_large_vectors_and_empty_tables(spark):
    schema = "id long, vector array<long>"
    x = np.random.default_rng(8).integers(-10**6, 10**6, (45, 6))
    got = search.top_k(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], schema), "id % 20 = 0", k=50, block_rows=10).toPandas()
    for q in (0, 20, 40):
        want = [i for i in np.argsort(-(x @ x[q]), kind="stable") if i != q]
        own = got[got.query_id == q].sort_values("rank")
        assert own.vec_id.tolist() == want and own.score.tolist() == (x @ x[q])[want].tolist()
    assert search.top_k(spark.createDataFrame([], schema), "id % 20 = 0").count() == 0
    assert search.top_k(spark.createDataFrame([(20, [1, 2])], schema), "id % 20 = 0").count() == 0


def test_article_without_surroundings(spark):
    # A made-up page.
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><article><h1>Big &amp; new</h1>'
            '<p>First  line<br>goes on.<p><b>Short.</p><div class="ad">Buy this now!</div></article>'
            '<div id="comments"><p>What a long and winding comment this is, from a reader with time to spare.</p></div><footer>(c)</footer>')
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.extract_pages(pages).collect()}
    want = "Big & new\nFirst line goes on.\nShort."
    assert got == {1: (want, len(want)), 2: ("", 0)}


@pytest.mark.parametrize("around", ["article class='post category-social'", "div class='content has-sidebar'", "div class='entry comments-open'"])
def test_article_in_elements_named_after_their_surroundings(around):
    # A made-up page.
    text = "The old bridge was closed on Monday, and nobody in the town knows when it will open again."
    page = f"<{around}><p>{text}</p><p>{text}</p><div class='share-buttons'>Tell your friends</div></{around.split()[0]}><div class='site-footer'>{text}</div>"
    costs = [b.cost for b in extraction.read_blocks(page)]
    assert [c > 0 for c in costs] == [True, True, False, False]


@pytest.mark.parametrize("name", ["sponsored-content", "google-ad", "reader-comments", "user-comments", "comment-content", "alert-notice", "cookie-message"])
def test_surroundings_inside_an_article(name):
    # A made-up page.
    text = "The old bridge was closed on Monday, and nobody in the town knows when it will open again."
    page = f"<div class='entry-content'><article><p>{text}</p><div class='{name}'><p>All of this is something else, and no part of what the page is about at all.</p></div><p>{text}</p></article></div>"
    assert extraction.main_text(page) == f"{text}\n{text}"


@pytest.mark.parametrize("holder", ["article", "main", "div class='content'"])
def test_forms_around_and_inside_an_article(holder):
    # A made-up page.
    text = "The old bridge was closed on Monday, and nobody in the town knows when it will open again."
    page = (f"<form id='form1'><div>Search this site</div><{holder}><p>{text}</p><p>{text}</p><form class='signup'><div class='text'>Your name and your address, "
            f"so that we can send you all our news every day.</div></form></{holder.split()[0]}></form>")
    assert extraction.main_text(page) == f"{text}\n{text}"


def test_minimum_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 7)
        costs = [rng.choice([-3, -1, -0.5, 0.5, 1, 2]) for _ in range(n)]
        ties = {(i, j): rng.choice([0.5, 1, 2]) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def value(keep, costs=costs, ties=ties):
            return sum(abs(c) for c, k in zip(costs, keep, strict=True) if (c > 0) != k) + sum(w for (i, j), w in ties.items() if keep[i] != keep[j])

        best = min(value([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert value(extraction.minimum_cut(costs, ties)) == pytest.approx(best)


def test_classifiers_on_held_out_labels(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    train = labelled.fold(labels["doc_id"], 5) != 0
    model = quality.fit_quality(labelled.training_sample(docs, labels, "quality", train))
    rows = quality.score_quality(docs, model).join(labels.where(~train), "doc_id").toPandas()
    good, bad = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    assert (good[:, None] > bad).mean() > 0.9
    models = language.fit_languages(docs.where("doc_id % 3 > 0"))
    found = language.identify_languages(docs, models).join(docs.where("doc_id % 3 = 0").select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97


def test_quality_depends_on_letters_not_only_on_their_kinds():
    """Made-up texts: bad ones have other vowels for vowels and other consonants for consonants."""
    rng = random.Random(6)
    words = "the old bridge was closed on monday and nobody in town knows when it will open again for carts or people".split()
    swapped = str.maketrans("aeioubcdfghjklmnpqrstvwxyz", "uoaiezxwvtsrqpnmlkjhgfdcby")
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(400)]
    labels = [i % 2 for i in range(400)]
    texts = [t if good else t.translate(swapped) for t, good in zip(texts, labels, strict=True)]
    model = quality.fit_quality(pd.DataFrame({"text": texts[:300], "label": labels[:300], "weight": 1.0}))
    scores = model.scores(text_bytes(pa.array(texts[300:])))
    assert (scores[1::2][:, None] > scores[::2]).mean() > 0.95


def test_texts_of_unlearned_languages_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND length(text) > 200")
    for left_out in [r.lang for r in docs.select("lang").distinct().orderBy("lang").limit(2).collect()]:
        known = docs.where(docs.lang != left_out)
        models = language.fit_languages(known.where("doc_id % 4 > 0"), kept_out=5)
        unseen = docs.where((docs.lang == left_out) | (docs.doc_id % 4 == 0))
        found = language.identify_languages(unseen, models).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
        assert found[found.lang == left_out].rejected.mean() > 0.7
        assert found[found.lang != left_out].rejected.mean() < 0.2


def test_letters_of_any_script(spark):
    docs = spark.createDataFrame([(0, "aé", "xx"), (1, "。。。", None), (2, "×", None), (3, "٣٤٥", None), (4, "ⴰⵣⵓⵍ", None), (5, "𞤀𞤣", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, language.fit_languages(docs, kept_out=1 << 40)).collect()}
    assert found == {0: "xx", 1: "und", 2: "und", 3: "und", 4: "xx", 5: "xx"}


def test_toxic_words_are_learned(spark):
    rng = random.Random(9)
    plain = [f"word{i}" for i in range(300)]
    rows = [(" ".join([*rng.choices(plain, k=40), *(["nastyword"] if i % 5 == 0 else [])]), "en", int(i % 5 == 0), 1.0) for i in range(600)]
    model = toxicity.fit_toxicity(pd.DataFrame(rows, columns=["text", "lang", "label", "weight"]))
    docs = spark.createDataFrame([(1, "word1 nastyword word2"), (2, "word1 word3 word2"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.score >= 0.3 for r in toxicity.score_toxicity(docs, model).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_odd_and_empty_tables(docs, none):
    for run in (substrings.remove_repeats, suffixes.remove_repeated_bytes, simhash.near_duplicates, mixing.mix_sources):
        assert run(none).count() == 0
    empty = language.fit_languages(none)
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[3] in "xy"


def test_fitting_in_a_task_gives_the_same_model(spark):
    """Made-up labelled texts: documents with label 1 hold one more word."""
    rows = [(i, f"plain words {i % 7} " + ("nasty " * (i % 3) if i % 2 else ""), "xx") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(text LIKE '%nasty%') AS toxic")
    here = toxicity.fit_toxicity(labelled.training_sample(docs, labels, "toxic", labels.doc_id >= 0))
    there = labelled.fit_in_task(toxicity.fit_toxicity, docs, labels, "toxic", labels.doc_id >= 0)
    scores = [{r.doc_id: r.score for r in toxicity.score_toxicity(docs, m).collect()} for m in (here, there)]
    assert scores[0] == scores[1] and scores[0][1] > scores[0][0]
    assert labelled.fit_in_task(len, docs.limit(0), labels, "toxic", labels.doc_id >= 0) == 0


def test_toxicity_is_learned_from_every_document(spark):
    """Made-up texts: a rare word of label 1 stands only at the ends of long documents, beyond 6,000 others."""
    rows = [(i, f"filler text {i % 97}", "xx") for i in range(7000)]
    rows += [(i, "filler text " * 1000 + ("nasty" if i % 2 else "nice"), "xx") for i in range(7000, 7200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4, "doc_id")
    labels = docs.selectExpr("doc_id", "int(text LIKE '%nasty') AS toxic")
    model = toxicity.learn_toxicity(labelled.training_rows(docs, labels, "toxic", labels.doc_id >= 0))
    new = spark.createDataFrame([(1, "filler text nasty"), (2, "filler text nice"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.3 for r in toxicity.score_toxicity(new, model).collect()} == {1: True, 2: False, 3: False}
    only = toxicity.learn_toxicity(labelled.training_rows(docs, labels, "toxic", labels.toxic == 0))
    assert all(r.score < 0.3 for r in toxicity.score_toxicity(new, only).collect())


def test_labels_reach_texts_without_a_shuffle_of_texts(spark):
    docs = spark.range(0, 400_000, 1, 4).selectExpr("nullif(id, 7) AS doc_id", "concat('text ', id) AS text", "'en' AS lang")
    labels = spark.range(0, 600_000, 20).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        few = labelled.training_rows(docs.where("doc_id < 100"), labels.where("doc_id < 200"), "toxic", labels.doc_id != 40)
        assert "Exchange" not in few._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted((r.doc_id, r.text, r.lang, r.label) for r in few.collect()) == [
        (i, f"text {i}", "en", int(i % 3 == 0)) for i in (0, 20, 60, 80)]
    # With this many rows some bits stand for several documents; other documents have two labels, or the same one twice.
    labels = labels.union(labels.where("doc_id % 1000 = 0").selectExpr("doc_id", "1 - toxic")).union(labels.where("doc_id % 700 = 0"))
    got = labelled.training_rows(docs, labels, "toxic", labels.doc_id >= 0)
    want = docs.join(labels.withColumnRenamed("toxic", "label"), "doc_id").select("doc_id", "text", "lang", "label")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_splitting_words_takes_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["some words of a text " * 100] * 4000)], ["text"])
    tracemalloc.start()
    try:
        words = sum(len(split_words(text_bytes(piece.column("text"))).hashes) for piece in pieces(batch))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 2_000_000
    assert peak < 30 << 20


def test_tasks_hold_a_shared_array_once(spark):
    load = share(spark, np.arange(1000))

    def held_once(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([load() is load() and int(load().sum()) == 499500])], ["once"])

    assert all(r.once for r in spark.range(1).mapInArrow(held_once, "once boolean").collect())


def test_small_sets_have_small_bitmaps(spark, monkeypatch):
    """What tasks get of a small set is small on disk, and the whole bitmap in memory."""
    ids = spark.range(200_000).selectExpr("id", "xxhash64(id) AS hash")
    hashes = np.array([r.hash for r in ids.orderBy("id").collect()])
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(pickle.dumps(value)) or broadcast(self, value))
    for n, most in ((0, 1 << 10), (1000, 1 << 15), (200_000, 1 << 22)):
        bitmap = hash_filter(ids.where(f"id < {n}"), "hash")
        load = share(spark, bitmap)
        assert len(sent[-1]) < most and np.array_equal(load(), bitmap) and type(load()) is np.ndarray
        assert passes(load(), hashes[:n]).all() and passes(load(), hashes[n:]).sum() <= 10
    full = np.arange(1, 1001).reshape(10, 100)
    assert np.array_equal(share(spark, full)(), full)


def test_models_of_finished_training_leave_the_disks(spark, monkeypatch):
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(broadcast(self, value)) or sent[-1])
    rows = spark.range(200).selectExpr("id AS doc_id", "concat('text ', id % 2) AS text", "'en' AS lang", "int(id % 2) AS label")
    toxicity.learn_toxicity(rows)
    assert len(sent) == 4
    for model in sent:
        with pytest.raises(Exception, match="destroyed"):
            model.unpersist()
