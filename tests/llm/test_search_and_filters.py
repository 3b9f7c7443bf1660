"""Vector search, benchmark leaks, licenses, shards, URL filter, language identification and the pipeline."""

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidepool.llm import decontamination, jaccard_join, language_id, license_scan, nearest_neighbours, sharding, url_filter


def test_nearest_neighbours_reach_brute_force(table):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    all_rows = table(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(all_rows, all_rows.where("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -np.round(scores, 9)))[:10]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, scores[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 300 and found.query_id.max() < 600


def test_recall_over_shards_of_unequal_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(24000, 64))
    vectors *= (rng.uniform(0.5, 2, 24000) / np.linalg.norm(vectors, axis=1))[:, None]
    rows = spark.createDataFrame(pd.DataFrame({"vec_id": range(24000), "embedding": list(vectors)}))
    found = nearest_neighbours.nearest(rows, rows.where("vec_id % 200 = 0"), 20).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argpartition(-scores, 20)[:20]) & set(own.vec_id))
    assert hits >= 0.9 * 2400


def test_edit_distance_equals_the_table_method():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 15))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for c in item:
            last, row = row, [row[0] + 1]
            for j, d in enumerate(text):
                row.append(min(last[j + 1] + 1, row[-1] + 1, last[j] + (c != d)))
        assert decontamination.edit_distance(item, text) == (min(row), row.index(min(row)))


def test_edited_benchmark_items_are_found(table):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew a strong potion."
    items = table([(1, item), (2, None), (3, "the"), (4, "")], "item_id long, text string")
    docs = [(1, "so: " + item.upper() + " end"), (2, item.replace("brown", "bron").replace("seven", "sevens")), (3, item[:40]), (4, None), (5, ""), (6, "x " * 9000 + item)]
    docs = table(docs, "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.distance) for r in decontamination.find_items(docs, items).collect()) == [(1, 1, 0), (2, 1, 2), (6, 1, 0)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [3, 4, 5]


def test_items_of_all_lengths_are_found_like_by_brute_force(table):
    rng = random.Random(4)
    words = ["sun", "moon", "river", "a", "of", "stone", "42", "über"]
    # made-up sentences; documents repeat some of them, with and without a wrong letter
    sentences = [" ".join(rng.choice(words) for _ in range(rng.choice((1, 2, 3, 5, 12, 25)))) for _ in range(60)]
    items = [(i % 38 if i % 4 else None, s) for i, s in enumerate(sentences[:40])]
    docs = []
    for i in range(120):
        parts = [rng.choice(sentences) for _ in range(rng.randint(0, 5))]
        if parts and i % 3 == 0:
            at = rng.randrange(len(parts[0]))
            parts[0] = parts[0][:at] + "x" + parts[0][at + 1 :]
        docs.append((i, rng.choice((". ", "\n", ", ", " - ")).join(parts)))
    expected = set()
    for doc, text in docs:
        runs = [" ".join(re.findall(r"\w+", part)) for part in re.split(r"[.\n]", text)]
        whole = {" ".join(runs[i:j]) for i in range(len(runs)) for j in range(i + 1, len(runs) + 1)}
        plain = " ".join(re.findall(r"\w+", text))
        for name, item in items:
            if item in whole if len(item) < 24 else decontamination.edit_distance(item, plain)[0] <= len(item) // 20:
                expected.add((doc, item if name is None else name))
    rows = decontamination.find_items(table(docs, "doc_id long, text string"), table(items, "item_id long, text string")).collect()
    unnamed = [item for name, item in items if name is None]
    numbers = table([(s,) for s in unnamed], "text string").selectExpr("text", "-shiftrightunsigned(xxhash64(text), 1) - 1 AS id").collect()
    names = {r.id: r.text for r in numbers}
    assert len(rows) > 50 and {(r.doc_id, names.get(r.item_id, r.item_id)) for r in rows} == expected


def test_nothing_to_search_for_or_in(table):
    docs = table([(1, "some text", "x"), (1, "some text", "x"), (None, None, None)], "doc_id long, text string, item_id string")
    items = table([(1, None), (2, "?!"), (None, "")], "item_id long, text string")
    assert decontamination.find_items(docs, items).count() == 0 and decontamination.without_items(docs, items).count() == 3
    one = table([(1, "some text")], "item_id long, text string")
    assert decontamination.find_items(docs, one).count() == 2 and decontamination.find_items(docs.limit(0), one).count() == 0


def test_licenses_are_found_in_any_place_and_case(table):
    docs = [(1, "words " * 500 + "LICENSED under the Apache License, Version 2.0."), (2, "released under\nthe MIT license"), (3, "a license to the MIT people"), (4, None), (5, "")]
    found = license_scan.find_licenses(table(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.word) for r in found) == [(1, "Apache-2.0", 500), (2, "MIT", 0)]


def test_versions_and_kinds_of_licenses_are_told_apart(table):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation"
    texts = {
        "All rights reserved.": {"All-Rights-Reserved"},
        "licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "licensed under the GNU General Public License, version 1.": set(),
        gnu.format("General") + ", either version 2 of the License": {"GPL-2.0"},
        gnu.format("General") + ".": {"GPL"},
        gnu.format("Lesser General") + ", either version 3 of the License": {"LGPL-3.0"},
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": {"AGPL-3.0"},
        "Licensed under CC BY-NC 4.0. All rights reserved.": {"CC-BY-NC-4.0", "All-Rights-Reserved"},
        "CC0 1.0 Universal": {"CC0-1.0"},
    }
    docs = table([(i, f"Some words before it. {text} And some after it.") for i, text in enumerate(texts)], "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for r in license_scan.find_licenses(docs).collect():
        found[r.doc_id].add(r.license)
    assert found == dict(enumerate(texts.values()))


def test_shards_grow_into_the_new_one_only(table):
    rows = sharding.assign_shards(table([(i, "x") for i in range(4000)] + [(None, "y")], "doc_id long, slot string"), "doc_id", 8).toPandas()
    assert ((rows["shard"] == rows.grown_shard) | (rows.grown_shard == 8)).all()
    assert 0.08 < (rows.grown_shard == 8).mean() < 0.15
    assert all(sorted(g.slot) == list(range(len(g))) and 400 < len(g) < 600 for _, g in rows.groupby("shard"))


def test_rules_come_before_reputation(table):
    urls = ["http://A.example.org/es/1?x", "http://good.net/a", "http://bad.net/a", "http://x.bad.co.uk", None, "no host", "ftp://example.org", "http://notexample.org/es/"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, "http://bad.net/b") for i in range(60)] + [(200 + i, "http://good.net/b") for i in range(60)]
    outcomes = [(100 + i, True) for i in range(60)] + [(200 + i, False) for i in range(60)]
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/")]
    found = url_filter.judge_urls(table(pages, "page_id long, url string"), table(outcomes, "page_id long, bad boolean"), rules)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.where("page_id < 100").collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1][3] == "allow" and found[2][2:] == (None, "block")
    assert found[4] == found[5] == ("", "", None, "allow") and found[6][:3] == ("example.org", "", None) and found[7][2] == "org/"


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    network = language_id.train(docs.where("doc_id % 4 <> 2"))
    found = language_id.predict(docs.where("doc_id % 4 = 2"), network)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(table):
    docs = table([(1, None, "en"), (2, "12 !", "en"), (3, "", None)], "doc_id long, text string, lang string")
    assert language_id.train(docs) is None
    assert {(r.lang_pred, r.score) for r in language_id.predict(docs, None).collect()} == {("und", 0.0)}


def test_the_score_decides_which_languages_are_known(spark, table):
    import corpus_pipeline

    rng = random.Random(5)
    words = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    # made-up languages with an alphabet each, and a text that is half of one and half of the other
    rows = [(i, words("abcde" if i % 2 else "vwxyz", 60), "one" if i % 2 else "two") for i in range(400)]
    rows += [(900, " ".join(words(part, 21) + "  " for part in ("abcde", "vwxyz") * 4), None), (901, "12 !", None)]
    docs = table(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(range(400))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, "").collect()} == {*range(400), 900}


def test_every_labelled_text_teaches_and_sets_the_least_score(spark, table, monkeypatch):
    import corpus_pipeline

    rng = random.Random(6)
    words = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    # made-up languages with an alphabet each
    docs = table([(i, words("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(300)], "doc_id long, text string, lang string")
    taught, judged = [], []
    learn, least = language_id.learn_all, language_id.least_score
    monkeypatch.setattr(language_id, "learn_all", lambda network, rows: (taught.extend(r.text for r in rows.collect()), learn(network, rows))[1])
    monkeypatch.setattr(language_id, "least_score", lambda rows, n: (judged.extend(r.text for r in rows.collect()), least(rows, n))[1])
    assert corpus_pipeline.known_language(spark, docs, "").count() == 300
    texts = sorted(r.text for r in docs.collect())
    assert sorted(taught) == texts and sorted(judged) == texts


def test_windows_beyond_the_first_sample_change_the_network(table):
    # made-up texts: only rows past the first sample of a language hold the letter q
    docs = table([(i, ("ab " if i % 2 else "yz ") * 40, "one" if i % 2 else "two") for i in range(40)], "doc_id long, text string, lang string")
    first = language_id.first_network(docs, rows_per_language=5)
    more = docs.unionByName(table([(99, "qq " * 200, "one")], "doc_id long, text string, lang string"))
    q = lambda network: [t[:, ord("q")].tolist() for t in network.tables]
    assert q(language_id.learn_all(first, docs)) == q(first) != q(language_id.learn_all(first, more))


def test_pipeline_keeps_clean_documents_only(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert len(corpus_pipeline.STAGES) == 5
    kept = corpus_pipeline.run(spark, f"{data_root}/odd")
    groups = jaccard_join.similar_groups(docs, 5, 80)
    first = {r.component_id for r in groups.collect()}
    assert kept.where("NOT decodes_to_text").count() == 0
    assert {r.doc_id for r in kept.select("doc_id").collect()} <= first and kept.count() > 0.8 * docs.count()


def test_rows_that_share_an_id_are_kept_apart(spark, table):
    import corpus_pipeline

    rng = random.Random(8)
    one, two = (" ".join(rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(80)) for _ in range(2))
    rows = [(3, one), (7, one + " end"), (7, two), (7, two), (9, "short"), (None, one), (None, two)]
    kept = corpus_pipeline.one_of_each_group(spark, table(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], rows[4], rows[5], rows[6]]))
