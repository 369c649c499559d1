"""Near duplicates, neighbours, archives and the pipeline on small tables that the tests build."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from countylake.llm import archives, near_duplicates, neighbours, texts


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(rows, percent):
    label = {doc: doc for doc, _ in rows}
    sets = {doc: shingles(text) for doc, text in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and common:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {doc: new if at == old else at for doc, at in label.items()}
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = [f"w{k}" for k in rng.choices(range(500), k=120)]
    rows = []
    for doc in range(150):  # near copies of one text, some of them linked only through others
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = f"x{doc}"
        rows.append((doc, " ".join(words)))
    rows += [(200, rows[3][1].upper()), (201, None), (202, ""), (203, ""), (204, "a b"), (205, "A b"), (206, "c d e f g h " * 3000)]
    frame = spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string")
    got = near_duplicates.near_duplicates(frame, threshold=0.85).collect()
    want = components(rows, 85)
    assert len(got) == len(rows) + 1
    for row in got:
        if row.doc_id is None:
            assert row.kept
        else:
            assert row.component_id == want[row.doc_id] and row.kept == (row.doc_id == row.component_id)
            assert row.n_shingles == len(shingles(dict(rows)[row.doc_id]))
    assert near_duplicates.near_duplicates(frame.limit(0)).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((400, 24)).astype(np.float32)
    vectors[50:120] = vectors[50]  # copies
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0]), (905, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0, k=10, probed_share=1.0).collect()
    found = {}
    for row in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == set(range(0, 400, 50))
    right = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(400), distance)) if k != query][:10]
        right += len(set(best) & {k for k, _ in near})
        assert [k for k, _ in near] == sorted((k for k, _ in near), key=lambda k: (distance[k], k))
        assert np.allclose([s for _, s in near], distance[[k for k, _ in near]])
    assert right >= 0.9 * 80 and [k for k, _ in found[50]] == list(range(51, 61))
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_archives_give_back_every_page(spark):
    same = "<p>" + "x" * 100
    rows = [(7, "http://www.Example.com:80/a?b=c", same), (3, "https://example.org", same), (9, None, same), (1, "http://e.com/ä b", "tiny"),
            (2, "http://e.com/ä b", "tiny"), (4, "no url", None), (5, "http://e.com/ä b", "é" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = texts.new_folder(spark, "archives")
    captures = archives.write_archives(pages, folder)
    index = archives.write_index(captures, folder, lines_per_block=2)
    got = {r.page_id: r for r in archives.read_captures(captures, index).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        body, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page in (7, 9) else ("response", None))
        assert row.payload is None if row.refers_to else bytes(row.payload) == body
    url = spark.createDataFrame([("http://e.com/ä b",), ("http://none.com",)], "url string")
    asked = url.select(F.concat(archives.url_key("url"), F.lit(" ")).alias("key"))
    assert sorted(r.page_id for r in archives.read_captures(asked, index).collect()) == [1, 2, 5]
    assert archives.url_key is not None and pages.select(archives.url_key("url").alias("k")).first().k == "com,example,www)/a?b=c"


def test_archives_of_pages_without_ids(spark):
    shared, other = "<p>" + "y" * 100, "<p>" + "z" * 100
    rows = [(None, "http://a.com", shared), (8, "http://b.com", shared), (None, "http://c.com", other), (None, "http://d.com", other), (None, None, "y")]
    expected = [("http://a.com", None, "revisit", 8), ("http://b.com", 8, "response", None)]
    expected += [(url, None, "response", None) for url in ("http://c.com", "http://d.com", "urn:page:None")]
    for pages, result in ((rows, expected), ([], [])):
        folder = texts.new_folder(spark, "archives")
        captures = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
        read = archives.read_captures(captures, archives.write_index(captures, folder), keys_per_task=2)
        assert sorted(((r.url, r.page_id, r.record_type, r.refers_to) for r in read.collect()), key=lambda r: r[0]) == result


def test_pipeline_keeps_clean_documents(spark, scratch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["the", "ing", "ou", "re", "an"]) for _ in range(3))
    passage = " ".join(word() for _ in range(40))
    clean = [" ".join(word() for _ in range(80)) for _ in range(12)]
    bodies = [*clean, clean[0], clean[1] + " end", f"{passage} {word()}", "a token = abcdefghijklmnop here and there", None, "1 2 3"]
    rows = [(k, text, "en" if k % 2 else None, "s", len(text or ""), k) for k, text in enumerate(bodies)]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == {*range(12), 15}
    assert all(got[k].text == clean[k] and got[k].lang == "en" and got[k].piece_ids and got[k].found == k for k in range(12))
    assert got[15].text == "a [secret] here and there" and got[15].n_chars == len(got[15].text)


def test_unlabelled_documents_stay(spark):
    texts = ["some words", "слова", "1 2 3", "", None]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(0, "some words", None), (1, "слова", None)]


def test_documents_that_share_an_id_are_told_apart_by_their_texts(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, one), (1, two), (2, one + " end"), (2, three), (3, two), (3, two), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r.text.removesuffix(" end") for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got) == sorted([one, two, three, "no id"])
