"""Quality measures against plain Python, and the score on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from countylake.llm import jobs, quality


def plain_form(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
        len(words) < 50 or 100 * len(inside) > 50 * len(words),
    )


def test_form_equals_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a b c", "a b c a b c", "a a a a a a", "x y\nx y\nx y \n\n\nx y", "  é \U0001f9ff<#>\r\n\x0b|", "a b " * 20_000]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randrange(120))) for _ in range(60)]
    texts += ["".join(rng.choices("ab \n\t#é", k=200)) for _ in range(60)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    got = {r.id: tuple(r.f) for r in rows.select("id", quality.form("text").alias("f")).collect()}
    for k, text in enumerate(texts):
        if k != 9:
            assert got[k] == plain_form(text), text
    assert got[9] == (40_000, 40_000, 0, 0, 40_000, True)


def test_score_is_the_mean_log_ratio(spark):
    good, bad = "the cat sat on the mat . ", "zzz ### qqq &&& "
    documents = spark.createDataFrame(
        [(k, (good if k % 4 else bad) * 20) for k in range(40)] + [(None, good), (100, None), (101, "")], "doc_id long, text string"
    )
    weights = quality.bucket_weights(documents, documents.where("doc_id % 4 > 0 and doc_id < 20").select("doc_id"))
    scores = {r.doc_id: r.s for r in documents.select("doc_id", quality.score("text", weights).alias("s")).collect()}
    assert scores[1] > 0 > quality.LEAST_SCORE > scores[0] and scores[100] == scores[101] == 0
    found = [r.b for r in documents.where("doc_id = 1").select(F.explode(quality.buckets("text")).alias("b")).collect()]
    assert len(found) == 2 * 140 - 1
    assert abs(sum(weights[b] for b in found) / len(found) - scores[1]) < 1e-12


def test_without_trusted_documents_only_the_form_decides(spark, tmp_path):
    words = " ".join(f"w{k}" for k in range(60))
    spark.createDataFrame([(1, words), (2, "short")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1, 1), (1, 0), (2, None), (None, 1)]  # the labels of 1 contradict each other
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = jobs.document_quality(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.kept, r.score) for r in got) == [(1, True, 0.0), (2, False, 0.0)]
