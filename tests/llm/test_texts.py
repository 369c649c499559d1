"""Text operators against brute force, round trips and held-out rows.

All texts, credentials and toxic remarks in this file are made up for the tests.
"""

import itertools
import os
import random
import time

import pytest
import sentencepiece
from pyspark.sql import functions as F

from countylake.llm import contamination, language_id, licences, pieces, secret_scan, token_counts, toxicity
from countylake.llm.texts import tokenizer_file

ODD_TEXTS = [None, "", " ", "\n", "a", "▁", "a▁b", "\0x", "🙂 🙂", "é" * 3, "<s> x</s>", "  two  blanks ", "long " * 3000]


def frame(spark, texts, *more):
    rows = [(k, text, *(m[k] for m in more)) for k, text in enumerate(texts)]
    kinds = ["doc_id long", "text string", "lang string"][: 2 + len(more)]
    return spark.createDataFrame(rows, ", ".join(kinds))


# -- benchmark passages ---------------------------------------------------------


def hits_by_brute_force(text, items, size=13):
    words, hit, found = contamination.split_words((text or "").encode()), set(), set()
    for item_id, item in items:
        own = contamination.split_words((item or "").encode())
        length = min(size, len(own))
        for a, b in itertools.product(range(len(own) - length + 1) if own else (), range(len(words) - length + 1)):
            if own[a : a + length] == words[b : b + length]:
                hit |= set(range(b, b + length))
                found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_overlap_equals_brute_force(spark, block_bytes):
    rng = random.Random(1)
    word = lambda: rng.choice(["the", "of", "Ab", "c3", "é"])
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([13, 14, 30, 5, 2, 20])]
    items += [(6, None), (7, "?!"), (2, items[2][1]), (None, "only here once")]
    texts = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(20)]
    texts += [f"x, {items[2][1].upper()}! y", items[0][1][5:], "only HERE once", *ODD_TEXTS]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.benchmark_overlap(frame(spark, texts), benchmark, block_bytes=block_bytes).collect()
    assert len(got) == len(texts)
    for row in got:
        overlap = row.overlap
        assert (overlap.n_words, overlap.n_hit, sorted(overlap["items"])) == hits_by_brute_force(row.text, items)


def test_no_benchmark_and_no_documents(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    some = frame(spark, ["a b"])
    assert contamination.benchmark_overlap(some, nothing).first().overlap.n_hit == 0
    assert contamination.benchmark_overlap(some.limit(0), nothing).count() == 0


# -- licences -------------------------------------------------------------------


def test_licences_by_sentence_and_rule(spark):
    known = licences.SENTENCES
    wrapped = known["mit-grant"].replace("software and", "software\nand") + "\n\n" + known["mit-notice"]
    texts = {
        "Some words\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Text. Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        wrapped: ["MIT"],
        " ".join(known[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")): ["BSD-3-Clause"],
        " ".join(known[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")): ["BSD-2-Clause"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "We like the MIT License.": [],
    }
    rows = frame(spark, [*texts, *ODD_TEXTS]).select("doc_id", licences.licences("text").alias("l")).orderBy("doc_id").collect()
    assert [r.l["names"] for r in rows] == [*texts.values(), *([] for _ in ODD_TEXTS)]


def test_every_sentence_and_rule_is_found_in_its_own_text(spark):
    known, rules = licences.SENTENCES, licences.RULES
    texts = [*(f"{s}\nlicence" for s in known.values()), *(" ".join(known[k] for k in run) for _, run in rules)]
    texts.append("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
                 "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nThis program is distributed")
    rows = frame(spark, texts).select("doc_id", licences.licences("text").alias("l")).orderBy("doc_id").collect()
    assert [k for k, r in zip(known, rows) if k not in r.l.sentences] == []
    assert [name for (name, _), r in zip(rules, rows[len(known) :]) if r.l["names"] != [name]] == []
    assert rows[-1].l["names"] == ["GPL-3.0-or-later"]


def test_licences_of_published_notices(spark):
    bsd = " ".join(licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = {
        f"{bsd}\n * Neither the name of Google Inc. nor the names of its\ncontributors may be used to endorse or promote products derived from\n"
        "this software without specific prior written permission.": ["BSD-3-Clause"],
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software "
        "Foundation; either\nversion 2.1 of the License, or (at your option) any later version.\n": ["LGPL-2.1-or-later"],
        "Tool is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version.": ["AGPL-3.0-or-later"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "The photo is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported license.": ["CC-BY-SA-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "To the extent possible under law, J. Doe has waived all copyright and related or neighboring rights to Maps.": ["CC0-1.0"],
        "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file": ["BSL-1.0"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;": ["GPL-2.0-or-later"],
        "This is not licensed under the MIT License.": [],
        "Ask whether it is released under the MIT License.": [],
    }
    rows = frame(spark, list(texts)).select("doc_id", licences.licences("text").alias("l")).orderBy("doc_id").collect()
    assert [r.l["names"] for r in rows] == list(texts.values())


def test_every_known_sentence_has_a_sign():
    assert all(any(sign in s.lower() for sign in licences.SIGNS) for s in licences.SENTENCES.values() if not s.startswith("Any"))


# -- secrets --------------------------------------------------------------------


def test_secrets_by_form_and_by_tokens(spark):
    digest, uuid = "d41d8cd98f00b204e9800998ECF8427E", "123E4567-e89b-12d3-a456-426614174000"
    texts = {
        'é PassWord = "abc/def+12345"': ["assign:2:27"],
        "token: short": [],
        "token=token: abcdefghijklmnop": [],
        "AKIAABCDEFGHIJKLMN": ["access:0:18"],
        "AKIAABCDEFGHI": [],
        "see 0123456789abcdef0": ["hex:4:21"],
        "key qT7+vX2zLp9RkW4mYc8HdJ3s end": ["random:4:28"],
        f"{digest} {uuid} some_long_identifier_name AnotherLongIdentifierName 12345678901234567890123456": ["hex:77:103"],
    }
    spans = secret_scan.span_list(secret_scan.secrets("text"))
    rows = frame(spark, [*texts, *ODD_TEXTS]).select("doc_id", spans.alias("s")).orderBy("doc_id").collect()
    got = [r.s.split(",") if r.s else [] for r in rows]
    assert got[: len(texts) - 1] == list(texts.values())[:-1] and not any(got[len(texts) :])
    assert not any(span.startswith("random") for span in got[len(texts) - 1])


def test_words_and_digests_do_not_hide_a_random_string():
    encoding = secret_scan.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    key, base64_key = "qT7vX2zLp9RkW4mYc8HdJ3s", "qT7vX2z/Lp9+RkW4mYc8HdJ3sA=="  # made up for the test
    digest, uuid = "d41d8cd98f00b204e9800998ecf8427e", "123e4567-e89b-12d3-a456-426614174000"
    path = "com/documents/shared/download/public/invitation/"
    for before in ("", path, f"{path}{digest}/", f"{path}{uuid}/"):
        for secret in (key, base64_key):
            for after in ("", "/confirm/account"):
                found = secret_scan.find_secrets(before + secret + after, encoding)
                assert [f for f in found if f[2] == "random"] == [(len(before), len(before + secret), "random")]
    assert secret_scan.find_secrets(f"{path}{uuid}/v1beta2/projects", encoding) == []


def test_long_runs_take_time_in_proportion(spark):
    """Runs of separators, blanks and unknown characters that no real text needs, made up to be slow to read."""
    begin = time.monotonic()
    encoding = secret_scan.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    for sign in ("=", "-", "_/", "-="):
        assert secret_scan.find_secrets(sign * 100_000 + "1st", encoding) == []
    coder = pieces.PieceCoder(tokenizer_file("piece_bpe_32k.model"))
    unknown = "\U0001f9ff" * 100_000
    assert coder.decode(coder.encode(unknown)) == unknown
    blanks = "Licensed under the MIT License." + " " * 100_000 + "x" + " \n" * 50_000 + "end"
    found = spark.createDataFrame([(blanks,)], "text string").select(licences.licences("text")["names"]).first()[0]
    assert found == ["MIT"]
    assert time.monotonic() - begin < 30


def test_redaction_leaves_all_else(spark):
    texts = ["a token = abcdefghijklmn, b", None, "", "nothing here"]
    got = [r.text for r in secret_scan.redact(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["a [secret], b", None, "", "nothing here"]


# -- languages ------------------------------------------------------------------

GREEK = "το νερό και η γη του κόσμου"
SAMPLES = {"en": "the water and the earth of this world", "de": "das wasser und die erde dieser welt", "el": GREEK}


def test_languages_of_plain_and_mixed_texts(spark):
    texts, langs = zip(*((text, lang) for lang, text in SAMPLES.items() for _ in range(5)))
    model = language_id.learn_languages(frame(spark, [*texts, None, "x"], [*langs, "en", None]))
    assert model.languages == ["de", "el", "en"]
    mixed = " ".join([SAMPLES["en"]] * 4 + [GREEK] * 2)
    asked = [*SAMPLES.values(), mixed, "123 !?", *ODD_TEXTS]
    rows = frame(spark, asked).select("doc_id", language_id.languages("text", model).alias("l")).orderBy("doc_id").collect()
    assert [r.l.lang for r in rows[:5]] == ["en", "de", "el", "en", "und"]
    assert [s.lang for s in rows[3].l.spans] == ["en", "el"]
    assert all(0 <= r.l.score <= 1 for r in rows) and rows[5].l.lang == rows[6].l.lang == "und"


def test_a_rare_language_is_learnt_from_all_its_texts(spark):
    rare = [f"das wasser und die erde {'x' * k}" for k in range(20)]
    common = [f"the water and the earth {k}" for k in range(3000)] + ["the same again"] * 3000
    rows = frame(spark, [*rare, *common], ["de"] * len(rare) + ["en"] * len(common))
    model, alone = (language_id.learn_languages(r, max_documents=50) for r in (rows, rows.where("lang = 'de'")))
    assert model.languages == ["de", "en"]
    assert (model.runs[:, 0] == alone.runs[:, 0]).all()


def test_best_labels_equal_brute_force():
    import numpy as np

    rng = np.random.default_rng(2)
    for _ in range(30):
        scores = -rng.integers(0, 9, (6, 3, 1)).astype(np.float32)
        labels = language_id.label_words(scores, switch=5.0)[:, 0]
        value = lambda path: sum(scores[k, p, 0] for k, p in enumerate(path)) - 5 * sum(a != b for a, b in zip(path, path[1:]))
        assert value(labels) == max(map(value, itertools.product(range(3), repeat=6)))


# -- toxicity -------------------------------------------------------------------


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    plain = [f"w{k}" for k in range(200)]
    texts, marks = [], []
    for k in range(1200):
        words = rng.choices(plain, k=30)
        if k % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["scoundrel", "rascal"])
        texts.append(" ".join(words))
        marks.append(int(k % 5 == 0))
    documents = frame(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([*enumerate(marks), (0, marks[0]), (1200, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents, labels.where("doc_id < 900 or doc_id >= 1200"))
    scores = [r.s for r in documents.select("doc_id", toxicity.toxicity("text", model).alias("s")).orderBy("doc_id").collect()]
    right = sum((s >= 0.5) == bool(m) for s, m in list(zip(scores, marks))[900:1200])
    assert right >= 290 and all(0 <= s <= 1 for s in scores)
    assert len(model.places) < 2000


# -- vocabulary pieces and token counts -------------------------------------------


def test_pieces_score_as_well_as_any_cut():
    coder = pieces.PieceCoder(tokenizer_file("piece_bpe_32k.model"))
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    known = {model.id_to_piece(k): model.get_score(k) for k in range(model.vocab_size()) if not model.is_byte(k)}

    def best(text):
        scores = [0.0]
        for end in range(1, len(text) + 1):
            scores.append(max(scores[a] + known[text[a:end]] for a in range(end) if text[a:end] in known))
        return scores[-1]

    for word in ("the", "and", "thinking", "water earth", "unhappily so", "être né"):
        assert sum(map(model.get_score, coder.encode(word))) == best("▁" + word.replace(" ", "▁"))


def test_pieces_decode_to_the_text(spark):
    rows = frame(spark, ODD_TEXTS).select("text", pieces.piece_ids("text").alias("ids"))
    got = rows.select("text", pieces.piece_text("ids").alias("again")).collect()
    assert len(got) == len(ODD_TEXTS)
    assert all(r.again == (r.text and r.text.replace("▁", " ")) for r in got)


def test_counts_equal_the_library_and_come_from_the_cache(spark, scratch):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    texts = [*ODD_TEXTS, "One, two.\nThree", "One, two.\nThree"]
    cache = os.path.join(scratch, "token-counts")
    for _ in range(2):
        got = token_counts.count_tokens(frame(spark, texts), cache).orderBy("doc_id").collect()
        assert [r.n_tokens for r in got] == [len(model.encode(t or "")) for t in texts]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(cache)
    assert stored.count() == len({t or "" for t in texts})  # the second run encoded nothing
    assert token_counts.count_tokens(frame(spark, texts).limit(0), cache).count() == 0
