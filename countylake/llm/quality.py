"""Quality rules: measures of a text's form, and how much its n-grams look like trusted text.

Texts are cut into runs of letters and runs of other signs.  Single tokens and pairs of neighbours
are hashed into ``BUCKETS`` buckets.  The buckets' shares among all n-grams of trusted documents
(the target) and of all documents (the raw corpus) give two multinomial
distributions.  A text's score is the mean logarithm of their ratio over its
n-grams, so that long and short texts compare; a text is kept if the score reaches a
fixed threshold.  Texts with too few words or too many repeated ones fail before that.

All steps are column expressions; the counts of the buckets are one aggregation over every
document, and the weights reach the tasks as one array of ``BUCKETS`` numbers.

Edge cases: null is the empty text, which has no words and fails.  Without trusted
documents there is nothing to compare with: all scores are 0 and only the measures decide.
A document is trusted if it is labelled and no label of its id says otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: N-grams added to each bucket, in the trusted documents' share, so that rare ones say little in a corpus of any size.
PRIOR = 10.0
#: Trusted documents that the target is learnt from, chosen by a hash of their id; the raw corpus is always counted whole.
MOST_TRUSTED = 100_000
#: Least mean log ratio of a text that is kept.
LEAST_SCORE = -0.25
LEAST_WORDS = 50
#: Most words, in a hundred, that may stand in repeated windows of three.
MOST_REPEATED = 50

BLANKS = " \t\n\x0b\f\r"
SYMBOL = "[#*$%&|<>]"
WORD_END = r"[\x20\x09-\x0D]+"
TOKEN = r"\p{L}++|[^\p{L}\s]++"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _at(array: Column, index: Column | int) -> Column:
    return F.get(array, index)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that occur at least twice, overlaps counted once."""

    def covered(windows: Column) -> Column:
        """From (hash, position), sorted: equal windows stand side by side."""

        def same(a: Column, b: Column) -> Column:
            equal = a["hash"] == b["hash"]
            for k in range(3):
                equal &= _at(words, a["at"] + k) == _at(words, b["at"] + k)
            return F.coalesce(equal, F.lit(False))

        repeated = F.filter(windows, lambda w, k: same(w, _at(windows, k - 1)) | same(w, _at(windows, k + 1)))
        starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
        # a window adds the words up to the start of the next one, three at most
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(_at(s, k + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b
        ))

    hashes = F.slice(
        F.transform(words, lambda w, k: F.xxhash64(w, _at(words, k + 1), _at(words, k + 2))), 1, F.greatest(F.size(words) - 2, F.lit(0))
    )
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        _let(F.sort_array(F.transform(h, lambda x, k: F.struct(x.alias("hash"), k.alias("at")))), covered)
    ))


def form(text: str | Column = "text") -> Column:
    """A struct of measures: words, their characters, symbols, repeated lines and words, and whether they fail."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    stripped = F.btrim(text, F.lit(BLANKS))
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, WORD_END))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    measures = _let(words, lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")
    ))

    def described(m: Column) -> Column:
        return F.struct(
            m["n"].cast("long").alias("n_words"),
            m["chars"].cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            m["repeated"].cast("long").alias("n_repeat_words"),
            ((m["n"] < LEAST_WORDS) | (100 * m["repeated"].cast("long") > MOST_REPEATED * m["n"].cast("long"))).alias("base_failed"),
        )

    return _let(measures, described)


def buckets(text: str | Column = "text") -> Column:
    """The bucket of every token, and of every pair of neighbouring tokens, in a text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)

    def bucket(*parts: Column) -> Column:
        return F.xxhash64(*parts).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")

    return _let(tokens, lambda t: F.concat(
        F.transform(t, lambda one: bucket(one)),
        F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))), lambda one, k: bucket(_at(t, k), one)),
    ))


def bucket_weights(documents: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> list[float]:
    """The log ratio of each bucket's shares in trusted and in all documents; zeros without trusted ones."""
    ids = trusted.select(F.col(doc_id).alias("id")).where("id is not null").distinct()
    named = ids.orderBy(F.xxhash64("id"), "id").limit(MOST_TRUSTED).withColumn("trusted", F.lit(1))
    # so few ids reach every task, and the texts stay where they are
    marked = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(named), "id", "left")
    counts = marked.select("trusted", F.explode(buckets("text")).alias("bucket")).groupBy("bucket").agg(
        F.count("trusted").alias("target"), F.count("*").alias("raw")
    )
    found = counts.collect()  # a row for each bucket at most
    share = sum(row["target"] for row in found) / max(1, sum(row["raw"] for row in found))
    weights = [0.0] * BUCKETS
    for bucket, target, raw in found if share else ():
        weights[bucket] = math.log((target / share + PRIOR) / (raw + PRIOR))
    return weights


def score(text: str | Column, weights: list[float]) -> Column:
    """The mean weight of a text's n-grams, 0 without any."""
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")  # folded to one constant

    def mean(found: Column) -> Column:
        total = F.aggregate(found, F.lit(0.0), lambda sum_, b: sum_ + _at(table, b))
        return F.when(F.size(found) > 0, total / F.size(found)).otherwise(0.0)

    return _let(buckets(text), mean)
