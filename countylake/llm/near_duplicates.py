"""Near-duplicate detection: MinHash bands propose pairs, odd sketches sift them, full sets decide.

A document is the set of its distinct five-word shingles.  Documents whose sets
have a Jaccard similarity of at least ``threshold`` are linked, and every
document gets the smallest id it can reach over links.

1. One pass computes, per text, the number of shingles, a digest of the set,
   ``BANDS * ROWS`` MinHash samples folded into band keys, and an *odd sketch*:
   a bitmap in which each sample flips one bit.  The population count of the XOR of two
   sketches estimates how many samples differ, precisely so for similar sets.
2. Copies (equal set digests) collapse to one representative.
3. In every band bucket each representative is paired with the bucket's
   smallest one: as many pairs as members, however large the bucket.
   Sketches drop hopeless pairs and full shingle sets decide the rest.
4. Buckets of three or more that these links do not join into one component
   are searched completely: their members are dealt into chunks, two chunks
   meet in one task, and the task returns only links that join components.
   Chunks that one component fills never meet each other, so a large group
   that is already joined costs time in proportion to its size.

With 25 bands of 5 samples, two sets at the threshold share no band with a
probability of 4 in 10 million.

Edge cases: a text without words has an empty set and links with nothing, not
even another empty one.  Rows without an id stay alone and are kept.  Rows
that repeat an id get a result each; if their texts differ, the id links what either links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.llm.texts import WordHashes, mixed, per_text, stored
from countylake.operators.graph import connected_components

SHINGLE = 5
BANDS, ROWS = 25, 5
SKETCH_WORDS = 8  # of 64 bits
CHUNK = 400  # members of a bucket that one task holds from each side
#: A pair is dropped without a look at its full sets only if its estimate lies this far below the threshold
#: (five standard deviations of the estimate).
SLACK = 0.17

_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_hashes(text: bytes | None, hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text.

    Words are what ASCII white space separates, ASCII letters in lower case.
    A text of fewer than ``size`` words is one shingle as a whole.
    """
    words = hashes.of((text or b"").lower().split())
    if not len(words):
        return words
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k])
    return np.unique(joined)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``BANDS * ROWS`` hash functions over a set."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        part = shingles[None, start : start + 512] * _SEEDS[:, None]
        part ^= part >> np.uint64(32)
        np.minimum(least, part.min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Flip one bit for each (position, sample) pair; returned as signed 64-bit words."""
    place = mixed(samples + _SEEDS) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(place.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signature():
    hashes = WordHashes()
    band = np.arange(BANDS, dtype=np.uint64)

    def of(text: bytes | None):
        shingles = shingle_hashes(text, hashes)
        if not len(shingles):
            return 0, None, None, None
        samples = minhashes(shingles)
        keys = band.copy()
        for row in range(ROWS):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + samples[row::ROWS])
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        return len(shingles), digest, keys.view(np.int64), odd_sketch(samples)

    return of


def _shingle_set():
    hashes = WordHashes()
    return lambda text: (shingle_hashes(text, hashes).view(np.int64),)


def _differing_bits(a: str, b: str) -> Column:
    bits = [F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_WORDS)]
    return sum(bits[1:], bits[0])


def most_differing_bits(threshold: float, slack: float = SLACK) -> int:
    """The XOR population count that a similarity of ``threshold - slack`` leads one to expect."""
    size = 64 * SKETCH_WORDS
    differing = 2 * BANDS * ROWS * (1 - max(0.0, threshold - slack))
    return int(np.ceil(size / 2 * (1 - (1 - 2 / size) ** differing)))


def _similar(common, size_a, size_b, percent: int):
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""
    return 100 * common >= percent * (size_a + size_b - common)


def _links_in_blocks(percent: int, most_bits: int):
    """A function of one block of bucket members that returns links joining their components."""

    def links(block: pa.Table) -> pa.Table:
        ids = block["doc"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        _, part = np.unique(block["component"].to_numpy()[order], return_inverse=True)
        sketches = np.stack([np.asarray(s, np.int64) for s in block["sketch"].to_pylist()])[order].view(np.uint64)
        column = block["shingles"].combine_chunks()
        values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        sets = [values[offsets[k] : offsets[k + 1]] for k in order]
        sizes = np.array([len(s) for s in sets])
        out: list[tuple[int, int]] = []
        for k in range(1, len(ids)):
            near = np.bitwise_count(sketches[:k] ^ sketches[k]).sum(axis=1) <= most_bits
            near &= 100 * np.minimum(sizes[:k], sizes[k]) >= percent * np.maximum(sizes[:k], sizes[k])
            for other in np.flatnonzero(near & (part[:k] != part[k])):
                if part[other] == part[k]:  # joined meanwhile
                    continue
                common = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                if _similar(common, sizes[k], sizes[other], percent):
                    out.append((ids[k], ids[other]))
                    part[part == part[other]] = part[k]
        a, b = zip(*out) if out else ((), ())
        return pa.table({"src": pa.array(a, pa.int64()), "dst": pa.array(b, pa.int64())})

    return links


def _unjoined_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of buckets that hold several components into blocks of two chunks.

    ``members``: bucket, doc, component.  Members of a bucket's largest component are its core.
    Each block pairs a chunk of the rest with a chunk of the core or of the rest.
    """
    parts = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("print")
    )
    buckets = (
        parts.groupBy("bucket")
        .agg(
            F.max(F.struct("n", "component")).alias("core"),
            F.sum("n").alias("n"),
            F.count("*").alias("components"),
            F.sum("print").alias("print"),
        )
        .where("n >= 3 and components >= 2")
        # bands often hold the same members: one bucket of each such set is enough
        .groupBy("n", "print")
        .agg(F.min(F.struct("bucket", "core")).alias("b"))
        .select(
            "b.bucket",
            F.col("b.core.component").alias("core"),
            F.ceil(F.col("b.core.n") / CHUNK).cast("int").alias("cores"),
            F.ceil((F.col("n") - F.col("b.core.n")) / CHUNK).cast("int").alias("rests"),
        )
    )
    in_core = F.col("component") == F.col("core")
    chunk = F.pmod(F.xxhash64("doc"), F.when(in_core, F.col("cores")).otherwise(F.col("rests"))).cast("int")
    with_cores = F.transform(F.sequence(F.lit(0), F.col("cores") - 1), lambda c: F.struct(c.alias("a"), F.col("chunk").alias("b")))
    with_rests = F.transform(
        F.sequence(F.lit(0), F.col("rests") - 1),
        lambda r: F.struct((-1 - F.least(r, F.col("chunk"))).alias("a"), F.greatest(r, F.col("chunk")).alias("b")),
    )
    of_core = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: F.struct(F.col("chunk").alias("a"), r.alias("b")))
    return (
        members.join(buckets, "bucket")
        .withColumn("chunk", chunk)
        .withColumn(
            "block",
            F.explode(
                F.when(in_core, of_core)
                .when(F.col("rests") > 1, F.concat(with_cores, with_rests))
                .otherwise(with_cores)
            ),
        )
        .select("bucket", "block", "doc", "component")
    )


def _components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select(
        F.col("node").alias("doc"), F.col("component").alias("component")
    )


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links of at least
    ``threshold`` (rounded to whole hundredths); ``kept`` marks the document that bears it.
    """
    percent = round(100 * threshold)
    most_bits = most_differing_bits(threshold)
    fields = {"n": "long", "digest": "binary", "bands": "array<long>", "sketch": "array<long>"}
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    signatures = stored(
        texts.select("doc", per_text(fields, _signature)("text").alias("s")).select("doc", "s.*"), "signatures"
    )

    named = signatures.where("doc is not null and digest is not null")
    first = stored(
        named.groupBy("digest").agg(F.min(F.struct("doc", "n", "bands", "sketch")).alias("f")).select("digest", "f.*"),
        "representatives",
    )

    banded = first.select("doc", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("doc").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(buckets, "bucket").select("bucket", "doc", "hub", "members"), "buckets")

    sized = first.select("doc", "n", "sketch")
    pairs = (
        members.where("doc <> hub").select("doc", "hub").distinct().alias("p")
        .join(sized.alias("a"), F.col("p.doc") == F.col("a.doc"))
        .join(sized.alias("b"), F.col("p.hub") == F.col("b.doc"))
        .where(100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
        .where(_differing_bits("a", "b") <= most_bits)
        .select("p.doc", "p.hub")
    )
    pairs = stored(pairs, "pairs")
    large = members.where("members > 2").select("doc")
    wanted = pairs.select("doc").union(pairs.select(F.col("hub").alias("doc"))).union(large).distinct()
    sets = stored(
        texts.join(wanted, "doc", "left_semi")
        .select("doc", per_text({"shingles": "array<long>"}, _shingle_set)("text")["shingles"].alias("shingles")),
        "shingles",
    )
    a, b = sets.alias("a"), sets.alias("b")
    common = F.size(F.array_intersect("a.shingles", "b.shingles"))
    links = stored(
        pairs.alias("p").join(a, F.col("p.doc") == F.col("a.doc"))
        .join(b, F.col("p.hub") == F.col("b.doc"))
        .where(_similar(common, F.size("a.shingles"), F.size("b.shingles"), percent))
        .select(F.col("a.doc").alias("src"), F.col("b.doc").alias("dst")),
        "links",
    )

    joined = _components(links)
    unjoined = _unjoined_blocks(
        members.where("members > 2").select("bucket", "doc").join(joined, "doc", "left")
        .select("bucket", "doc", F.coalesce("component", "doc").alias("component"))
    )
    more = stored(
        unjoined.join(first.select("doc", "sketch"), "doc").join(sets, "doc")
        .groupBy("bucket", "block")
        .applyInArrow(_links_in_blocks(percent, most_bits), "src long, dst long"),
        "more-links",
    )
    if not more.isEmpty():
        joined = _components(links.union(more))

    return (
        signatures.select("doc", "n", "digest")
        .join(first.select("digest", F.col("doc").alias("first")), "digest", "left")
        .join(joined.withColumnRenamed("doc", "first"), "first", "left")
        .select(
            F.col("doc").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "first", "doc").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
