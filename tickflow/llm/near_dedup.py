"""Near-duplicate documents by weighted min-wise samples over TF-IDF shingles.

Each text becomes a vector of five-word shingles weighted by TF-IDF.  Improved
consistent weighted sampling draws samples from it that agree between two texts as
often as their weighted Jaccard similarity says.  Texts that share all samples of a
band meet in a bucket.  A bucket of ``n`` texts first yields a maximum spanning forest
of its likely pairs, at most ``n - 1`` of them, which are verified by their exact
weighted Jaccard similarity.  That joins most near copies at little cost, but samples
only estimate: a text may have been paired with the wrong partner.  So every likely
pair that is still in different groups is then compared exactly as well, and connected
pairs form the classes.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import land
from ..tables import load
from .components import connected_components
from .grouping import each_group
from .words import PLAIN, split_words, text_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 4
SAMPLES = BANDS * BAND_SAMPLES
# Shingles are counted in this many hashed features; see document_weights.
FEATURE_BITS = 17
COMMON_SHARE = 0.02
COMMON_WEIGHT = 0.75
# Larger buckets are compared in parts of about this size.
PART_ROWS = 2048
DRAW_BITS = 14
BLOCK_SHINGLES = 2048


def shingles(texts: list[str]) -> list[np.ndarray]:
    """Shingle hashes of each text in order; a text of fewer words is one shingle."""
    words = split_words([t.lower() for t in texts], PLAIN)
    names = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.vocabulary), np.uint64, len(words.vocabulary))
    hashes = names[words.codes] if words.codes.size else np.zeros(0, np.uint64)
    hashes = np.append(hashes, np.zeros(SHINGLE_WORDS, np.uint64))
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                        0x85EBCA77C2B2AE63], np.uint64)
    size = hashes.size - SHINGLE_WORDS + 1
    mixed = np.zeros(size, np.uint64)
    for k, factor in enumerate(factors):
        mixed += (hashes[k:k + size] ^ hashes[k:k + size] >> np.uint64(29)) * factor
    mixed = (mixed ^ mixed >> np.uint64(32)) * factors[0]
    found = []
    for a, b in zip(words.rows, words.rows[1:]):
        if 0 < b - a < SHINGLE_WORDS:
            found.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())], np.uint64))
        else:
            found.append(mixed[a:max(a, b - SHINGLE_WORDS + 1)])
    return found


def features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def document_weights(docs: DataFrame) -> np.ndarray:
    """Inverse-document-frequency weight of every hashed feature, counted over all documents.

    Weight 1 holds up to a share of ``COMMON_SHARE`` of all documents.  It then falls
    with the logarithm of the share, and no further than ``COMMON_WEIGHT``: in a large
    group of near copies the shared text is common by nature and must still count.
    """

    def count(batches):
        for batch in batches:
            for _, group in text_groups(batch.column("text").to_pylist()):
                totals = np.zeros(1 << FEATURE_BITS, np.int64)
                for hashes in shingles(group):
                    totals[np.unique(features(hashes))] += 1
                seen = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["feature", "n"])

    n_docs = docs.count()
    totals = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    weights = np.ones(1 << FEATURE_BITS)
    for row in totals.where(F.col("n") > COMMON_SHARE * n_docs).collect():
        fall = math.log(n_docs / row["n"]) / -math.log(COMMON_SHARE)
        weights[row["feature"]] = COMMON_WEIGHT + (1 - COMMON_WEIGHT) * max(0.0, fall)
    return weights


def vectors(texts: list[str], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """TF-IDF vector of each text: sorted shingle hashes and their weights."""
    found = []
    for hashes in shingles(texts):
        distinct, counts = np.unique(hashes, return_counts=True)
        found.append((distinct, (1 + np.log(counts)) * weights[features(distinct)]))
    return found


@lru_cache(maxsize=1)
def draws():
    """Random draws of the sampling scheme, shared by all texts: r and c from Gamma(2, 1), beta uniform."""
    rng = np.random.default_rng(20240607)
    shape = (SAMPLES, 1 << DRAW_BITS)
    r, c = rng.gamma(2, 1, shape), rng.gamma(2, 1, shape)
    beta = rng.random(shape)
    factors = rng.integers(1, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
    return r.astype("f4"), np.log(c).astype("f4"), beta.astype("f4"), (np.log(c) - r * (1 - beta)).astype("f4"), factors


def weighted_samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 32-bit sample per draw: the shingle and level that come first under it."""
    r, log_c, beta, plain, factors = draws()
    rows = (np.arange(SAMPLES, dtype=np.int64) << DRAW_BITS)[:, None]
    lowest, samples = np.full(SAMPLES, np.inf, "f4"), np.zeros(SAMPLES, np.uint64)
    for start in range(0, hashes.size, BLOCK_SHINGLES):
        some, strength = hashes[start:start + BLOCK_SHINGLES], weights[start:start + BLOCK_SHINGLES]
        at = (factors[:, None] * some >> np.uint64(64 - DRAW_BITS)).astype(np.int64) + rows
        order = plain.take(at)  # the general form below, for weight 1
        levels = np.zeros(1, "f4")
        heavy = np.flatnonzero(strength != 1)
        if heavy.size:
            at = at[:, heavy]
            scale, shift = r.take(at), beta.take(at)
            levels = np.floor(np.log(strength[heavy]).astype("f4") / scale + shift)
            order[:, heavy] = log_c.take(at) - scale * (levels - shift + 1)
        first = order.argmin(axis=1)
        value = order[np.arange(SAMPLES), first]
        picked = some[first]
        if heavy.size:
            place = np.minimum(np.searchsorted(heavy, first), heavy.size - 1)
            level = np.where(heavy[place] == first, levels[np.arange(SAMPLES), place], 0)
            picked = picked + level.astype(np.int64).astype(np.uint64)
        lower = value < lowest
        lowest[lower], samples[lower] = value[lower], picked[lower]
    return (samples * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)).astype(np.uint32)


def sample_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, digest, samples, bands`` of every text with at least one word."""

    def sample(batches):
        for batch in batches:
            ids, digests, samples, bands = [], [], [], []
            for first, group in text_groups(batch.column("text").to_pylist()):
                for row, (hashes, strength) in enumerate(vectors(group, weights), first):
                    if hashes.size:
                        found = weighted_samples(hashes, strength)
                        ids.append(row)
                        digests.append(xxhash.xxh3_128_digest(hashes.tobytes() + strength.tobytes()))
                        samples.append(found.tobytes())
                        bands.append([xxhash.xxh3_64_intdigest(part.tobytes(), seed=band) - (1 << 63)
                                      for band, part in enumerate(found.reshape(BANDS, BAND_SAMPLES))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(digests, pa.binary()),
                 pa.array(samples, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "digest", "samples", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sample, f"doc_id {id_type}, digest binary, samples binary, bands array<long>")


def likely_share(similarity: float) -> float:
    """Share of agreeing samples that nearly all pairs at ``similarity`` reach."""
    return similarity - 3.5 * math.sqrt(similarity * (1 - similarity) / SAMPLES)


def spanning_forest(samples: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of rows that join as many rows as all pairs agreeing in a share of at least ``least`` would.

    Prim's algorithm: the row that agrees most with any row already joined comes next.
    """
    size = len(samples)
    left = np.arange(1, size)
    best, partner = np.full(size - 1, -1.0), np.zeros(size - 1, np.int64)
    newest, pairs = 0, []
    while left.size:
        agree = (samples[left] == samples[newest]).mean(axis=1)
        closer = agree > best
        best[closer], partner[closer] = agree[closer], newest
        at = int(best.argmax())
        if best[at] >= least:
            pairs.append((int(partner[at]), int(left[at])))
        newest = left[at]
        others = np.arange(left.size) != at
        left, best, partner = left[others], best[others], partner[others]
    return pairs


def candidate_pairs(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``a, b`` (a < b) of different texts that the samples call likely, from ``doc_id, samples, bands``.

    Buckets over ``PART_ROWS`` texts are dealt into random parts, another deal in every
    band, and all their texts are also paired with one common text.  Pairs across parts
    are left to ``remaining_links``.
    """
    keys = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS)
    rows = (keys.join(shared, ["band", "key"]).join(texts.select("doc_id", "samples"), "doc_id")
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "band"), parts))
            .repartition("band", "key", "part").sortWithinPartitions("band", "key", "part"))
    least = likely_share(similarity)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def bucket_pairs(bucket: pa.Table):
        ids = bucket.column("doc_id").to_numpy()
        samples = np.frombuffer(b"".join(bucket.column("samples").to_pylist()), np.uint32).reshape(-1, SAMPLES)
        band, hub = bucket.column("band")[0].as_py(), bucket.column("hub")[0].as_py()
        if len(ids) > 2:  # each band judges by other samples, so a misjudgement does not repeat in all of them
            judges = np.random.default_rng(band).permutation(SAMPLES)[:SAMPLES // 2]
            pairs = spanning_forest(samples[:, judges], least - 0.05)
        else:
            pairs = spanning_forest(samples, least)
        found = [(ids[i], ids[j]) for i, j in pairs]
        if bucket.column("n")[0].as_py() > PART_ROWS:
            found += [(hub, i) for i in ids if i != hub]
        return found

    def pair_up(batches):
        yield from map(to_batch, each_group(batches, ["band", "key", "part"], bucket_pairs))

    def to_batch(found):
        pairs = np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    columns = rows.select("doc_id", "samples", F.col("band").cast("long").alias("band"), "key", "part", "n", "hub")
    return columns.mapInArrow(pair_up, "a long, b long").distinct().select(
        F.col("a").cast(id_type).alias("a"), F.col("b").cast(id_type).alias("b"))


def weighted_jaccard(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    both = np.minimum(one[1][i], other[1][j]).sum()
    either = one[1].sum() + other[1].sum() - both
    return float(both / either) if either else 0.0


def verify_pairs(pairs: DataFrame, docs: DataFrame, weights: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose whole texts reach ``similarity``."""
    texts = docs.select("doc_id", "text")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))

    def verify(batches):
        for batch in batches:
            alike = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                alike.append(weighted_jaccard(*vectors([a.as_py(), b.as_py()], weights)) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return both.mapInArrow(verify, pairs.schema)


def open_pairs(block: pa.Table, least: float) -> np.ndarray:
    """Square matrix, upper half: likely pairs of rows in different groups that this block has to compare.

    A pair belongs to the first band in which it meets, and there to the block of its two parts.
    """
    samples = np.frombuffer(b"".join(block.column("samples").to_pylist()), np.uint32).reshape(-1, SAMPLES)
    bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    group, part = block.column("group").to_numpy(), block.column("part").to_numpy()
    band, low, high = (block.column(c)[0].as_py() for c in ("band", "low", "high"))
    agree = np.zeros((len(group), len(group)), np.uint8)
    for column in samples.T:
        agree += column[:, None] == column
    likely = np.triu((agree >= least * SAMPLES) & (group[:, None] != group), 1)
    if low != high:
        likely &= part[:, None] != part
    i, j = np.nonzero(likely)
    for first in range(0, i.size, 100_000):
        a, b = i[first:first + 100_000], j[first:first + 100_000]
        likely[a, b] = (bands[a] == bands[b]).argmax(axis=1) == band
    return likely


def exact_links(likely: np.ndarray, group: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]],
                similarity: float) -> list[tuple[int, int]]:
    """Pairs of rows that join the same groups as all ``likely`` pairs whose vectors reach ``similarity``."""
    group, links = group.copy(), []
    sizes = [hashes.size for hashes, _ in found]
    names, codes = np.unique(np.concatenate([hashes for hashes, _ in found]), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    totals = np.array([weights.sum() for _, weights in found])
    mine = np.zeros(names.size)
    for row in np.flatnonzero(likely.any(axis=1)):
        others = np.flatnonzero(likely[row] & (group != group[row]))
        mine[codes[row]] = found[row][1]
        for first in range(0, others.size, 256):
            some = others[first:first + 256]
            starts = np.cumsum([0, *(sizes[i] for i in some[:-1])])
            smaller = np.minimum(mine[np.concatenate([codes[i] for i in some])], np.concatenate([found[i][1] for i in some]))
            both = np.add.reduceat(smaller, starts)
            for other in some[both >= similarity * (totals[row] + totals[some] - both)]:
                if group[other] != group[row]:
                    links.append((row, other))
                    group[group == group[other]] = group[row]
        mine[codes[row]] = 0
    return links


def remaining_links(texts: DataFrame, links: DataFrame, docs: DataFrame, weights: np.ndarray,
                    similarity: float = SIMILARITY) -> DataFrame:
    """``a, b`` of similar texts that meet in a bucket but that ``links`` leave in different groups.

    Samples tell which texts of a bucket have a likely partner in another group; only
    their texts are fetched to compare every such pair.  Buckets over ``PART_ROWS`` texts are
    compared part by part, every pair of parts in a block of its own.
    """
    groups = connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("group"))
    grouped = land(texts.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id").cast("long")), "groups")
    keys = grouped.select("doc_id", "group", F.posexplode("bands").alias("band", "key"))
    # The only pair of a bucket of two has been judged already.
    mixed = (keys.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("group").alias("one"), F.max("group").alias("other"))
             .where("n > 2 and one != other").select("band", "key", F.ceil(F.col("n") / PART_ROWS).alias("parts")))
    block = ["band", "key", "low", "high"]
    rows = (keys.drop("group").join(mixed, ["band", "key"]).join(grouped, "doc_id")
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "band"), "parts"))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("doc_id", "group", "samples", "bands", F.col("band").cast("long").alias("band"), "key", "part",
                    F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")))
    least = likely_share(similarity)

    def still_open(table: pa.Table) -> list[pa.Table]:
        likely = open_pairs(table, least)
        return [table.filter(pa.array(likely.any(axis=0) | likely.any(axis=1)))]

    def choose(batches):
        for tables in each_group(batches, block, still_open):
            if tables:
                yield from pa.concat_tables(tables).to_batches()

    def compare(table: pa.Table) -> list[tuple]:
        ids, group = table.column("doc_id").to_numpy(), table.column("group").to_numpy()
        found = [v for _, some in text_groups(table.column("text").to_pylist()) for v in vectors(some, weights)]
        return [(ids[i], ids[j]) for i, j in exact_links(open_pairs(table, least), group, found, similarity)]

    def link(batches):
        for pairs in each_group(batches, block, compare):
            pairs = np.sort(np.array(pairs, np.int64).reshape(-1, 2), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    chosen = land(rows.repartition(*block).sortWithinPartitions(*block).mapInArrow(choose, rows.schema), "open")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    whole = chosen.join(docs.select("doc_id", "text"), "doc_id").repartition(*block).sortWithinPartitions(*block)
    return whole.mapInArrow(link, "a long, b long").distinct().select(
        F.col("a").cast(id_type).alias("a"), F.col("b").cast(id_type).alias("b"))


def near_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts in ``docs`` (integer ``doc_id``, ``text``).

    Returns ``doc_id, class_id, class_size, kept`` for every document.  ``class_id`` is
    the smallest ``doc_id`` in the class, and that document is the one kept.  Words
    compare in lower case.  Null texts and texts without a word are classes of their
    own.  A row repeated with the same id is one document.  Other columns are dropped,
    and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    weights = document_weights(docs)
    sampled = land(sample_documents(docs, weights).dropDuplicates(["doc_id"]), "samples")
    same = sampled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    members = land(sampled.select("doc_id", "digest").join(same, "digest").select("doc_id", "first_id"), "same-vectors")
    texts = sampled.join(members.where("doc_id = first_id"), "doc_id").select("doc_id", "samples", "bands")
    pairs = land(candidate_pairs(texts, similarity), "candidates")
    links = land(verify_pairs(pairs, docs, weights, similarity), "verified")
    rest = land(remaining_links(texts, links, docs, weights, similarity), "remaining")
    found = connected_components(links.union(rest))
    classes = (docs.select("doc_id").distinct().join(members, "doc_id", "left")
               .withColumn("first_id", F.coalesce("first_id", "doc_id"))
               .join(found.select(F.col("id").alias("first_id"), "component"), "first_id", "left")
               .select("doc_id", F.coalesce("component", "first_id").alias("class_id")))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select(
        "doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_classes(load(spark, tables_dir, "documents"))
