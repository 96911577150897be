"""Test SimHash against a reference weighted vote, and its search against all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from funnelkit.llm import fingerprints
from funnelkit.llm.fingerprints import (
    find_similar_fingerprints,
    cluster_fingerprints,
    fingerprint_documents,
    cluster_near_duplicates,
)
from funnelkit.llm.runtime import stored
from tests.inspection import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, Writer, make_documents_df, assign_ids


def hamming_distance(first: int, second: int) -> int:
    return ((first ^ second) % 2**64).bit_count()


def test_each_bit_is_weighted_majority_of_word_hashes(spark):
    writer = Writer(0)
    corpus = assign_ids(
        [writer.prose(300), "b A a\ta  " + "long" * 9, None, "", " \n", "x"]
    )
    words = {key: Counter((text or "").lower().split()) for key, text in corpus.items()}
    vocab_df = spark.createDataFrame(
        pa.table({"word": sorted(sum(words.values(), Counter()))})
    )
    term_expr = "xxhash64(word) & ~15L | least(octet_length(word), 15)"
    hashes = dict(vocab_df.selectExpr("word", f"xxhash64({term_expr})").collect())

    def vote(counts: Counter, bit: int) -> int:
        return sum(
            int(16 * min(len(word.encode()), 15) * (1 + math.log(frequency)))
            * (1 if hashes[word] >> bit & 1 else -1)
            for word, frequency in counts.items()
        )

    actual = dict(fingerprint_documents(make_documents_df(spark, corpus)).collect())
    expected = {
        k: sum((vote(c, bit) > 0) << bit for bit in range(64)) for k, c in words.items()
    }
    assert {key: value % 2**64 for key, value in actual.items()} == expected


def test_distance_grows_with_fraction_of_changed_words(spark):
    writer = Writer(1)
    text = writer.prose(50_000)
    versions = [
        text,
        writer.reworded(text, 20),
        writer.reworded(text, 15_000),
        writer.prose(200),
    ]
    actual = fingerprint_documents(
        make_documents_df(spark, dict(enumerate([*versions, *EDGE_CASE_TEXTS])))
    )
    original, *others = [row.fingerprint for row in actual.orderBy("doc_id").collect()]
    light_edit, heavy_edit, unrelated = (
        hamming_distance(original, other) for other in others[:3]
    )
    assert light_edit <= 3 < heavy_edit < unrelated


@pytest.fixture
def clustered(spark):
    rng, hashes = random.Random(0), []
    for size in (150, 5, 2, 1, 1):
        centre = rng.getrandbits(64)
        flips = (rng.sample(range(64), rng.randint(0, 3)) for _ in range(size))
        hashes += [(centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips]
    table = pa.table({"doc_id": range(len(hashes)), "fingerprint": hashes})
    return hashes, spark.createDataFrame(table)


@pytest.mark.parametrize(("radius", "blocks", "bucket_size"), [(3, 6, 8), (5, 7, 256)])
def test_finds_each_pair_within_radius_once(clustered, radius, blocks, bucket_size):
    hashes, fingerprints_df = clustered
    pairs = [
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(hashes)), 2)
    ]
    actual = find_similar_fingerprints(
        fingerprints_df, radius, blocks, bucket_size
    ).collect()
    assert sorted(map(tuple, actual)) == [pair for pair in pairs if pair[2] <= radius]


def test_clusters_are_connected_components_of_similar_fingerprints(clustered):
    hashes, fingerprints_df = clustered
    ids = range(len(hashes))
    pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 3
    ]
    actual = cluster_fingerprints(fingerprints_df).select("doc_id", "class_id")
    assert dict(actual.collect()) == brute_force.components(ids, pairs)


def test_distant_fingerprints_cluster_only_if_texts_are_similar(spark):
    # Synthetic data: reworded copies, and copies with shuffled word order.
    writer, texts = Writer(2), []
    for text in (writer.prose(100) for _ in range(12)):
        shuffled = " ".join(writer.sample(writer.reworded(text, 6).split(), 100))
        texts += [text, shuffled, *(writer.reworded(text, 2) for _ in range(4))]
    corpus = assign_ids([*texts, texts[0], *EDGE_CASE_TEXTS])
    docs = make_documents_df(spark, corpus)
    fingerprints_df = stored(fingerprint_documents(docs))
    hashes = dict(fingerprints_df.collect())
    sets = {key: brute_force.shingles(text) for key, text in corpus.items()}
    distances = {
        (a, b): hamming_distance(hashes[a], hashes[b])
        for a, b in combinations(corpus, 2)
    }
    close = [pair for pair in distances if distances[pair] <= 3]
    candidates = [pair for pair in distances if distances[pair] <= 8]
    verified = [
        (a, b)
        for a, b in candidates
        if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])
    ]
    actual = dict(
        cluster_near_duplicates(docs, fingerprints_df)
        .select("doc_id", "class_id")
        .collect()
    )
    assert actual == brute_force.components(corpus, close + verified)
    assert actual not in [
        brute_force.components(corpus, pairs) for pairs in (close, candidates)
    ]


def test_stored_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    def count_stored_rows(size: int) -> int:
        rng, tables = random.Random(size), []
        flips = (rng.sample(range(63), rng.choice([1, 2, 2])) for _ in range(size))
        data = {
            "doc_id": range(size),
            "fingerprint": [sum(1 << n for n in f) for f in flips],
        }
        with monkeypatch.context() as patch:
            patch.setattr(
                fingerprints,
                "stored",
                lambda df: tables.append(stored(df)) or tables[-1],
            )
            clusters = cluster_fingerprints(
                spark.createDataFrame(pa.table(data)), 4, blocks=5
            )
        assert clusters.filter("class_id = 0").count() == size
        return sum(table.count() for table in tables)

    monkeypatch.setattr(fingerprints, "_BUCKET_SIZE", 1000)
    assert count_stored_rows(800) < 2.3 * count_stored_rows(400)


def test_empty_input_returns_no_rows(spark):
    assert cluster_fingerprints(
        fingerprint_documents(make_documents_df(spark, {}))
    ).isEmpty()


def test_simhash_makes_two_interpreted_passes_over_words(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        get_physical_plan(fingerprints.simhash(docs, ["doc_id"])).count(
            "lambdafunction"
        )
        == 2
    )


@pytest.mark.parametrize("sure_radius", [0, 3])
def test_sure_radius_search_has_few_bucket_collisions(spark, monkeypatch, sure_radius):
    def record_sizes_and_abort(entries, *_):
        sizes.extend(
            row["count"] for row in entries.groupBy("table", "bucket").count().collect()
        )
        raise InterruptedError

    sizes = []
    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    fingerprints_df = docs.selectExpr("doc_id", "xxhash64(text) AS fingerprint")
    monkeypatch.setattr(fingerprints, "_links", record_sizes_and_abort)
    with pytest.raises(InterruptedError):
        cluster_near_duplicates(docs, fingerprints_df, sure_radius=sure_radius)
    assert sum(math.comb(size, 2) for size in sizes) < 2000


def test_clustering_handles_blank_texts_and_null_or_duplicate_ids(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (None, "x"),
        (4, "a"),
        (4, "b c"),
        (5, "  C\r\nb "),
    ]
    docs = spark.createDataFrame(pa.table([*map(list, zip(*rows))], ["doc_id", "text"]))
    result = cluster_near_duplicates(docs, stored(fingerprint_documents(docs)))
    actual = sorted(
        (row.doc_id, row.fingerprint == 0, row.class_id) for row in result.collect()
    )
    assert actual == [
        (1, True, 1),
        (2, True, 1),
        (3, True, 1),
        (4, False, 4),
        (5, False, 4),
    ]
