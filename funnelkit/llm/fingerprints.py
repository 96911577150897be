"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku et al., 2007).

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import typed_literal
from funnelkit.llm.components import connected_components
from funnelkit.llm.corpus import text_or_empty, get_unique_texts
from funnelkit.llm.runtime import stored
from funnelkit.llm.skew import SALT_MASK, join_salted_groups, salted, collect_salt_mask
from funnelkit.operators.joins import broadcast_if_small
from funnelkit.operators.records import union_by_name

BITS = 64
# A term is a word hash whose low bits store the word's byte length, capped at this value.
_MAX_WORD_LENGTH = 15
# Three rounds of the default tables fix 56 bits, leaving at most 256 fingerprints per bucket.
_MAX_TABLES = 10_000
_BUCKET_SIZE = 256
# A large radius fixes few bits per table, so splitting a bucket only pays off above about this size.
_WIDE_BUCKET_SIZE = 8192
_SHINGLE_WORDS = 5
_PAIR_COLUMNS = ["first", "second"]
_BUCKET_KEYS = ["table", "bucket"]

# Spark interprets lambdas, so these do only what the code-generated steps downstream cannot.
_SORTED_TERMS = f"""sort_array(transform(
    words,
    word -> xxhash64(word) & ~{_MAX_WORD_LENGTH}L | least(octet_length(word), {_MAX_WORD_LENGTH})))"""
_RUN_ENDS = "array_remove(transform(terms, (term, i) -> if(term = get(terms, i + 1), -1, i)), -1)"
# Index each word separately, because a slice inside a lambda copies the whole text on every call.
_SHINGLE = ", ".join(f"get(words, i + {offset})" for offset in range(_SHINGLE_WORDS))
_SHINGLES = f"""array_distinct(transform(
    sequence(0, greatest(size(words) - {_SHINGLE_WORDS}, 0)), i -> xxhash64({_SHINGLE})))"""


def _words() -> Column:
    return F.split(F.regexp_replace(F.lower(text_or_empty()), r"[\x09-\x0D]", " "), " ")


def simhash(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, which must be unique per row, and a 64-bit ``fingerprint`` of the full ``text``.

    Each distinct lowercased word votes for the bits set in its hash and against the rest. Its
    weight is its length, a proxy for rarity, times one plus the log of its term frequency, so a
    fingerprint is independent of other documents. Ties, as in a text with no words, resolve to 0.
    """
    tf_weight_sql = "if(uses = 1, 1, 1 + ln(uses))"
    weighted_terms = (
        texts.select(*keys, _words().alias("words"))
        .selectExpr(*keys, f"{_SORTED_TERMS} AS terms")
        .selectExpr(*keys, "terms", f"{_RUN_ENDS} AS run_ends")
        .selectExpr("*", "posexplode_outer(run_ends) AS (run_number, run_end)")
        .selectExpr(
            *keys,
            "terms[run_end] AS term",
            "run_end - coalesce(get(run_ends, run_number - 1), -1) AS uses",
        )
        .selectExpr(
            *keys,
            "xxhash64(term) AS bits",
            # Integer weights make the sum order-independent. Empty words have zero weight.
            f"coalesce(bigint(16 * (term & {_MAX_WORD_LENGTH}) * {tf_weight_sql}), 0) AS weight",
        )
    )
    fingerprint_sql = " | ".join(
        f"shiftleft(bigint(2 * sum(weight & shiftright(shiftleft(bits, {BITS - 1 - bit}), 63))"
        f" > sum(weight)), {bit})"
        for bit in range(BITS)
    )
    return weighted_terms.groupBy(*keys).agg(
        F.expr(fingerprint_sql).alias("fingerprint")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the :func:`simhash` of each distinct, non-null ``doc_id``."""
    return simhash(get_unique_texts(docs), ["doc_id"])


def simhash_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - F.bit_count(first.bitwiseXOR(second)) / BITS


class _LshTable(NamedTuple):
    """An LSH table keyed on the bits in ``mask``, instead of permuting those bits to the front.

    A pair is emitted only by the first table it collides in, so it must differ in every ``skipped`` block.
    """

    mask: int
    skipped: tuple[int, ...]

    def refined(self, blocks: int, radius: int) -> Iterator[_LshTable]:
        """Yield child tables that also key on all but ``radius`` blocks of the unmasked bits."""
        # The highest bit is negative, as in a signed 64-bit integer.
        bit_values = [*(1 << bit for bit in range(BITS - 1)), -(1 << (BITS - 1))]
        free_bits = [value for value in bit_values if not value & self.mask]
        masks = [sum(free_bits[block::blocks]) for block in range(blocks)]
        for key_blocks in combinations(range(blocks), blocks - radius):
            skipped = [
                masks[block]
                for block in range(key_blocks[-1])
                if block not in key_blocks
            ]
            mask = self.mask + sum(masks[block] for block in key_blocks)
            yield _LshTable(mask, (*self.skipped, *skipped))


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    bucket_size: int = _BUCKET_SIZE,
) -> DataFrame:
    """Return each fingerprint pair within Hamming distance ``radius`` once, as ``first`` < ``second``.

    The bits are split into ``blocks``, and a matching pair differs in at most ``radius`` of them.
    One table is built per combination of matching blocks. Buckets larger than ``bucket_size`` are
    split recursively on their remaining bits, so no pair is missed. The pair count is quadratic in
    cluster size; to cluster a corpus without listing all pairs, use :func:`cluster_fingerprints`.
    """
    entries, tables = _build_bounded_buckets(fingerprints, radius, blocks, bucket_size)
    singletons = entries.withColumns(
        {"root": F.col("fingerprint"), "rests": F.lit(False)}
    )
    return _find_cross_cluster_pairs(singletons, tables, radius)


def _build_bounded_buckets(
    fingerprints: DataFrame, radius: int, blocks: int, bucket_size: int
) -> tuple[DataFrame, list[_LshTable]]:
    """Return bucket entries in which all pairs within ``radius`` collide, and the last round's tables."""
    if not 0 <= radius < blocks:
        raise ValueError("there must be more blocks than the radius")
    pending = (
        fingerprints.select("fingerprint", F.lit(0).alias("parent")).dropna().distinct()
    )
    tables = list(_LshTable(0, ()).refined(blocks, radius))
    fan_out, completed = len(tables), []
    while True:
        is_last_round = fan_out == 1 or len(tables) * fan_out > _MAX_TABLES
        is_leaf = F.lit(is_last_round) | (F.col("size") <= bucket_size)
        entries = _find_colliding_buckets(pending, tables, fan_out)
        # Offset the table ids to keep them unique across rounds.
        completed.append(
            entries.filter(is_leaf).withColumn("table", F.col("table") + len(tables))
        )
        pending = entries.filter(~is_leaf).selectExpr("fingerprint", "table AS parent")
        if pending.isEmpty():
            return union_by_name(completed), tables
        tables = [child for table in tables for child in table.refined(blocks, radius)]


def _find_colliding_buckets(
    fingerprints: DataFrame, tables: Sequence[_LshTable], fan_out: int
) -> DataFrame:
    """Bucket fingerprints in the child tables of their ``parent`` and drop singleton buckets."""
    masks, skipped = map(list, zip(*tables))
    first_child = F.col("parent") * fan_out
    table = F.col("table")
    entries = fingerprints.select(
        "fingerprint",
        F.explode(F.sequence(first_child, first_child + fan_out - 1)).alias("table"),
    ).withColumn(
        "bucket",
        typed_literal(masks, "array<long>")[table].bitwiseAND(F.col("fingerprint")),
    )
    entries = salted(entries, "fingerprint")
    bucket_sizes = entries.groupBy(_BUCKET_KEYS).agg(
        F.count("*").alias("size"), collect_salt_mask()
    )
    collisions = join_salted_groups(
        entries, bucket_sizes.filter("size > 1"), _BUCKET_KEYS
    )
    return stored(
        collisions.withColumn(
            "skipped", typed_literal(skipped, "array<array<long>>")[table]
        )
    )


def _find_cross_cluster_pairs(
    entries: DataFrame, tables: Sequence[_LshTable], radius: int
) -> DataFrame:
    """Return pairs within ``radius`` that have different ``root`` values.

    Entries flagged ``rests`` appear only on the right side of the self-join.
    """
    # Use one predicate per block, because a lambda would disable codegen for the join.
    block_predicates = [
        f"(((own ^ fingerprint) & get(skipped, {block})) = 0) IS NOT TRUE"
        for block in range(max(len(table.skipped) for table in tables))
    ]
    probes = entries.filter("NOT rests").selectExpr(
        *_BUCKET_KEYS, "skipped", "fingerprint AS own", "root AS own_root"
    )
    return (
        probes.join(
            entries.select(*_BUCKET_KEYS, "fingerprint", "root", "rests"), _BUCKET_KEYS
        )
        .filter(f"bit_count(own ^ fingerprint) <= {radius}")
        .filter(" AND ".join(["(rests OR own_root < root)", *block_predicates]))
        .selectExpr(
            "least(own, fingerprint) AS first",
            "greatest(own, fingerprint) AS second",
            "bit_count(own ^ fingerprint) AS distance",
        )
    )


def _contract_and_search(
    entries: DataFrame, tables: Sequence[_LshTable], links: DataFrame, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster by ``links``; return member-to-root edges and cross-cluster pairs within ``radius``.

    Each bucket's largest cluster is flagged ``rests`` to skip comparisons among its members.
    """
    components = connected_components(links)
    bucket_window = Window.partitionBy(_BUCKET_KEYS)
    clustered = stored(
        entries.join(components.toDF("fingerprint", "root"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .withColumn(
            "members",
            F.count("*").over(bucket_window.orderBy("root").rangeBetween(0, 0)),
        )
        .withColumn(
            "rests", F.col("root") == F.max_by("root", "members").over(bucket_window)
        )
    )
    return components.toDF(*_PAIR_COLUMNS), _find_cross_cluster_pairs(
        clustered, tables, radius
    ).select(_PAIR_COLUMNS)


def _links(entries: DataFrame, tables: Sequence[_LshTable], radius: int) -> DataFrame:
    """Return a sparse edge list with the same connected components as all pairs within ``radius``.

    Linking adjacent entries in each sorted bucket already connects a dense cluster, so the exact
    search that follows only has to attach its outliers.
    """
    previous = F.lag("fingerprint").over(
        Window.partitionBy(_BUCKET_KEYS).orderBy("fingerprint")
    )
    adjacent_pairs = entries.select(previous, "fingerprint").toDF(*_PAIR_COLUMNS)
    seed_edges = adjacent_pairs.filter(f"bit_count(first ^ second) <= {radius}")
    return union_by_name(_contract_and_search(entries, tables, seed_edges, radius))


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``class_id``, the smallest id in the cluster.

    Fingerprints are deduplicated before the search, and rows with a null fingerprint are dropped.
    ``fingerprints`` is read repeatedly, so it should be materialized. A radius small enough to
    exclude unrelated texts misses many near duplicates; see :func:`cluster_near_duplicates`.
    """
    entries, tables = _build_bounded_buckets(fingerprints, radius, blocks, _BUCKET_SIZE)
    return _assign_clusters(fingerprints, _links(entries, tables, radius))


def cluster_near_duplicates(
    docs: DataFrame,
    fingerprints: DataFrame,
    radius: int = 8,
    sure_radius: int = 3,
    threshold: float = 0.75,
) -> DataFrame:
    """Cluster near duplicates using SimHash candidates and Jaccard verification.

    Returns ``doc_id``, ``fingerprint`` and ``class_id``, the smallest id in the cluster.

    Fingerprints within ``sure_radius`` bits are linked without verification. Those within ``radius``
    are linked if their texts' five-word shingles have a Jaccard similarity of at least ``threshold``,
    so the wider search does not chain unrelated texts. About 90% of such pairs are within 8 bits.
    ``fingerprints`` should be the materialized output of :func:`fingerprint_documents` for ``docs``.

    Only pairs not already connected via ``sure_radius`` are verified. Null text is treated as empty,
    null ids are dropped, duplicate ids count once, and empty input gives an empty result.
    """
    if not 0 <= sure_radius <= radius:
        raise ValueError("the sure radius must lie between 0 and the radius")
    texts = get_unique_texts(docs)
    versions = stored(
        fingerprints.join(
            texts.select("doc_id", F.md5("text").alias("digest")), "doc_id"
        )
        .groupBy("fingerprint", "digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest")
    )
    # A smaller radius needs fewer tables with longer keys, which gives far fewer false positives.
    narrow_index = _build_bounded_buckets(
        versions, sure_radius, sure_radius + 1, _WIDE_BUCKET_SIZE
    )
    confident_edges = _links(*narrow_index, sure_radius)
    entries, tables = _build_bounded_buckets(
        versions, radius, radius + 1, _WIDE_BUCKET_SIZE
    )
    edges, candidates = _contract_and_search(entries, tables, confident_edges, radius)
    return _assign_clusters(
        fingerprints,
        union_by_name(
            [edges, _verify_candidate_pairs(candidates, versions, texts, threshold)]
        ),
    )


def _verify_candidate_pairs(
    pairs: DataFrame, versions: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Keep fingerprint pairs where any text of one meets the Jaccard threshold with any of the other."""
    pairs = stored(pairs.select(_PAIR_COLUMNS))
    endpoints = pairs.select(
        F.explode(F.array(*_PAIR_COLUMNS)).alias("fingerprint")
    ).distinct()
    shingle_sets = stored(
        texts.join(
            broadcast_if_small(versions.join(endpoints, "fingerprint")), "doc_id"
        )
        .select("fingerprint", F.array_remove(_words(), "").alias("words"))
        .selectExpr("fingerprint", f"{_SHINGLES} AS shingles")
    )
    for side in _PAIR_COLUMNS:
        pairs = pairs.join(shingle_sets.toDF(side, f"{side}_set"), side)
    overlap = F.size(F.array_intersect("first_set", "second_set"))
    similarity = overlap / (F.size("first_set") + F.size("second_set") - overlap)
    return pairs.filter(similarity >= threshold).select(_PAIR_COLUMNS)


def _assign_clusters(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each document a ``class_id`` from the connected components of the fingerprint pairs."""
    salted_docs = salted(fingerprints.select("doc_id", "fingerprint"), "doc_id")
    representatives = stored(
        salted_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), collect_salt_mask()
        )
    )
    for side in _PAIR_COLUMNS:
        id_lookup = representatives.selectExpr(
            f"fingerprint AS {side}", f"doc_id AS {side}_id"
        )
        pairs = pairs.join(id_lookup, side).drop(side)
    components = connected_components(pairs).withColumnRenamed("node", "doc_id")
    clusters = representatives.join(components, "doc_id", "left").select(
        "fingerprint", SALT_MASK, F.coalesce("component", "doc_id").alias("class_id")
    )
    return join_salted_groups(salted_docs, clusters, ["fingerprint"]).select(
        "doc_id", "fingerprint", "class_id"
    )
