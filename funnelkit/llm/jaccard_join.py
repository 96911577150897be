"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import zero_if_null
from funnelkit.llm.components import connected_components
from funnelkit.llm.corpus import deduplicate_by_id, read_corpus_table, get_unique_texts
from funnelkit.llm.runtime import release, stored
from funnelkit.llm.shingle_sets import build_shingle_sets
from funnelkit.llm.skew import (
    SALT,
    SALT_MASK,
    join_salted_groups,
    salted,
    collect_salt_mask,
)
from funnelkit.llm.voronoi import join_regions, point_load
from funnelkit.operators.joins import broadcast_if_small
from funnelkit.operators.records import union_by_name

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    capacity: int = 4096,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented as a set of shingles of ``shingle_size`` words, with ASCII letters
    lowercased; a shorter document becomes a single shingle. Two documents are linked when their
    Jaccard similarity is at least ``threshold``, and each connected component is identified by its
    smallest id. Texts that are null or contain no words have no links. Rows with a null id are
    dropped, and the rest are deduplicated by id. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.

    Equal-sized sets that differ only in shingles unique to each, such as exact duplicates or
    templated pages, are collapsed into a single point for the join. See
    :mod:`funnelkit.llm.voronoi` for the join and its ``capacity``, which does not affect results.

    If ``among`` is given, only documents whose ``doc_id`` appears in it are included. This filter
    is applied after the shingle sets are built, to avoid shuffling the full text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    sets = build_shingle_sets(get_unique_texts(docs), shingle_size)
    if among is not None:
        sets = sets.join(
            among.select(F.col("doc_id").cast("long")), "doc_id", "left_semi"
        )
    sets = stored(salted(_with_digests(sets, ratio), "doc_id"))
    points = stored(
        sets.filter("atoms IS NOT NULL")
        .groupBy(_DIGEST_COLUMNS)
        .agg(
            F.min("doc_id").alias("point"),
            F.count("*").alias("copies"),
            *[F.first(name).alias(name) for name in ("size", "shared", "atoms")],
            collect_salt_mask(),
        )
    )
    members = _assign_regions(
        points.drop(*_DIGEST_COLUMNS, SALT_MASK, "shared"), ratio, capacity
    )
    linked = stored(join_regions(members, ratio, capacity))
    copies_match = _meets_threshold(F.col("shared"), F.expr("2 * size - shared"), ratio)
    self_link_columns = {
        "links": F.when(copies_match, F.col("copies") - 1),
        "component": F.col("point"),
    }
    partial_results = [
        points.withColumns(self_link_columns).select(
            "point", *_DIGEST_COLUMNS, SALT_MASK, *self_link_columns
        ),
        linked.drop("root"),
        connected_components(linked["point", "root"]).withColumnRenamed(
            "node", "point"
        ),
    ]
    point_results = (
        union_by_name(partial_results)
        .groupBy("point")
        .agg(
            F.sum("links").alias("links"),
            *[
                F.min(name).alias(name)
                for name in (*_DIGEST_COLUMNS, SALT_MASK, "component")
            ],
        )
    )
    return join_salted_groups(
        sets, point_results.filter("links > 0"), _DIGEST_COLUMNS, "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        zero_if_null("links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    ``earlier`` optionally holds the same documents before a cleaning step. Two documents are then
    also linked if their earlier texts are near duplicates. Documents found only in ``earlier`` are
    ignored, so every cluster retains a row from ``docs``.
    """
    docs = deduplicate_by_id(docs)

    def find_duplicates(texts: DataFrame, among: DataFrame | None = None) -> DataFrame:
        components = jaccard_components(texts, threshold, shingle_size, among=among)
        return stored(
            components.filter("doc_id != component_id").select("doc_id", "component_id")
        )

    duplicates = find_duplicates(docs)
    if earlier is not None:
        earlier_duplicates = find_duplicates(earlier, among=docs)
        merged_components = connected_components(
            union_by_name([duplicates, earlier_duplicates])
        )
        release(earlier_duplicates, duplicates)
        duplicates = merged_components.filter("node != component").withColumnRenamed(
            "node", "doc_id"
        )
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def _meets_threshold(part: Column, whole: Column, threshold: Fraction) -> Column:
    return (part > 0) & (part * threshold.denominator >= whole * threshold.numerator)


def _with_digests(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign equivalent sets the same digest, and null out ``atoms`` for sets that cannot match."""
    shared_count = F.expr(
        "aggregate(atoms.weight, 0L, (total, weight) -> total + weight)"
    )
    is_candidate = _meets_threshold(F.col("shared"), F.col("size"), threshold)
    return (
        sets.withColumn("shared", shared_count)
        .withColumns(
            {name: F.xxhash64(F.lit(name), "size", "atoms") for name in _DIGEST_COLUMNS}
        )
        .withColumn("atoms", F.when(is_candidate, F.col("atoms")))
    )


def _assign_regions(points: DataFrame, threshold: Fraction, capacity: int) -> DataFrame:
    """Return candidate points with their ``region``, refining regions that exceed ``capacity``."""
    members = stored(points.join(_build_initial_regions(points, threshold), "point"))
    region_loads = members.groupBy("region").agg(F.sum(point_load()).alias("load"))
    oversized_regions = broadcast_if_small(
        region_loads.filter(F.col("load") > capacity).select("region")
    )
    if oversized_regions.isEmpty():
        return members
    members_to_refine = members.join(oversized_regions, "region", "left_semi")
    refined = members_to_refine.drop("region").join(
        _refine_regions(members_to_refine, threshold), "point"
    )
    return union_by_name(
        [members.join(oversized_regions, "region", "left_anti"), refined]
    )


def _build_initial_regions(points: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``point`` an initial ``region`` such that no link crosses regions.

    Unrelated documents are all at distance 1 from each other, so a few pivots cannot separate
    millions of small clusters. Prefix filtering can: linked points share an atom that is among the
    rarest of both, so those atoms define disjoint regions without replicating any point.
    """
    point_atoms = salted(points.selectExpr("point", "size", "inline(atoms)"), "point")
    atom_stats = point_atoms.groupBy("atom").agg(
        F.count("*").alias("holders"),
        F.min("point").alias("first"),
        collect_salt_mask(),
    )
    frequency_window = Window.partitionBy("point").orderBy(F.desc("holders"), "atom")
    edges = (
        join_salted_groups(point_atoms, atom_stats.filter("holders > 1"), ["atom"])
        .withColumn("no_rarer", F.sum("weight").over(frequency_window))
        .filter(_meets_threshold(F.col("no_rarer"), F.col("size"), threshold))
        .select("point", "first")
    )
    return _edges_to_regions(edges)


def _refine_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``point`` in ``members`` a finer ``region`` such that no link crosses regions.

    As the corpus grows, unrelated clusters share more rare shingles by chance and eventually merge
    into one region. Prefix filtering is valid under any consistent atom ordering, so the atoms are
    reordered. Each atom votes, by weight, for the smallest point containing it, and a point's
    ``family`` is the top choice of its atoms. Atoms concentrated in one family are then preferred
    for the prefix. A poor family assignment affects only performance, not correctness.
    """
    atom_keys = ["region", "atom"]
    point_atoms = salted(
        members.selectExpr("region", "point", "size", "inline(atoms)"), "point"
    )
    families = (
        _with_first_point_per_atom(point_atoms)
        .groupBy("point", "first")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("point")
        .agg(F.max(F.struct("weight", "first"))["first"].alias("family"))
    )
    atom_stats = (
        members.join(families, "point")
        .transform(salted, "point")
        .selectExpr("region", "family", SALT, "inline(atoms)")
        .groupBy(*atom_keys, "family")
        .agg(F.count("*").alias("kin"), collect_salt_mask())
        .groupBy(atom_keys)
        .agg(
            F.max("kin").alias("kin"),
            F.sum("kin").alias("holders"),
            F.bit_or(SALT_MASK).alias(SALT_MASK),
        )
    )
    purity_window = Window.partitionBy("point").orderBy(
        F.col("kin") / F.col("holders"), F.desc("holders"), "atom"
    )
    prefix_atoms = stored(
        join_salted_groups(point_atoms, atom_stats.filter("holders > 1"), atom_keys)
        .withColumn("no_earlier", F.sum("weight").over(purity_window))
        .filter(_meets_threshold(F.col("no_earlier"), F.col("size"), threshold))
        .select(*atom_keys, "point")
    )
    regions = _edges_to_regions(
        _with_first_point_per_atom(salted(prefix_atoms, "point")).select(
            "point", "first"
        )
    )
    release(prefix_atoms)
    return regions


def _with_first_point_per_atom(held: DataFrame) -> DataFrame:
    """Keep salted rows whose atom is shared within a region, adding its smallest point as ``first``."""
    atom_stats = held.groupBy("region", "atom").agg(
        F.count("*").alias("holders"),
        F.min("point").alias("first"),
        collect_salt_mask(),
    )
    return join_salted_groups(
        held, atom_stats.filter("holders > 1"), ["region", "atom"]
    )


def _edges_to_regions(edges: DataFrame) -> DataFrame:
    return (
        connected_components(edges)
        .selectExpr(
            "explode(array(node, component)) AS point", "string(component) AS region"
        )
        .distinct()
    )
