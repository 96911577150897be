"""Deduplicate runs of consecutive lines using only built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import min_struct, integer_divide, zero_if_null
from funnelkit.llm.corpus import deduplicate_by_id, read_corpus_table
from funnelkit.llm.runtime import stored
from funnelkit.llm.skew import (
    join_salted_groups,
    salted,
    collect_salt_mask,
    with_preceding_aggregate,
)
from funnelkit.llm.suffix_array import build_suffix_array
from funnelkit.operators.records import union_by_name

# In prose, a line found in at least this many documents is boilerplate, regardless of length.
BOILERPLATE_MIN_DOCS = 20

_LINE_ID_COLUMNS = ["id_high", "id_low"]


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 20,
    common_in: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then line position, and may be in the same document. A run
    qualifies if it has at least ``min_lines`` lines and ``min_chars`` characters, so a repeated
    closing brace is removed only along with the surrounding code. Runs are detected on the original
    input. Lines are trimmed before comparison, and blank lines are attached to the preceding line.
    If ``common_in`` is set, a single line of any length also qualifies when it appears in at least
    that many documents, which suits prose rather than code.

    All columns are preserved, and ``n_removed_lines`` and ``n_removed_runs`` are added. Text with no
    duplicate runs, including null, is unchanged, and a fully duplicated text becomes empty. Null ids
    are dropped and duplicate ids count once.
    """
    if min(min_lines, min_chars) < 1:
        raise ValueError("a run has at least one line and one character")
    docs = deduplicate_by_id(docs.drop("n_removed_lines", "n_removed_runs"))
    line_ids = stored(_hash_lines(docs))
    suffixes = build_suffix_array(line_ids, _LINE_ID_COLUMNS)
    duplicates = _find_duplicate_runs(
        stored(_find_minimal_runs(suffixes, min_lines, min_chars))
    )
    if common_in is not None:
        short_lines = line_ids.filter(
            (F.col("chars") < min_chars) | F.lit(min_lines > 1)
        )
        duplicates = union_by_name(
            [duplicates, _find_boilerplate_duplicates(short_lines, common_in)]
        )
    removed_positions = (
        duplicates.selectExpr(
            "doc_id", "explode(sequence(place, place + n_lines - 1)) AS place"
        )
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("removed"))
    )

    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(kept_positions, lambda pos: lines[pos]), "\n")

    text = F.col("row.text")
    deduped_text = F.when(
        F.isnotnull("removed"), F.transform(F.array(_lines(text)), rebuild_text)[0]
    )
    run_starts = F.array_except("removed", F.transform("removed", lambda pos: pos + 1))
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(removed_positions, "doc_id", "left")
        .withColumn("row", F.col("row").withField("text", deduped_text.otherwise(text)))
        .select(
            "row.*",
            zero_if_null(F.array_size("removed")).alias("n_removed_lines"),
            zero_if_null(F.array_size(run_starts)).alias("n_removed_runs"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus from every document."""
    docs = read_corpus_table(spark, data_dir, "documents")["doc_id", "text"]
    return remove_repeated_lines(docs, common_in=BOILERPLATE_MIN_DOCS)


def _lines(text: Column) -> Column:
    """Split the text before each non-blank line."""
    return F.split(text, r"\n(?=[ \t\r]*+[^\n])")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's position, length and a 128-bit hash that serves as its id."""
    return (
        docs.select(
            "doc_id", F.posexplode(_lines(F.col("text"))).alias("place", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(" \t\r\n")))
        .filter("line != ''")
        .selectExpr(
            "doc_id",
            "place",
            "length(line) AS chars",
            "xxhash64(line) AS id_high",
            "xxhash64(1, line) AS id_low",
        )
    )


def _find_minimal_runs(
    suffixes: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Find runs that meet the size thresholds but would not without their first or last line.

    These cover every longer qualifying run, and there are at most twice as many of them as lines.
    """
    segment_window = Window.partitionBy("doc_id", "end")
    reverse_window = segment_window.orderBy(F.desc("place"))
    min_chars_window = segment_window.orderBy("chars_left").rangeBetween(
        1 - min_chars, 0
    )
    lines_left = F.col("end") - F.col("place")
    min_run_length = F.when(
        (F.col("chars_left") >= min_chars) & (lines_left >= min_lines),
        F.greatest(F.count("*").over(min_chars_window), F.lit(min_lines)).cast("int"),
    )
    next_min_run_length = F.coalesce(F.lag("fewest").over(reverse_window), lines_left)
    return (
        suffixes.withColumn("chars_left", F.sum("chars").over(reverse_window))
        .withColumn("fewest", min_run_length)
        .withColumn("most", F.greatest("fewest", next_min_run_length))
        .withColumn("n_lines", F.explode(F.sequence("fewest", "most")))
        .select("doc_id", "place", "n_lines", "symbol", "rank", "lcp")
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each run.

    Identical runs of n lines form a suffix array interval that starts where ``lcp`` is below n.
    """
    interval_start = F.when(F.col("lcp") < F.col("n_lines"), F.col("rank"))
    runs_with_intervals = with_preceding_aggregate(
        runs,
        "interval",
        F.max,
        interval_start,
        keys=["n_lines", "symbol"],
        block=integer_divide("rank", math.isqrt(runs.count()) + 1),
        order=["rank"],
    ).withColumn("interval", F.coalesce(interval_start, "interval"))
    salted_runs = salted(runs_with_intervals, "rank")
    interval_keys = ["n_lines", "interval"]
    first_seen = salted_runs.groupBy(interval_keys).agg(
        min_struct("doc_id", "place").alias("first"), collect_salt_mask()
    )
    return join_salted_groups(salted_runs, first_seen, interval_keys).filter(
        "first != struct(doc_id, place)"
    )


def _find_boilerplate_duplicates(line_ids: DataFrame, min_docs: int) -> DataFrame:
    """Return all but the first occurrence of each line found in at least ``min_docs`` documents."""
    salted_lines = salted(line_ids, "doc_id", "place")
    first_seen = salted_lines.groupBy(_LINE_ID_COLUMNS).agg(
        min_struct("doc_id", "place").alias("first"),
        F.count_distinct("doc_id").alias("n_docs"),
        collect_salt_mask(),
    )
    return (
        join_salted_groups(
            salted_lines,
            first_seen.filter(F.col("n_docs") >= min_docs),
            _LINE_ID_COLUMNS,
        )
        .filter("first != struct(doc_id, place)")
        .selectExpr("doc_id", "place", "1 AS n_lines")
    )
