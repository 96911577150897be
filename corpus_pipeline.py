"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All but the last preserve the input schema. Null and empty texts are allowed in every stage. From
the second stage on, rows with a null ``doc_id`` are dropped and rows are deduplicated by
``doc_id``. Texts are never truncated, the smallest id is kept among identical texts, extra columns
pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.corpus import read_corpus_table
from funnelkit.llm.decontamination import remove_contaminated
from funnelkit.llm.jaccard_join import drop_near_duplicates
from funnelkit.llm.line_dedup import BOILERPLATE_MIN_DOCS, remove_repeated_lines
from funnelkit.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from funnelkit.llm.quality import fit_quality_model, filter_by_quality
from funnelkit.llm.runtime import stored
from funnelkit.llm.tokenizing import get_tokenizer_path
from funnelkit.session import build_session

# Minimum length at which a single line of a benchmark item counts as contamination.
MIN_DEDUP_LINE_CHARS = 80


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated lines and drop documents left blank as a result."""
    deduplicated = remove_repeated_lines(
        docs.select(
            "doc_id",
            "text",
            F.struct("*").withField("text", F.lit("")).alias("original"),
        ),
        common_in=BOILERPLATE_MIN_DOCS,
    )
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return deduplicated.filter(~is_emptied).select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Line deduplication lowers the similarity between a near duplicate and its source, so
    documents are also matched on their original text from the corpus table.
    """
    return drop_near_duplicates(
        docs, earlier=read_corpus_table(spark, sf_dir, "documents")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose current or original text contains a benchmark item or long line of one.

    Line deduplication may leave fragments of a leaked item that are too short to detect, so
    shortened documents are also checked using their original text from the corpus table.
    """
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.length(line) >= MIN_DEDUP_LINE_CHARS
    )
    passages = F.explode(F.array_prepend(lines, F.col("text"))).alias("text")
    benchmark = read_corpus_table(spark, sf_dir, "benchmark").select(
        "item_id", passages
    )
    return remove_contaminated(
        docs, benchmark, read_corpus_table(spark, sf_dir, "documents")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ``ids`` a sequence and an offset."""
    chunks = pack_chunks(tokenize_and_chunk(docs, get_tokenizer_path()))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each one's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
