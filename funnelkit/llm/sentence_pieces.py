"""Encode text to SentencePiece token ids and decode token ids to text.

Rows are processed independently, without a shuffle. All rows and other columns are preserved,
including duplicates and rows without an id, and empty input gives empty output. An output column
overwrites any input column of the same name. Texts are never truncated; a worker holds about 1 MB
of text at a time, or one longer text. See :mod:`funnelkit.llm.piece_model` for the algorithm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.llm.arrays import SLICE_BYTES, counts_to_offsets, find_run_starts
from funnelkit.llm.corpus import read_corpus_table
from funnelkit.llm.piece_model import PieceModel
from funnelkit.llm.tokenizing import get_tokenizer_path
from funnelkit.session import add_package_to_worker_path

_IDS = "ids array<int>"
_DECODED = "decoded string"


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without BOS or EOS tokens.

    Null or empty text produces no ids. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return _transcode_column(
        docs, "text", model_path, _IDS, lambda model, texts: [model.encode(texts)]
    )


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` with the ``decoded`` text.

    A null or empty array decodes to an empty string. A null or unknown id fails the job.
    """
    return _transcode_column(
        df, "ids", model_path, _DECODED, lambda model, ids: [model.decode(ids)]
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` with both ``ids`` and ``decoded`` in a single pass.

    ``decoded`` is the text that a language model trained on the ids will actually see.
    """

    def encode_and_decode(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return [ids, model.decode(ids)]

    return _transcode_column(
        docs, "text", model_path, f"{_IDS}, {_DECODED}", encode_and_decode
    )


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, get_tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@lru_cache(maxsize=1)
def _get_worker_model(serialised: bytes) -> PieceModel:
    """Load the model once per Python worker, so that tasks share it and its segment cache."""
    return PieceModel(serialised)


def _transcode_column(
    df: DataFrame,
    input_col: str,
    model_path: str,
    output_ddl: str,
    convert: Callable[[PieceModel, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Replace ``input_col`` with the columns that ``convert`` returns, declared in ``output_ddl``."""
    spark = df.sparkSession
    new_fields = StructType.fromDDL(output_ddl)
    add_package_to_worker_path(spark)
    serialised = spark.sparkContext.broadcast(Path(model_path).read_bytes())
    row_struct = F.struct("*").withField(input_col, F.lit(True)).alias("row")
    input_df = df.drop(*new_fields.names).select(
        row_struct, _sanitize_input(input_col).alias(input_col)
    )
    output_schema = StructType([input_df.schema["row"], *new_fields])
    length_fn = pc.binary_length if input_col == "text" else pc.list_value_length

    def transcode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = counts_to_offsets(
                length_fn(batch[input_col]).fill_null(0).to_numpy()
            )[1:]
            boundaries = [
                *find_run_starts(end_offsets // SLICE_BYTES).tolist(),
                len(batch),
            ]
            for sub_batch in (batch[start:end] for start, end in pairwise(boundaries)):
                converted = convert(
                    _get_worker_model(serialised.value), sub_batch[input_col]
                )
                yield pa.record_batch(
                    [sub_batch["row"], *converted], output_schema.names
                )

    return (
        input_df.mapInArrow(transcode_batches, output_schema)
        .select("row.*", *new_fields.names)
        .drop(input_col)
    )


def _sanitize_input(input_col: str) -> Column:
    return (
        F.make_valid_utf8(input_col)
        if input_col == "text"
        else F.col(input_col).cast("array<int>")
    )
