"""Read ranges directly from workbook exports, opening only the documents that overlap them.

An export contains one JSON document per tab and row range, stored at
``book_id=1/sheet=ads/rows=501-1000/<any name>``. This is Spark's Hive-style partition layout,
including its escaping of special characters in tab names.

Book, tab and row number are derived from the file listing, and a document is opened only for rows
that pass the filters. Catalyst pushes any predicate on those three columns below the read, so
callers' own filters prune documents just as the range requests do.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.errors import UnreadableExportError
from funnelkit.functions.columns import typed_literal
from funnelkit.session import add_package_to_worker_path
from funnelkit.sheets.grid import CELL_KEY, ROW_KEY, CellRange
from funnelkit.sources.store import list_files

# The ranges that the daily reports read.
DAILY_RANGES = (
    "[1]'matching_1'!B30:E1200",
    "matching_1!A2:F",
    "scorecard!A:D",
    "weekly_person!1:2",
    "ads",
)

_PARTITION_PATH_PATTERN = (
    "/book_id=(-?[0-9]+)/sheet=([^/]+)/rows=([0-9]+)-([0-9]+)/[^/]+$"
)
_UNNAMED_TAB = "__HIVE_DEFAULT_PARTITION__"
_BOOK_PREFIX = re.compile(r"(?s)(?:\[(-?[0-9]+)\])?(.*)")
_CORNER_PATTERN = "(?:[A-Z]{1,6}(?:[1-9][0-9]{0,17})?|[1-9][0-9]{0,17})"
_VALID_RANGE_PATTERN = re.compile(
    f"(?s)[^!]*|'.*'|.*!{_CORNER_PATTERN}(?::{_CORNER_PATTERN})?"
)
_REQUESTS_SCHEMA = """array<struct<
    request_no: int, book_id: long, sheet: string, is_prefix: boolean, first_row: long,
    last_row: long, first_col: int, last_col: int>>"""


def read_export_cells(spark: SparkSession, export_dir: str) -> DataFrame:
    """Lazily read the non-empty cells of an export. Numbers are kept as strings.

    A file outside the partition layout fails every read, since it might contain requested cells. A
    document that is unreadable or does not match its partition path fails only reads that need it.
    """
    add_package_to_worker_path(spark)
    layout_error = F.raise_error(
        F.concat("path", F.lit(" is not filed by book, tab and rows"))
    )
    path = F.when(
        F.col("path").rlike(_PARTITION_PATH_PATTERN), F.col("path")
    ).otherwise(layout_error)
    book_id, sheet, top, bottom = (
        F.regexp_extract(path, _PARTITION_PATH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    decoded_sheet = F.url_decode(F.replace(sheet, F.lit("+"), F.lit("%2B")))
    documents = list_files(spark, export_dir, "*").select(
        "file",
        book_id.cast("long").alias("book_id"),
        F.when(sheet == _UNNAMED_TAB, "").otherwise(decoded_sheet).alias("sheet"),
        top.cast("long").alias("top"),
        bottom.cast("long").alias("bottom"),
    )
    values = F.arrow_udf(_read_row_values, "array<string>")(
        *documents.columns, "row_no"
    )
    return (
        documents.withColumn("row_no", F.explode(F.sequence("top", "bottom")))
        .select(*ROW_KEY, F.posexplode_outer(values).alias("place", "formatted"))
        .filter(F.col("formatted") != "")
        .select(*ROW_KEY, (F.col("place") + 1).alias("col_no"), "formatted")
    )


def fetch_ranges(
    spark: SparkSession,
    export_dir: str,
    *,
    ranges: Sequence[str] = DAILY_RANGES,
    books: Sequence[int] | None = None,
) -> DataFrame:
    """Fetch a batch of A1 ranges from workbook exports in one pass over the matching documents.

    Each range applies to every book in ``books`` (default: all), unless it specifies one, as in
    ``[7]ads!A2:F``. Cells are tagged with the range's 1-based ``request_no``. A missing book or tab
    returns no rows.
    """
    requests = typed_literal(
        [_parse_request(*item) for item in enumerate(ranges, 1)], _REQUESTS_SCHEMA
    )
    cells = read_export_cells(spark, export_dir)
    if books is not None:
        cells = cells.filter(F.col("book_id").isin(list(books)))
    matching_requests = F.filter(
        requests, lambda req: _matches_row(req) & _within_bounds(req, "col")
    )
    return cells.filter(F.exists(requests, _matches_row)).select(
        F.explode(matching_requests["request_no"]).alias("request_no"),
        *CELL_KEY,
        "formatted",
    )


def _parse_request(request_no: int, text: str) -> dict:
    book_id, a1_range = _BOOK_PREFIX.fullmatch(text).groups()
    if not _VALID_RANGE_PATTERN.fullmatch(a1_range):
        raise ValueError(f"{text!r} is not a range in A1 notation")
    book_filter = {"book_id": int(book_id)} if book_id else {}
    return {
        "request_no": request_no,
        **book_filter,
        **asdict(CellRange.parse(a1_range)),
    }


def _matches_row(request: Column) -> Column:
    sheet, book_id = F.col("sheet"), F.col("book_id")
    matches_prefix = request["is_prefix"] & sheet.startswith(request["sheet"])
    matches_book = F.coalesce(request["book_id"], book_id) == book_id
    return (
        matches_book
        & ((sheet == request["sheet"]) | matches_prefix)
        & _within_bounds(request, "row")
    )


def _within_bounds(request: Column, axis: str) -> Column:
    position = F.col(f"{axis}_no")
    first, last = (
        F.coalesce(request[f"{bound}_{axis}"], position) for bound in ("first", "last")
    )
    return position.between(first, last)


def _read_row_values(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Yield the cell values for each batch of rows.

    A document's rows are contiguous, so a single-entry cache is enough to open each one only once.
    """
    read_cached = lru_cache(maxsize=1)(_read_document)
    for columns in batches:
        requested_rows = zip(*(column.to_pylist() for column in columns))
        rows = [
            read_cached(*document_key).get(row_no)
            for *document_key, row_no in requested_rows
        ]
        yield pa.array(rows, pa.list_(pa.string()))


def _read_document(
    file: str, book_id: int, sheet: str, top: int, bottom: int
) -> dict[int, list]:
    """Return a document's values by row number, left-padded to start at column A."""
    try:
        filesystem, path = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        with filesystem.open_input_stream(path) as stream:
            document = json.loads(stream.read(), parse_int=str, parse_float=str)
        cell_range = CellRange.parse(document["range"])
        rows = pa.array(document.get("values") or [], pa.list_(pa.string())).to_pylist()
        first_row = cell_range.first_row or 1
        padding = [""] * ((cell_range.first_col or 1) - 1)
        is_in_bounds = top <= first_row and first_row + len(rows) - 1 <= bottom
        if (int(document["book_id"]), cell_range.sheet) != (
            book_id,
            sheet,
        ) or not is_in_bounds:
            raise ValueError("its book, tab or rows are not those of its folders")
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise UnreadableExportError(
            f"cannot read the export {file}: {error!r}"
        ) from error
    return {row_no: padding + (row or []) for row_no, row in enumerate(rows, first_row)}
