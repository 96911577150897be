"""Cell addresses in A1 notation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.columns import ColumnOrName, column, integer_divide

# Seven letters cover every column number that fits in a 32-bit int.
_MAX_LETTERS = 7

CELL_ADDRESS = f"[A-Z]{{1,{_MAX_LETTERS}}}[0-9]{{1,18}}"


def letters_of(col_no: int) -> str:
    """Convert a 1-based column number, given as a Python int, to column letters."""
    quotient, remainder = divmod(col_no - 1, 26)
    return (letters_of(quotient) if quotient > 0 else "") + chr(ord("A") + remainder)


def letters_to_number(letters: str) -> int:
    """Convert column letters to a column number. Inverse of :func:`letters_of`."""
    return (
        letters_to_number(letters[:-1]) * 26 + ord(letters[-1]) - ord("A") + 1
        if letters
        else 0
    )


def column_letters(col_no: ColumnOrName) -> Column:
    """Convert column numbers to letters: 1 is ``A``, 26 is ``Z`` and 27 is ``AA``."""
    letters = []
    min_col_no = 0
    for position in range(_MAX_LETTERS):
        min_col_no += 26**position
        offset = column(col_no).cast("long") - min_col_no
        letters.append(
            F.when(
                offset >= 0,
                F.char(integer_divide(offset, 26**position) % 26 + ord("A")),
            )
        )
    return F.concat_ws("", *reversed(letters))


def column_number(letters: ColumnOrName) -> Column:
    """Convert column letters to a long column number. Inverse of :func:`column_letters`."""
    # The low five bits of an ASCII letter are its alphabet position; a missing letter gives 0.
    ascii_codes = [
        F.ascii(F.substring(letters, -1 - position, 1))
        for position in range(_MAX_LETTERS)
    ]
    return sum(
        code.cast("long") % 32 * 26**position
        for position, code in enumerate(ascii_codes)
    )


def address(row_no: ColumnOrName, col_no: ColumnOrName) -> Column:
    """Build a cell address such as ``AA12``, or null if the row number is null."""
    return F.concat(column_letters(col_no), column(row_no))


def row_of(cell_address: ColumnOrName) -> Column:
    """Extract the row number from a cell address."""
    return F.ltrim(cell_address, F.lit(f"{string.ascii_uppercase}$")).try_cast("long")


def column_of(cell_address: ColumnOrName) -> Column:
    """Extract the column number from a cell address."""
    return column_number(F.rtrim(cell_address, F.lit(string.digits)))
