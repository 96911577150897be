"""Parse and rewrite spreadsheet formulas with regular expressions, without evaluating them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit.functions.a1 import CELL_ADDRESS, row_of
from funnelkit.functions.columns import ColumnOrName, matches_fully

_NAME_CHARS = r"\p{L}\p{N}_"
_OTHER_TAB_REF_PATTERN = "![A-Za-z0-9:$]*"
# Matches a string literal, a quoted tab name, or the reference after a tab name.
_QUOTED_OR_OTHER_TAB_PATTERN = f""""[^"]*"?|'[^']*'(?=[!'])|{_OTHER_TAB_REF_PATTERN}"""
# Captures a range only if it is not part of a longer name, a function call, a tab name or an
# open-ended range such as A2:A.
_OWN_TAB_RANGE_PATTERN = (
    f"{_QUOTED_OR_OTHER_TAB_PATTERN}"
    f"|(?=[A-Z])(?<![{_NAME_CHARS}:])({CELL_ADDRESS}(?::{CELL_ADDRESS})?)(?![{_NAME_CHARS}(!:])"
)
_TOKEN_PATTERN = rf"(?s){_QUOTED_OR_OTHER_TAB_PATTERN}|[{_NAME_CHARS}$]+(?:\(|{_OTHER_TAB_REF_PATTERN})?|."
_ANCHORED_ADDRESS_PATTERN = r"\$?[A-Z]+\$?[0-9]+"

# Matches a whole-column reference to a data tab and its criterion, such as settings!S:S,1.
_CONDITION_PATTERN = "[a-z_]++![A-Z]+:[A-Z]+,[^,]*"
# Matches a condition whose criterion is the block name in column A.
_SOURCE_CONDITION_PATTERN = "[^,]*,A[0-9]+"

_STRING_LITERAL_PATTERN = '"[^"]*+"?'
_TAB_NAME_PATTERN = f"'(?:[^']|'')*+'|[{_NAME_CHARS}]++"
# Captures the tab name of a range on a data tab, skipping string literals.
_DATA_RANGE_PATTERN = f"{_STRING_LITERAL_PATTERN}|({_TAB_NAME_PATTERN})![A-Za-z0-9$]++:"
_SOURCE_COLUMN_PATTERN = rf"(?i){_STRING_LITERAL_PATTERN}|((?:{_TAB_NAME_PATTERN})![A-Z]+:[A-Z]+)\s*,\s*A[0-9]+\b"
_NON_PAREN_PATTERN = f"""{_STRING_LITERAL_PATTERN}|'[^']*+'|[^()"']"""
_ARGUMENTS_PATTERN = rf"(?:{_NON_PAREN_PATTERN}|\((?:{_NON_PAREN_PATTERN}|\((?:{_NON_PAREN_PATTERN})*+\))*+\))*+"
# These match a conditional aggregate up to its first condition, and the full call, respectively.
_AGGREGATE_PREFIX_PATTERN = (
    r"(?i:countifs?\(|(?:sum|average|min|max)ifs\((?:'[^']*+'|[^,()])*+,)"
)
_AGGREGATE_PATTERN = rf"{_AGGREGATE_PREFIX_PATTERN}{_ARGUMENTS_PATTERN}\)"
_AGGREGATE_OR_TOKEN_PATTERN = f"{_AGGREGATE_PATTERN}|{_TOKEN_PATTERN}"


def own_tab_ranges(formula: ColumnOrName) -> Column:
    """Extract the distinct same-tab cells (``B3``) and ranges (``G5:G9``) a formula references."""
    matches = F.regexp_extract_all(
        F.replace(formula, F.lit("$")), F.lit(_OWN_TAB_RANGE_PATTERN), 1
    )
    return F.array_distinct(F.array_remove(matches, ""))


def extract_row_references(formula: ColumnOrName) -> Column:
    """Extract the distinct row numbers of same-tab references, including range endpoints."""
    tokens = F.regexp_extract_all(formula, F.lit(_TOKEN_PATTERN), 0)
    addresses = F.filter(
        tokens, lambda token: matches_fully(token, _ANCHORED_ADDRESS_PATTERN)
    )
    return F.array_compact(F.array_distinct(F.transform(addresses, row_of)))


def replace_row_references(
    formula: ColumnOrName, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``replacement_fn`` to each row number found by :func:`extract_row_references`.

    A reference is left unchanged if its replacement is null.
    """

    def rewrite_token(token: Column) -> Column:
        rewritten = F.concat(
            F.rtrim(token, F.lit("0123456789")), replacement_fn(row_of(token))
        )
        return F.coalesce(
            F.when(matches_fully(token, _ANCHORED_ADDRESS_PATTERN), rewritten), token
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(formula, F.lit(_TOKEN_PATTERN), 0), rewrite_token
        ),
        "",
    )


def remap_row_references(formula: ColumnOrName, row_mapping: ColumnOrName) -> Column:
    """Rewrite the row numbers of same-tab references using the map column ``row_mapping``."""
    return replace_row_references(
        formula, lambda row_no: F.try_element_at(row_mapping, row_no)
    )


def extract_conditions(formula: ColumnOrName) -> Column:
    """Extract a count formula's distinct conditions, stripping ``$``, ``)`` and spaces."""
    normalized = F.coalesce(formula, F.lit(""))
    for character in "$) ":
        normalized = F.replace(normalized, F.lit(character))
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(_CONDITION_PATTERN), 0)
    )


def filter_source_conditions(conditions: ColumnOrName) -> Column:
    """Keep only the conditions that filter on the block's source."""
    return F.filter(
        conditions,
        lambda condition: matches_fully(condition, _SOURCE_CONDITION_PATTERN),
    )


def extract_source_columns(formula: ColumnOrName) -> Column:
    """Extract whole-column references, like ``deals!M:M``, compared with a name in column A."""
    normalized = F.replace(formula, F.lit("$"))
    return F.array_remove(
        F.regexp_extract_all(normalized, F.lit(_SOURCE_COLUMN_PATTERN), 1), ""
    )


def tab_of(reference: Column) -> Column:
    """Extract the lowercase, unquoted tab name from a reference or a bare tab name."""
    tab_name = F.regexp_extract(reference, f"^({_TAB_NAME_PATTERN})", 1)
    return F.lower(F.btrim(tab_name, F.lit("'")))


def narrowed(formula: ColumnOrName, condition_fn: Callable[[Column], Column]) -> Column:
    """Add a condition to each conditional aggregate in a formula.

    Returns a struct with either the rewritten ``formula`` or a failure ``reason``.

    ``condition_fn`` receives the tab name (see :func:`tab_of`) of an aggregate's ranges. If it
    returns null, the reason is ``unknown_source_column``. If the formula reads data in any other
    way, the reason is ``cannot_narrow``, since the result would still include every source.
    """

    def add_condition(token: Column) -> Column:
        raw_tab_names = F.array_remove(
            F.regexp_extract_all(token, F.lit(_DATA_RANGE_PATTERN), 1), ""
        )
        tabs = F.array_distinct(F.transform(raw_tab_names, tab_of))
        condition = condition_fn(F.get(tabs, 0))
        prefix = F.regexp_extract(token, f"^{_AGGREGATE_PREFIX_PATTERN}", 0)
        suffix = F.substr(token, F.length(prefix) + 1)
        ifs_prefix = F.regexp_replace(
            F.replace(prefix, F.lit("F("), F.lit("FS(")), r"f\($", "fs("
        )
        has_nested_tab_ref = F.regexp_replace(
            suffix, f"{_STRING_LITERAL_PATTERN}|'[^']*+'", ""
        ).rlike(r"\([^()]*!")
        is_aggregate = matches_fully(token, _AGGREGATE_PATTERN)
        reason = (
            F.when(~is_aggregate, F.when(token.rlike("""^[^"']*!"""), "cannot_narrow"))
            .when(
                (F.size(tabs) == 0) & (F.size(own_tab_ranges(token)) > 0), F.lit(None)
            )
            .when((F.size(tabs) != 1) | has_nested_tab_ref, "cannot_narrow")
            .when(condition.isNull(), "unknown_source_column")
        )
        rewritten = F.when(
            is_aggregate, F.concat(ifs_prefix, condition, F.lit(","), suffix)
        )
        return F.struct(
            F.coalesce(rewritten, token).alias("text"), reason.alias("reason")
        )

    def build_result(token_results: Column) -> Column:
        reason = F.array_min(token_results["reason"])
        rewritten = F.when(reason.isNull(), F.array_join(token_results["text"], ""))
        return F.struct(rewritten.alias("formula"), reason.alias("reason"))

    tokens = F.regexp_extract_all(formula, F.lit(_AGGREGATE_OR_TOKEN_PATTERN), 0)
    return F.transform(F.array(F.transform(tokens, add_condition)), build_result)[0]
