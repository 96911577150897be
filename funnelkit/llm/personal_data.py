"""Detect and mask personal data (PII) using only built-in Spark functions, with no shuffle.

A regex finds candidate spans, a validator checks them, and nearby context words adjust the score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.corpus import read_corpus_table, text_or_empty

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Countries whose IBANs end in a full group of four, keyed by IBAN length (ISO 13616). The length
# is the only way to separate these IBANs from trailing uppercase letters or digits.
IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}

_IBAN_OF_KNOWN_LENGTH = "|".join(
    f"(?<=(?:{countries})..)(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``score`` is the base score of a validated match.

    Every match must contain the character ``needs``, or a digit if it is unset. Texts without
    that character are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull
    needs: str | None = None


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN has valid mod-97 check digits, ignoring spaces."""
    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _make_digit_validator(
    fewest: int, most: int, check: Callable[[Column], Column] = F.isnotnull
) -> Callable[[Column], Column]:
    def validate(match: Column) -> Column:
        digits = F.regexp_replace(match, "[^0-9]", "")
        return F.when(F.length(digits).between(fewest, most), check(digits)).otherwise(
            False
        )

    return validate


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.cast("double") <= 255)


# The lookbehinds and possessive quantifiers in these four patterns do not change what matches. They
# keep matching linear in time and constant in stack depth on a run of a million letters or digits.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.8,
        ("address", "client", "host", "ip", "login"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.85,
        ("card", "credit", "debit", "mastercard", "visa"),
        _make_digit_validator(16, 19, passes_luhn),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        ("call", "fax", "mobile", "phone", "tel"),
        _make_digit_validator(8, 15),
        needs="+",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        rf"(?:{_IBAN_OF_KNOWN_LENGTH}|(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
        0.85,
        ("account", "bank", "iban", "transfer"),
        passes_mod_97,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        0.3,
        ("amex", "card", "credit", "debit", "diners", "visa"),
        _make_digit_validator(13, 15, passes_luhn),
    ),
    # An expiry date or security code right after a card number breaks the full match's checksum.
    Recognizer(
        "leading_card",
        r"[0-9](?<![0-9][ -]?.)[0-9]{3}(?:[ -]?[0-9]{4}){3}(?=[ -][0-9])",
        0.3,
        ("card", "credit", "cvc", "cvv", "debit", "mastercard", "visa"),
        _make_digit_validator(16, 16, passes_luhn),
    ),
    Recognizer(
        "local_phone",
        r"[0-9(](?<![0-9+(][ .-]?.)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        0.3,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("social security", "ssn"),
        lambda number: ~number.rlike("^(000|666|9)|-00-|-0000$"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code point positions
    with an exclusive end. Matches of one kind are leftmost and non-overlapping; a match that fails
    validation is dropped and not retried. The context window is 40 characters on each side,
    truncated at the adjacent match. At the default ``min_score``, high-confidence kinds are always
    reported, while ambiguous kinds require a supporting word.

    Rows are processed independently and all are kept, including duplicates. Null or empty text
    produces no spans.
    """
    text = text_or_empty()

    def apply_recognizers(has_digit: Column) -> Column:
        span_arrays = [
            F.when(
                text.contains(rule.needs) if rule.needs else has_digit,
                _find_spans(text, rule),
            )
            for rule in recognizers
        ]
        return F.flatten(
            F.array_compact(F.array(*span_arrays).cast(f"array<{_SPANS_TYPE}>"))
        )

    spans = _bind(text.rlike("[0-9]"), apply_recognizers)
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind, e.g. ``[email]``, merging overlapping spans."""
    ordered = F.sort_array(
        F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    )
    ordered = ordered.cast("array<struct<start:int,end:int,kind:string>>")

    def build_masked_text(ends: Column) -> Column:
        # A span starts a new mask only if all earlier spans have already ended.
        def mask_span(span: Column, i: Column) -> Column:
            gap = text.substr(ends[i] + 1, span["start"] - ends[i])
            mask = F.concat(gap, F.lit("["), span["kind"], F.lit("]"))
            return F.when(span["start"] >= ends[i], mask)

        suffix = F.substr(text, F.element_at(ends, -1) + 1)
        return F.concat(F.array_join(F.transform(ordered, mask_span), ""), suffix)

    return _bind(
        F.sort_array(F.array_prepend(spans["end"].cast("array<int>"), 0)),
        build_masked_text,
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the high-confidence kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each validated match, or null if there are none."""

    def build_spans(candidates: Column, gaps: Column) -> Column:
        # Gaps and matches alternate, so the cumulative sum of their lengths gives the end offsets.
        lengths = F.transform(
            candidates, lambda match, i: F.length(gaps[i]) + match["length"]
        )

        def build_span(end: Column, i: Column) -> Column:
            n_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], n_chars), F.left(gaps[i + 1], n_chars)
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - candidates[i]["length"]).alias("start"),
                end.alias("end"),
                _score_match(context, recognizer).alias("score"),
            )
            return F.when(candidates[i]["confirmed"], span)

        return F.array_compact(F.transform(_running_totals(lengths), build_span))

    def build_spans_if_any_valid(candidates: Column) -> Column:
        spans = _bind(
            F.split(text, recognizer.pattern),
            lambda gaps: build_spans(candidates, gaps),
        )
        return F.when(F.array_contains(candidates["confirmed"], True), spans)

    def validate_match(match: Column) -> Column:
        is_valid = recognizer.confirm(match)
        return F.struct(F.length(match).alias("length"), is_valid.alias("confirmed"))

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return _bind(F.transform(matches, validate_match), build_spans_if_any_valid)


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternatives = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int")

    delta = CONTEXT_BOOST * contains_any(
        recognizer.supporting_words
    ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + delta, F.lit(1.0)), 4)


def _running_totals(values: Column) -> Column:
    """Compute prefix sums by stride doubling, avoiding the quadratic cost of array appends."""

    def add_stride(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            totals, lambda x, i: x + F.coalesce(F.get(totals, i - stride), zero)
        )

    zero = F.lit(0)
    return _bind(
        values,
        lambda v: F.aggregate(
            F.sequence(zero, F.ceil(F.log2(F.size(v)))), v, add_stride
        ),
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for every array element when it is used inside a lambda.
    """
    return F.transform(F.array(value), func)[0]
