"""Secret detection and redaction using only built-in Spark functions, with no Python UDFs and no shuffle.

Three regexes match known secret formats. Any other long token is flagged if it appears random. Its encoding is inferred
as the smallest alphabet that contains it, and four tests compare it with uniform draws from that alphabet: chi-squared
over symbols, chi-squared over character classes, runs, and serial correlation. A prefix or path would mask a key's
alphabet, so long subtokens delimited by ``_``, ``-``, ``/`` and ``+`` are also tested.

Passing randomness tests is weak evidence for a short token, so the null hypothesis is reversed: the token is ordinary
text, whose statistics are at least ``effect * sqrt(length)`` from those of random tokens. The resulting p-values shrink
with length, and the Benjamini-Hochberg procedure over each document's tokens controls the false discovery rate.
"""

import codecs
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    cbrt,
    coalesce,
    concat,
    decode,
    encode,
    exp,
    flatten,
    get,
    instr,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tiercast.functions.values import column
from tiercast.llm.expressions import array_sum, let, cumulative_sums
from tiercast.llm.frames import text_or_empty, with_struct_fields
from tiercast.operators.partitions import repartition_small_input

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_RUN_PATTERN = "[0-9a-f]{16,}"
SECRET_KINDS = ("assign", "access", "hex", "random")

# Alphabets of common encodings, smallest first: hex, base32, base36, base62, base64 and URL-safe base64.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_uppercase + string.ascii_lowercase,
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "_-",
)
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")
# Character classes used to extract subtokens. Standard and URL-safe base64 keys can contain some of the delimiters.
PART_SYMBOLS = ("[A-Za-z0-9]", "[A-Za-z0-9+]", "[A-Za-z0-9+/]", "[A-Za-z0-9_-]")
# A token whose statistics are this far from random is treated as ordinary text, regardless of its length.
MAX_NULL_DISTANCE = 7.0
RUNS_SERIAL_CORRELATION = 0.75

_SPANS_TYPE = "array<struct<start:int,kind:int,end:int,token:string>>"


@dataclass(frozen=True)
class RandomnessTestSuite:
    min_length: int = 20
    effect: float = 1.0
    false_discovery_rate: float = 0.05

    def p_value(self, token: Column) -> Column:
        """Return the probability that ordinary text looks this random; 1 for words, numbers and unknown encodings."""
        alphabet = coalesce(
            *(when(token.rlike(f"^[{symbols}]+$"), symbols) for symbols in ALPHABETS)
        )
        n_classes = sum(
            token.rlike(pattern).cast("int") for pattern in CHARACTER_CLASSES[:3]
        )
        null_distance = least(self.effect * sqrt(length(token)), lit(MAX_NULL_DISTANCE))

        def compute_p_value(symbols: Column) -> Column:
            p_value = let(
                sqrt(randomness_statistic(token, symbols)) - null_distance, _normal_cdf
            )
            return when(symbols.isNotNull(), p_value).otherwise(1.0)

        return when(n_classes > 1, let(alphabet, compute_p_value)).otherwise(1.0)

    def spans(self, text: Column) -> Column:
        def filter_significant(tokens: Column) -> Column:
            p_values = transform(
                tokens, lambda span: let(rtrim(span.token, lit("=")), self.p_value)
            )
            return let(
                p_values,
                lambda p: let(
                    self._cutoff(p),
                    lambda cutoff: F.filter(tokens, lambda _, i: p[i] <= cutoff),
                ),
            )

        candidates = self._runs(text, "[A-Za-z0-9+/_-]")
        return let(
            let(flatten(transform(candidates, self._with_parts)), filter_significant),
            _merge_overlapping_spans,
        )

    def _runs(self, text: Column, char_class: str) -> Column:
        return _find_match_spans(
            text, f"{char_class}{{{self.min_length},}}={{0,2}}", "random"
        )

    def _with_parts(self, span: Column) -> Column:
        """Return the deduplicated spans of a token and its subtokens of at least ``min_length`` characters."""

        def to_absolute_offsets(part: Column) -> Column:
            return part.withField("start", span.start + part.start).withField(
                "end", span.start + part.end
            )

        parts = transform(
            concat(
                *(self._runs(span.token, char_class) for char_class in PART_SYMBOLS)
            ),
            to_absolute_offsets,
        )
        return when(
            span.token.rlike("[+/_-]"), _deduplicate_spans(array_append(parts, span))
        ).otherwise(array(span))

    def _cutoff(self, p_values: Column) -> Column:
        step = self.false_discovery_rate / size(p_values)
        return array_max(
            F.filter(
                sort_array(p_values), lambda p_value, rank: p_value <= step * (rank + 1)
            )
        )


def randomness_statistic(token: Column, alphabet: Column) -> Column:
    """Sum the four test statistics. For a random token, the sum is roughly chi-squared with 4-6 degrees of freedom."""

    def combine_statistics(values: Column) -> Column:
        n = size(values).cast("double")
        k = length(alphabet).cast("double")
        counts = transform(
            split(alphabet, ""), lambda symbol: n - length(replace(token, symbol))
        )
        chi_squared = (
            array_sum(transform(counts, lambda count: count * count)) * k / n - n
        )
        # The Wilson-Hilferty cube-root transform makes a chi-squared variable approximately normal.
        variance = 2 / (9 * (k - 1))
        uniformity = (cbrt(chi_squared / (k - 1)) - 1 + variance) / sqrt(variance)

        def scaled_pairwise_sum(term: Callable[[Column, Column], Column]) -> Column:
            n_pairs = size(values) - 1
            return array_sum(
                zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), term)
            ) / sqrt(n - 1)

        # A run ends wherever two adjacent symbols fall on opposite sides of the alphabet's midpoint.
        runs = scaled_pairwise_sum(lambda left, right: signum(left * right))
        serial = scaled_pairwise_sum(lambda left, right: left * right) / (
            (k * k - 1) / 12
        )
        # Both tests use the same adjacent pairs, so keep only the residual that the runs statistic does not explain.
        serial = (serial - RUNS_SERIAL_CORRELATION * runs) / (
            1 - RUNS_SERIAL_CORRELATION**2
        ) ** 0.5
        class_chi_squared = sum(
            _chi_squared_term(token, alphabet, lit(pattern))
            for pattern in CHARACTER_CLASSES
        )
        return uniformity**2 + class_chi_squared + runs**2 + serial**2

    centred = transform(
        split(token, ""),
        lambda symbol: instr(alphabet, symbol) - (length(alphabet) + 1) / 2,
    )
    return let(centred, combine_statistics)


def find_secret_spans(
    text: Column, test_suite: RandomnessTestSuite = RandomnessTestSuite()
) -> Column:
    """Return ``(kind, start, end)`` spans sorted by start, then kind. Offsets are 0-based code points, end exclusive."""

    def is_long_enough(span: Column) -> Column:
        return (
            length(regexp_extract(span.token, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def find_all_spans(full_text: Column) -> Column:
        return concat(
            F.filter(
                _find_match_spans(full_text, ASSIGNMENT_PATTERN, "assign"),
                is_long_enough,
            ),
            _find_match_spans(full_text, ACCESS_KEY_PATTERN, "access"),
            _find_match_spans(full_text, HEX_RUN_PATTERN, "hex"),
            test_suite.spans(full_text),
        )

    def to_output_struct(span: Column) -> Column:
        return struct(
            lit(list(SECRET_KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return transform(sort_array(let(text, find_all_spans)), to_output_struct)


def with_secrets(
    docs: DataFrame,
    test_suite: RandomnessTestSuite = RandomnessTestSuite(),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column by applying ``find_secret_spans`` to each full text. Spans of different kinds may overlap.

    Null and empty texts have no spans. Duplicate rows are preserved, and an existing ``secrets`` column is overwritten.
    """
    return with_struct_fields(
        repartition_small_input(docs),
        struct(find_secret_spans(text_or_empty(text_col), test_suite).alias("secrets")),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    test_suite: RandomnessTestSuite = RandomnessTestSuite(),
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret with ``placeholder``. Overlapping or adjacent spans share a single placeholder.

    All rows and other columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    full_text = text_or_empty(text_col)

    def redact(spans: Column) -> Column:
        return when(size(spans) == 0, column(text_col)).otherwise(
            array_join(_around(full_text, spans), placeholder)
        )

    return with_struct_fields(
        repartition_small_input(docs),
        struct(let(find_secret_spans(full_text, test_suite), redact).alias(text_col)),
    )


def _find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return spans of the leftmost non-overlapping matches, deriving offsets from the match and gap lengths."""

    def build_span(token: Column, end: Column) -> Column:
        fields = {
            "start": end - length(token),
            "kind": lit(SECRET_KINDS.index(kind)),
            "end": end,
            "token": token,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(tokens))
        ends = cumulative_sums(
            zip_with(gaps, tokens, lambda gap, token: length(gap) + length(token))
        )
        return when(size(tokens) > 0, zip_with(tokens, ends, build_span)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate spans by sorting them, because ``array_distinct`` is quadratic on structs."""

    def drop_adjacent_duplicates(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: ~span.eqNullSafe(get(sorted_spans, index - 1)),
        )

    return let(sort_array(spans), drop_adjacent_duplicates)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge each group of overlapping spans by extending the first to the group's end. ``spans`` must be sorted by start."""

    def merge(ends: Column) -> Column:
        first_spans = F.filter(
            spans,
            lambda span, index: (index == 0) | (span.start >= get(ends, index - 1)),
        )
        group_ends = F.filter(
            ends, lambda end, index: coalesce(get(spans, index + 1).start, end) >= end
        )
        return zip_with(
            first_spans, group_ends, lambda span, end: span.withField("end", end)
        )

    return let(sort_array(spans.end), merge)


def _around(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the spans, which may overlap."""
    # With starts and ends sorted independently, a gap exists exactly where a start is greater than the previous end.
    gap_starts = array_prepend(sort_array(spans.end), 0)
    gap_ends = array_append(sort_array(spans.start), length(text))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda low, high: struct(low.alias("low"), (high - low).alias("size")),
    )
    gaps = F.filter(
        gaps,
        lambda gap, index: (gap["size"] > 0) | (index == 0) | (index == size(spans)),
    )

    def extract_gap(utf32_bytes: Column, gap: Column) -> Column:
        code_points = substring(utf32_bytes, 4 * gap.low + 1, 4 * gap["size"])
        return decode(concat(lit(codecs.BOM_UTF32_BE), code_points), "UTF-32")

    # Slicing UTF-8 by code point rescans from the start each time; fixed-width UTF-32 allows random access.
    return let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: transform(gaps, lambda gap: extract_gap(utf32_bytes, gap)),
    )


def _chi_squared_term(token: Column, alphabet: Column, pattern: Column) -> Column:
    expected_count = regexp_count(alphabet, pattern) / length(alphabet) * length(token)
    return let(
        expected_count,
        lambda expected: when(
            expected > 0, (regexp_count(token, pattern) - expected) ** 2 / expected
        ).otherwise(0.0),
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with Page's logistic formula, accurate to within 0.0002."""
    return 1 / (1 + exp(-1.5976 * z - 0.070566 * z**3))
