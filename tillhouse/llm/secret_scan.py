"""Detect and redact credentials using built-in Spark functions, without a shuffle.

Three regex patterns detect secrets with a recognizable format. Other secrets are detected by their entropy: a window
slides over each long run of a character class, and its Shannon entropy is compared with the class's threshold.
"""

from __future__ import annotations

import codecs
import math
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.expressions import let, prefix_scan


class SecretPattern(NamedTuple):
    """A match of `regex` is a secret if its `group` has at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """A regex character class (`characters`, without brackets) and its entropy threshold (`min_bits` per character)."""

    kind: str
    characters: str
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 3.0),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_=-", 3.8),
)
ALLOW_LIST = (
    r"[0-9+/_=-]+",  # numbers and dates
    r"[A-Z+/_=-]+",  # constants
    r"(?:[A-Z]?[a-z]{2,}+|[a-z]|(?<![A-Za-z])[0-9]++(?![A-Za-z])|[+/_=-])++",  # words, identifiers and paths
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",  # placeholders and sequential characters
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Runs that fully match an `allow_list` regex are excluded from entropy detection."""

    patterns: tuple[SecretPattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    window: int = 20
    allow_list: tuple[str, ...] = ALLOW_LIST


def _matches(text: Column, regex: str) -> Column:
    """Return the leftmost non-overlapping matches as (`value`, `end`), deriving offsets from gap and match lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)), add
        )
        spans = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), add_end_offsets)


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any `window` consecutive characters.

    `candidate` must have at least `window` characters. Entropy is log2(window) - sum(c * log2(c)) / window over the
    character counts c. The sum is updated incrementally: each step changes only the counts and terms of the
    characters entering and leaving the window.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = lit([higher - lower for lower, higher in zip(terms, terms[1:])])

    def compute_max_entropy(symbols: Column) -> Column:
        def update_state(state: Column, index: Column) -> Column:
            entering = get(symbols, index)
            leaving = get(symbols, index - window)
            is_same_symbol = entering.eqNullSafe(leaving).cast("int")
            increase = get(deltas, get(state.counts, entering) - is_same_symbol)
            total = (
                state.total
                + increase
                - coalesce(get(deltas, get(state.counts, leaving) - 1), lit(0.0))
            )
            counts = transform(
                state.counts,
                lambda count, symbol: count
                + (symbol == entering).cast("int")
                - symbol.eqNullSafe(leaving).cast("int"),
            )
            return make_state(
                counts, total, least(state.least, when(index >= window - 1, total))
            )

        initial = make_state(
            array_repeat(lit(0), array_max(symbols) + 1),
            lit(0.0),
            lit(None).cast("double"),
        )
        return (
            math.log2(window)
            - aggregate(
                sequence(lit(0), size(symbols) - 1), initial, update_state
            ).least
            / window
        )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def encode_symbols(characters: Column) -> Column:
        return let(
            array_distinct(characters),
            lambda alphabet: transform(
                characters, lambda char: array_position(alphabet, char).cast("int") - 1
            ),
        )

    return let(let(split(candidate, ""), encode_symbols), compute_max_entropy)


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return the secrets in a text as an array of (`kind`, `start`, `end`), or an empty array for null text.

    Offsets are zero-based code point positions, and `end` is exclusive. A pattern span covers the whole match, and
    an entropy span the whole run. Spans are sorted by start offset, then by rule order. Spans of different kinds may
    overlap, but an entropy span is dropped if an earlier rule reported the same offsets.
    """
    text = coalesce(text, lit(""))
    allow_regex = "|".join(f"^(?:{regex})$" for regex in rules.allow_list) or "(?!)"

    def build_spans(matches: Column, rank: int) -> Column:
        def to_span(match: Column) -> Column:
            start = match.end - length(match.value)
            return struct(
                start.alias("start"), lit(rank).alias("rank"), match.end.alias("end")
            )

        return transform(matches, to_span)

    def find_pattern_matches(rule: SecretPattern) -> Column:
        return F.filter(
            _matches(text, rule.regex),
            lambda match: length(regexp_extract(match.value, rule.regex, rule.group))
            >= rule.min_length,
        )

    def find_entropy_matches(rule: CharacterClass) -> Column:
        return F.filter(
            _matches(text, f"[{rule.characters}]{{{rules.window},}}"),
            lambda run: ~run.value.rlike(allow_regex)
            & (max_window_entropy(run.value, rules.window) >= rule.min_bits),
        )

    def should_keep(spans: Column, span: Column, index: Column) -> Column:
        preceding = F.slice(
            spans,
            greatest(index - len(kinds), lit(0)) + 1,
            least(index, lit(len(kinds))),
        )
        is_duplicate = exists(
            preceding,
            lambda other: (other.start == span.start) & (other.end == span.end),
        )
        return (span.rank < len(rules.patterns)) | ~is_duplicate

    kinds = [rule.kind for rule in rules.patterns + rules.classes]
    matches_by_rule = [
        *map(find_pattern_matches, rules.patterns),
        *map(find_entropy_matches, rules.classes),
    ]
    all_spans = concat(
        *(build_spans(matches, rank) for rank, matches in enumerate(matches_by_rule))
    )
    deduped = let(
        sort_array(all_spans),
        lambda spans: F.filter(spans, lambda span, i: should_keep(spans, span, i)),
    )
    return transform(
        deduped,
        lambda span: struct(
            lit(kinds)[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return `doc_id` and the detected `spans` for every input row, including duplicates."""
    return docs.select("doc_id", secret_spans(col("text"), rules).alias("spans"))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping spans with one placeholder. UTF-32 allows constant-time indexing for slices."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span.start >= prev_end,
                concat(decode_slice(prev_end, span.start), lit(placeholder)),
            )

        suffix = decode_slice(array_max(max_ends), (length(utf32) / 4).cast("int"))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    max_ends = prefix_scan(transform(spans, lambda span: span.end), greatest)
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_redacted_text(utf32, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, keeping all rows.

    Texts without secrets, null texts and other columns are unchanged. In a text that contains a secret, invalid
    UTF-8 bytes become U+FFFD.
    """
    text = col("text")
    redacted = let(
        secret_spans(text, rules), lambda spans: _redact_spans(text, spans, placeholder)
    )
    return docs.withColumn("text", redacted)
