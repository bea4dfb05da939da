"""Detect and mask credentials using regex patterns and a string randomness model.

A scan is a single Spark SQL projection, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import let_sql
from answermill.llm.corpus import TEXT_SQL
from answermill.llm.markov import RandomnessModel

# Maps each kind to (regex, trailing capture group holding the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?"
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

# Runs of at least MIN_RANDOM_LENGTH characters from the model's alphabet are scored. The whole run
# is flagged as a secret if any substring of at least that length scores above MIN_LOG_RATIO.
MIN_RANDOM_LENGTH = 16
MIN_LOG_RATIO = 10.0


def secret_spans(
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    *,
    values_only: bool = False,
) -> Column:
    """Return the secrets in `text` as an array of (kind, start, end) in code points, end exclusive.

    Spans are sorted by start, then by kind: `PATTERNS` order followed by `RANDOM_KIND`. Each kind
    is matched independently from left to right, so spans of different kinds may overlap. A span
    covers the whole match, so an assignment span starts at the keyword, or at the value if
    `values_only` is set. A null or empty text has no spans. Long texts are scanned without
    truncation, in roughly linear time.
    """
    rules = {
        kind: (pattern, group, f"length(hit.value) >= {min_length}")
        for kind, (pattern, group, min_length) in PATTERNS.items()
    }
    is_random_sql = (
        f"{model.log_ratio_sql('hit.value', MIN_RANDOM_LENGTH)} > {min_log_ratio}"
    )
    rules[RANDOM_KIND] = (f"[A-Za-z0-9+/_-]{{{MIN_RANDOM_LENGTH},}}", 0, is_random_sql)
    span_text_sql = "hit.value" if values_only else "hit.whole"
    span_exprs = [
        f"""transform(filter({_regex_matches_sql(pattern, group)}, hit -> {predicate}), hit -> struct(
            hit.stop - length({span_text_sql}) AS start, {rank} AS rank, '{kind}' AS kind,
            hit.stop AS stop))"""
        for rank, (kind, (pattern, group, predicate)) in enumerate(rules.items())
    ]
    span_struct_sql = (
        "named_struct('kind', span.kind, 'start', span.start, 'end', span.stop)"
    )
    return F.expr(
        f"transform(sort_array(concat({', '.join(span_exprs)})), span -> {span_struct_sql})"
    )


def find_secrets(documents: DataFrame, model: RandomnessModel, **options) -> DataFrame:
    """Return (doc_id, spans) for every row, including null or duplicate ids; see `secret_spans`.

    Other columns are ignored, and empty input produces empty output.
    """
    # Use a generator so the spans are computed once, however often they are referenced downstream.
    spans = F.explode(F.array(secret_spans(model, **options)))
    return documents.select("doc_id", "text").select("doc_id", spans.alias("spans"))


def mask_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    mask: str = "[REDACTED]",
    *,
    length_column: str = "n_chars",
    **options,
) -> DataFrame:
    """Replace secrets in `text` with `mask`, merging overlaps and preserving all rows and columns.

    For assignments, only the value is masked. If `length_column` exists, it is updated for masked
    rows. All other rows, including those with a null text, are unchanged.
    """
    packed_df = documents.select(F.struct("*").alias("row"), "text")
    value_spans = secret_spans(model, values_only=True, **options)
    scanned_df = packed_df.select("*", F.explode(F.array(value_spans)).alias("spans"))
    # Unmasked text lies between the running maximum of the span ends and the next span start.
    running_max_end_sql = _prefix_scan_sql(
        "transform(spans, span -> span.end)", "greatest({}, {})"
    )
    gaps_sql = f"""filter(
        zip_with(array_prepend({running_max_end_sql}, 0), array_append(spans.start, size(letters)),
            (start, stop) -> struct(start + 1 AS first, stop - start AS length)),
        gap -> gap.length >= 0)"""
    unmasked_segments_sql = f"""transform({gaps_sql}, gap -> if(gap.length = 0, '', array_join(
        transform(sequence(gap.first, gap.first + gap.length - 1), n -> letters[n - 1]), '')))"""
    masked_text = F.array_join(
        F.expr(let_sql("letters", "split(text, '')", unmasked_segments_sql)), mask
    )
    columns = {name: F.col("row")[name] for name in documents.columns}
    for name, value in {
        "text": masked_text,
        length_column: F.length(masked_text),
    }.items():
        if name in columns:
            columns[name] = F.when(F.size("spans") > 0, value).otherwise(columns[name])
    return scanned_df.select(*(column.alias(name) for name, column in columns.items()))


def _regex_matches_sql(pattern: str, group: int) -> str:
    """Build SQL for (whole, value, stop) per match; `stop` is a prefix sum of gap and match lengths."""
    gaps_sql = f"slice(split(text, r'{pattern}'), 1, size(found))"
    lengths_sql = (
        f"zip_with({gaps_sql}, found, (gap, whole) -> length(gap) + length(whole))"
    )
    value_sql = f"regexp_extract(whole, r'{pattern}', {group})" if group else "whole"
    end_offsets_sql = _prefix_scan_sql(lengths_sql, "{} + {}")
    match_struct_sql = f"struct(whole AS whole, {value_sql} AS value, stop AS stop)"
    matches_sql = (
        f"zip_with(found, {end_offsets_sql}, (whole, stop) -> {match_struct_sql})"
    )
    extract_all_sql = f"regexp_extract_all({TEXT_SQL}, r'{pattern}', 0)"
    return let_sql(
        "found", extract_all_sql, f"if(size(found) = 0, array(), {matches_sql})"
    )


def _prefix_scan_sql(values_sql: str, combine_template: str) -> str:
    """Build SQL for an inclusive scan of a non-empty array, by doubling: O(n log n), not O(n^2)."""
    combined_sql = combine_template.format("own", "scan[place - shiftleft(1, level)]")
    step_sql = f"transform(scan, (own, place) -> if(place < shiftleft(1, level), own, {combined_sql}))"
    levels_sql = "sequence(0, int(log2(size(numbers))))"
    return let_sql(
        "numbers",
        values_sql,
        f"aggregate({levels_sql}, numbers, (scan, level) -> {step_sql})",
    )
