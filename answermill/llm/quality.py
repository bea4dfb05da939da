"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source.

Everything here is Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answermill.functions.expressions import let_sql
from answermill.llm.chi_square import chi_square_quantile
from answermill.llm.corpus import TEXT_SQL, row_key, exclude_rows_by_key, words_sql
from answermill.llm.robust_covariance import (
    fit_robust_estimates,
    shrink_estimates,
    squared_distance,
)
from answermill.sources.scratch import ScratchFolder

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature expression to its number of independent trials, n. The transforms stabilize the
# sampling variance at about 1 / 4n. Character classes are correlated within a word, so each word
# counts as one trial, and a repetition covers at least six words.
FEATURES = {
    "ln(word_chars / n_words)": "n_words",
    "asin(sqrt(n_symbols / word_chars))": "n_words",
    "asin(sqrt(n_capitals / word_chars))": "n_words",
    "asin(sqrt(n_non_letters / word_chars))": "n_words",
    "asin(sqrt(n_dup_lines / n_lines))": "n_lines",
    "asin(sqrt(n_repeat_words / n_words))": "n_words / 6",
}

_ROW_KEY_COLUMNS = ("text", "lang", "source")


def evaluate_quality(
    documents: DataFrame,
    *,
    support: float = 0.7,
    confidence: float = 0.99999,
    prior_texts: float = 50,
) -> DataFrame:
    """Return doc_id, `COUNT_COLUMNS`, base_failed, kept, distance and row_key for each row.

    A text fails the base rules if it has fewer than 50 words, or if more than half of its words are
    in repeated trigrams. The remaining texts are deduplicated and used to fit a minimum covariance
    determinant estimate of `FEATURES` per language and source. Each estimate is shrunk towards the
    language-level estimate, with equal weights when the source has `prior_texts` texts. A text is
    kept if its squared Mahalanobis distance is within the chi-square quantile at `confidence`. The
    distance is adjusted for the higher sampling variance of shorter-than-usual texts.

    A null text has no words and fails. A null language or source forms its own group. Every row is
    evaluated, even if its id is null or duplicated, and identical texts in a group get the same
    result. Long texts are evaluated without truncation, in O(n log n). Other columns are ignored,
    and empty input produces empty output.
    """
    spark = documents.sparkSession
    n_features = len(FEATURES)
    stats_df = ScratchFolder(spark, "text-statistics").store(
        _compute_text_stats(documents)
    )
    source_key_sql = (
        "named_struct('lang', lang, 'source', source, 'all_sources', false)"
    )
    language_key_template = (
        "named_struct('lang', {}, 'source', string(NULL), 'all_sources', true)"
    )
    with ScratchFolder(spark, "points") as scratch:
        features_df = stats_df.where("NOT base_failed").select(
            "lang", "source", "point", "errors", "row_key.content"
        )
        features_df = scratch.store(features_df.distinct())
        groups_sql = f"explode(array({source_key_sql}, {language_key_template.format('lang')})) AS group"
        estimates = fit_robust_estimates(
            features_df.selectExpr(groups_sql, "point", "errors"), n_features, support
        )

    language_key = F.expr(language_key_template.format("group.lang"))
    estimates = shrink_estimates(estimates, language_key, n_features, prior_texts)
    scored_df = estimates.join_to(stats_df.withColumn("group", F.expr(source_key_sql)))
    scored_df = scored_df.withColumn(
        "squared", squared_distance(n_features) / _variance_inflation(n_features)
    )
    is_inlier = F.col("squared") <= chi_square_quantile(confidence, len(FEATURES))
    return scored_df.select(
        "row_key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.round(F.sqrt(F.abs("squared")), 4).alias("distance"),
        "row_key",
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    rejected_df = evaluate_quality(documents, **options).where("NOT kept")
    return exclude_rows_by_key(documents, row_key(*_ROW_KEY_COLUMNS), rejected_df)


def _variance_inflation(n_features: int) -> Column:
    """Return the factor by which extra sampling error inflates the variance of a short text."""
    noise_fractions = (
        f"least(power(floors[{i}], 2) * precision[{i * (n_features + 1)}], 1)"
        for i in range(n_features)
    )
    mean_noise_fraction = f"({' + '.join(noise_fractions)}) / {n_features}"
    return F.expr(
        f"1 + {mean_noise_fraction} * greatest(power(errors[0] / floors[0], 2) - 1, 0)"
    )


def _compute_text_stats(documents: DataFrame) -> DataFrame:
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(chars)",
        "n_symbols": _count_chars_sql("[#*$%&|<>]"),
        "n_capitals": _count_chars_sql(r"\p{Lu}"),
        "n_non_letters": _count_chars_sql(r"[^\p{L}\p{M}]"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeat_words_sql(),
    }
    stats_sql = f"struct({', '.join(f'bigint({expr}) AS {name}' for name, expr in count_exprs.items())})"
    lines_sql = rf"filter(split({TEXT_SQL}, '\n'), line -> line RLIKE r'\S')"
    stats_sql = let_sql(
        "lines", lines_sql, let_sql("chars", "array_join(words, '')", stats_sql)
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    std_errors_sql = ", ".join(
        f"0.5 / sqrt({n_trials})" for n_trials in FEATURES.values()
    )
    return (
        documents.select(
            row_key(*_ROW_KEY_COLUMNS),
            F.col("lang").cast("string"),
            F.col("source").cast("string"),
            F.expr(f"inline(array({let_sql('words', words_sql(), stats_sql)}))"),
        )
        .withColumn("base_failed", F.expr(base_failed_sql))
        .withColumn(
            "point", F.expr(f"if(base_failed, NULL, array({', '.join(FEATURES)}))")
        )
        .withColumn("errors", F.expr(f"if(base_failed, NULL, array({std_errors_sql}))"))
    )


def _count_chars_sql(char_class: str) -> str:
    return f"length(array_join(regexp_extract_all(chars, r'{char_class}+', 0), ''))"


def _repeat_words_sql() -> str:
    """Build SQL that counts the `words` covered by a repeated trigram, in O(n log n).

    Trigrams are sorted as integers that pack a hash and a position. Only those with matching
    hashes are built as strings and compared.
    """
    trigram_hashes = """transform(slice(words, 3, size(words)),
        (third, i) -> shiftleft(xxhash64(words[i], words[i + 1], third), 32) + i)"""
    candidate_keys = _duplicate_items_sql(trigram_hashes, "shiftright({}, 32)")
    candidate_trigrams = f"""transform(transform({candidate_keys}, key -> int(key & 2147483647)),
        i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS phrase, i AS start))"""
    repeated_trigrams = _duplicate_items_sql(candidate_trigrams, "{}.phrase")
    covered_positions = f"transform({repeated_trigrams}, found -> sequence(found.start, found.start + 2))"
    return f"size(array_distinct(flatten({covered_positions})))"


def _duplicate_items_sql(items_sql: str, key_template: str) -> str:
    """Build SQL that selects array items with a duplicate key. Items must sort by that key."""
    current_key, previous_key, next_key = (
        key_template.format(x) for x in ("item", "get(line, n - 1)", "get(line, n + 1)")
    )
    duplicates_sql = f"filter(line, (item, n) -> {current_key} = {previous_key} OR {current_key} = {next_key})"
    return let_sql("line", f"sort_array({items_sql})", duplicates_sql)
