"""Suggest ontology terms for unmapped variables, based on curated mappings.

Each variable is represented by text features (the `cue` column): its name, its full label and
question, and their word n-grams of length one to three. The model is a table of feature-to-term
association rules, where confidence is the fraction of the feature's examples that have the term.
Training examples are the mapped variables and the term labels themselves, so a term that has
never been mapped can still be suggested.

A term's score for a variable is the maximum over its matching rules. A variable's top terms are
therefore among the top terms of its features, so pruning the rules to those is lossless. There
are no pairwise comparisons between variables, and the cost is linear in the amount of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answermill.functions.expressions import let_sql
from answermill.operators.catalog import get_documented_variables
from answermill.operators.codebook import VARIABLE_KEYS
from answermill.operators.skew import salted_join, aggregate_for_skew_join
from answermill.operators.terms import (
    get_mapped_terms,
    get_term_labels,
    get_preferred_labels,
)
from answermill.sources.scratch import ScratchFolder

MAX_PHRASE_WORDS = 3

# Smoothing pseudo-count added to each feature's total, which lowers the score of rare features.
PRIOR_EXAMPLES = 1

# N-grams are down-weighted because they are less informative than a name or a full text.
PHRASE_WEIGHT = 0.5

# Variables recur across survey cycles, so features are extracted once per distinct set of texts.
_TEXT_COLUMNS = ["variable_name", "label", "question"]


def suggest_terms(
    variable_docs: DataFrame,
    variable_mappings: DataFrame,
    ontology_links: DataFrame,
    n_suggestions: int = 3,
) -> DataFrame:
    """Return the top-scoring terms for each documented variable that has no mapping.

    The result has the variable keys, `term_rank`, `term`, `term_label`, a `score` below 1 and the
    matching feature as `evidence`. Only terms that have a label in the ontology are suggested.
    """
    preferred_labels = get_preferred_labels(ontology_links)
    mapped = get_documented_variables(
        get_mapped_terms(variable_mappings), F.col("term")
    ).distinct()
    text_columns = F.expr("coalesce(sas_label, '') label"), F.expr(
        "coalesce(english_text, '') question"
    )
    docs = get_documented_variables(variable_docs, *text_columns).distinct()
    examples = _count_training_examples(
        docs,
        mapped.join(preferred_labels, "term", "semi"),
        get_term_labels(ontology_links),
    )
    scratch = ScratchFolder(docs.sparkSession, "rules")
    rules = scratch.store(_learn_rules(examples, n_suggestions))
    unmapped = docs.join(mapped, VARIABLE_KEYS, "anti")
    scored = apply_rules(
        scratch.store(unmapped.select(*_TEXT_COLUMNS).distinct()), rules
    )
    top_terms_by_text = aggregate_for_skew_join(
        _select_top_terms(scored, _TEXT_COLUMNS, n_suggestions),
        _TEXT_COLUMNS,
        F.expr("collect_list(struct(term, rule)) AS shortlist"),
    )
    candidates = unmapped.join(top_terms_by_text, _TEXT_COLUMNS).selectExpr(
        *VARIABLE_KEYS, "inline(shortlist)"
    )
    return (
        _select_top_terms(candidates, VARIABLE_KEYS, n_suggestions)
        .join(preferred_labels, "term")
        .selectExpr(
            *VARIABLE_KEYS,
            "term_rank",
            "term",
            "term_label",
            "rule.score",
            "rule.cue evidence",
        )
    )


def apply_rules(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join texts to each `term` and `rule` matching their features, salting frequent features."""
    matched = salted_join([_explode_features(texts), rules], ["cue"])
    return matched.selectExpr(*_TEXT_COLUMNS, "term", "struct(score, cue) AS rule")


def _text_features_sql(text: str) -> str:
    """Build SQL for an array of one `text:` feature (all tokens) and a `words:` one per n-gram."""
    ngrams_sql = ", ".join(
        f"transform(words, (word, i) -> concat_ws(' ', 'words:', slice(words, i + 1, {length})))"
        for length in range(1, MAX_PHRASE_WORDS + 1)
    )
    features_sql = f"if(size(words) = 0, words, concat(array(concat_ws(' ', 'text:', words)), {ngrams_sql}))"
    return let_sql(
        "words",
        rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}]+', 0)",
        features_sql,
    )


def _explode_features(texts: DataFrame) -> DataFrame:
    feature_arrays = [
        "array('name: ' || variable_name)",
        *map(_text_features_sql, ("label", "question")),
    ]
    features_sql = f"array_distinct(concat({', '.join(feature_arrays)}))"
    return texts.selectExpr("*", f"explode({features_sql}) AS cue").dropna(subset="cue")


def _count_training_examples(
    docs: DataFrame, mapped: DataFrame, term_labels: DataFrame
) -> DataFrame:
    """Count examples per text and term. Rows with a null term hold the total for the text."""
    null_term = F.lit(None).cast("string")
    mapped_with_totals = mapped.union(mapped.withColumn("term", null_term).distinct())
    variable_counts = (
        docs.join(mapped_with_totals, VARIABLE_KEYS)
        .groupBy(*_TEXT_COLUMNS, "term")
        .count()
    )
    distinct_labels = term_labels.dropna().distinct()
    return variable_counts.union(
        distinct_labels.selectExpr(
            "NULL", "term_label", "''", "explode(array(term, NULL))", "1"
        )
    )


def _learn_rules(examples: DataFrame, n_terms: int) -> DataFrame:
    """Return (cue, term, score) for the top terms of each feature.

    The feature's total (its null-term row) ranks first, so one extra rank is kept until scoring.
    """
    feature_window = Window.partitionBy("cue")
    weight = F.when(F.col("cue").startswith("words:"), PHRASE_WEIGHT).otherwise(1)
    return (
        _explode_features(examples)
        .groupBy("cue", "term")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "rank", F.row_number().over(feature_window.orderBy(F.desc("count"), "term"))
        )
        .where(F.col("rank") <= n_terms + 1)
        .withColumn(
            "score",
            weight
            * F.col("count")
            / (F.max("count").over(feature_window) + PRIOR_EXAMPLES),
        )
        .select("cue", "term", "score")
        .dropna()
    )


def _select_top_terms(
    scored: DataFrame, group_keys: list[str], n_terms: int
) -> DataFrame:
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("rule.score"), "term")
    return (
        scored.groupBy(*group_keys, "term")
        .agg(F.max("rule").alias("rule"))
        .withColumn("term_rank", F.row_number().over(rank_window))
        .where(F.col("term_rank") <= n_terms)
    )
