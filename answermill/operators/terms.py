"""Ontology terms and the variables mapped to them. Term identifiers are compared exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.functions.text import normalize_text, normalize_name
from answermill.operators.codebook import VARIABLE_KEYS
from answermill.operators.graph import find_ancestors, find_descendants
from answermill.operators.skew import salted_join, aggregate_for_skew_join

SCORE_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def get_parent_edges(ontology_links: DataFrame) -> DataFrame:
    """Return (term, ancestor) for each term and direct parent."""
    return _links(ontology_links, "edge", "ancestor").dropna()


def get_equivalences(ontology_links: DataFrame) -> DataFrame:
    """Return (term, other) for each pair of identifiers that are declared equivalent."""
    return _links(ontology_links, "dbxref", "other").dropna()


def get_term_labels(ontology_links: DataFrame) -> DataFrame:
    """Return (term, term_label) per label row. A term may have several labels, or a null one."""
    return _links(ontology_links, "label", "term_label").dropna(subset="term")


def get_preferred_labels(ontology_links: DataFrame) -> DataFrame:
    """Return the lexicographically smallest label of each term that has a label row."""
    min_label = F.min("term_label").alias("term_label")
    return aggregate_for_skew_join(get_term_labels(ontology_links), ["term"], min_label)


def get_mapped_terms(variable_mappings: DataFrame) -> DataFrame:
    """Return the normalized variable keys, `term` and numeric `score` of each complete mapping."""
    score = F.when(F.col("mapping_score").rlike(SCORE_PATTERN), F.col("mapping_score"))
    return variable_mappings.dropna(
        subset=[*VARIABLE_KEYS, "mapped_term_curie"]
    ).select(
        *(normalize_text(name).alias(name) for name in VARIABLE_KEYS),
        F.col("mapped_term_curie").alias("term"),
        score.cast("double").alias("score"),
    )


def select_best_terms(
    variable_mappings: DataFrame, ontology_links: DataFrame
) -> DataFrame:
    """Return each variable's top-scoring term and its label, breaking ties by lowest term id."""
    return (
        get_mapped_terms(variable_mappings)
        .groupBy(*VARIABLE_KEYS, "term")
        .agg(F.max("score").alias("score"))
        .groupBy(*VARIABLE_KEYS)
        .agg(
            F.expr("min(struct(score IS NULL, -score, term, score)) AS best"),
            F.count("*").alias("n_terms"),
        )
        .select(*VARIABLE_KEYS, "best.term", "best.score", "n_terms")
        .join(get_preferred_labels(ontology_links), "term", "left")
        .select(*VARIABLE_KEYS, "term", "score", "term_label", "n_terms")
    )


def roll_up_mappings(
    variable_mappings: DataFrame, ontology_links: DataFrame
) -> DataFrame:
    """Count the variables mapped to each labelled term, to its descendants, and to either."""
    direct = get_mapped_terms(variable_mappings).drop("score")
    inherited = salted_join(
        [direct, find_ancestors(get_parent_edges(ontology_links))], ["term"]
    )
    counts = (
        direct.selectExpr(*VARIABLE_KEYS, "term", "true AS is_direct")
        .union(inherited.selectExpr(*VARIABLE_KEYS, "ancestor", "false"))
        .groupBy("term", *VARIABLE_KEYS)
        .agg(
            F.expr("bool_or(is_direct) AS direct"),
            F.expr("bool_or(NOT is_direct) AS inherited"),
        )
        .groupBy("term")
        .agg(
            F.count_if("direct").alias("n_direct"),
            F.count_if("inherited").alias("n_inherited"),
            F.count("*").alias("n_total"),
        )
    )
    return get_preferred_labels(ontology_links).join(counts, "term", "left").fillna(0)


def find_concept_variables(
    variable_mappings: DataFrame, ontology_links: DataFrame, concept: str
) -> DataFrame:
    """Find the variables mapped to a term labelled `concept` or to any of its descendants."""
    roots = get_term_labels(ontology_links).where(
        normalize_text("term_label") == normalize_name(concept)
    )
    descendants = find_descendants(get_parent_edges(ontology_links), roots)
    return (
        salted_join([get_mapped_terms(variable_mappings), descendants], ["term"])
        .groupBy(*VARIABLE_KEYS)
        .agg(
            F.min("distance").alias("distance"),
            F.expr("min(struct(distance, term)).term AS nearest_term"),
            F.count_distinct("term").alias("n_terms"),
        )
    )


def diff_transitive_closure(
    edges: DataFrame, published_closure: DataFrame
) -> DataFrame:
    """Flag pairs only implied by the edges as `missing`, and only published as `unsupported`."""
    implied_closure = find_ancestors(edges).selectExpr(
        "term", "ancestor", "true AS is_implied"
    )
    return (
        implied_closure.union(
            published_closure.where("term != ancestor").selectExpr(
                "term", "ancestor", "false"
            )
        )
        .groupBy("term", "ancestor")
        .agg(
            F.when(F.bool_and("is_implied"), "missing")
            .when(~F.bool_or("is_implied"), "unsupported")
            .alias("problem")
        )
        .dropna(subset="problem")
    )


def _links(ontology_links: DataFrame, link_kind: str, object_alias: str) -> DataFrame:
    links = ontology_links.where(F.col("link_kind") == link_kind)
    return links.selectExpr("subject_term AS term", f"object_value AS {object_alias}")
