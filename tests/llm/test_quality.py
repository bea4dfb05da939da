import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from answermill.llm import queries
from answermill.llm.chi_square import chi_square_cdf, chi_square_quantile
from answermill.llm.quality import drop_low_quality, evaluate_quality
from answermill.llm.robust_covariance import fit_robust_estimates
from answermill.runtime import create_small_df
from tests.conftest import get_test_data_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    generate_low_quality_texts,
    generate_text,
    read_rows,
    split_words,
)
from tests.support.compare import assert_rows


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    counts = (len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text)))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated_positions), base_failed


def test_statistics_match_reference(spark, corpus_dir, texts):
    quality_df = queries.evaluate_document_quality(spark, corpus_dir)
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in texts.items()]
    assert_rows(quality_df.drop("kept", "distance"), expected)
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_quality_filter_agrees_with_held_out_labels(spark):
    data_dir = get_test_data_dir("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    rows = (
        queries.evaluate_document_quality(spark, data_dir)
        .where("NOT base_failed")
        .collect()
    )
    good_kept_flags, bad_kept_flags = (
        [row.kept for row in rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean(good_kept_flags) > 0.98
    assert np.mean(bad_kept_flags) < 0.1


def test_drops_low_quality_despite_duplicate_texts_and_bad_ids(spark):
    clean_texts = [generate_text(seed, 100 + 5 * seed) for seed in range(60)] + [
        generate_text(99, 60)
    ] * 200
    ids = [None if n % 3 else n % 5 for n in range(len(clean_texts) + 4)]
    filtered_df = drop_low_quality(
        create_documents_df(
            spark, [*clean_texts, *generate_low_quality_texts(500), None], ids
        )
    )
    assert_rows(filtered_df.select("doc_id", "text"), zip(ids, clean_texts))


def reference_mcd_estimate(points, support_fraction):
    """Return the minimum covariance determinant (MCD) centre and scatter.

    Runs concentration steps (C-steps) with a full sort from multiple random starts.
    """
    rng, candidates = np.random.default_rng(0), []
    for _ in range(20):
        subset = rng.permutation(points)[:5]
        for _ in range(40):
            deviations = points - subset.mean(axis=0)
            distances = (deviations @ np.linalg.inv(np.cov(subset.T)) * deviations).sum(
                axis=1
            )
            subset = points[
                np.argsort(distances)[: int(np.ceil(support_fraction * len(points)))]
            ]
        candidates.append((subset.mean(axis=0), np.cov(subset.T, bias=True)))
    centre, scatter = min(candidates, key=lambda estimate: np.linalg.det(estimate[1]))
    return centre, scatter * support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, 2), 4
    )


def test_source_with_distinct_style_is_scored_consistently_across_sizes(spark):
    rows = [(-1, generate_text(n, 150), "en", "web", 0) for n in range(900)]
    for size in (1, 30, 49, 50):
        rows += [
            (size, generate_text(n, 150).title(), "en", f"titles {size}", 0)
            for n in range(size)
        ]
    quality_df = evaluate_quality(create_small_df(spark, rows, DOCUMENTS_SCHEMA))
    stats_by_size = (
        quality_df.groupBy("doc_id")
        .agg(F.count_if("kept"), F.avg("distance"))
        .collect()
    )
    n_kept, avg_distance = (
        {row[0]: row[column] for row in stats_by_size} for column in (1, 2)
    )
    assert n_kept == {-1: 900, 1: 0, 30: 30, 49: 49, 50: 50}
    assert (
        avg_distance[30] > avg_distance[49]
        and abs(avg_distance[49] - avg_distance[50]) < 0.1
    )


def test_estimates_ignore_a_cluster_of_outliers(spark):
    rng = np.random.default_rng(0)
    covariances = {"rising": [[1, 0.8], [0.8, 1]], "falling": [[4, -1], [-1, 1]]}
    rows = [("constant", [1.0, 2.0])] * 5
    for name, covariance in covariances.items():
        samples = [
            *rng.multivariate_normal([3, -2], covariance, 3000),
            *rng.normal(30, 1, (300, 2)),
        ]
        rows += [(name, point.tolist()) for point in samples]
    points_df = create_small_df(spark, rows, "group string, point array<double>")
    estimates = fit_robust_estimates(
        points_df.withColumn("errors", F.lit([0.01] * 2)), 2, 0.75
    )
    actual = {
        row.group: row
        for row in estimates.join_to(points_df.select("group").distinct()).collect()
    }
    for name, covariance in covariances.items():
        assert np.allclose(actual[name].centre, [3, -2], atol=0.15)
        assert np.allclose(
            np.linalg.inv(np.reshape(actual[name].precision, (2, 2))),
            covariance,
            rtol=0.3,
        )
        centre, scatter = reference_mcd_estimate(
            np.array([p for group, p in rows if group == name]), 0.75
        )
        assert np.allclose(actual[name].centre, centre, atol=0.03)
        assert np.allclose(
            actual[name].precision, np.linalg.inv(scatter).ravel(), rtol=0.15
        )
        determinants = np.linalg.det(
            [np.reshape(actual[name].scatter, (2, 2)), scatter]
        )
        assert np.isclose(*determinants, rtol=0.02)
    assert np.allclose(actual["constant"].precision, [1e4, 0, 0, 1e4])
