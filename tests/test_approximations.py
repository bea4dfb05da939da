"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from answermill.plans import diet, quality
from tests.support.compare import collect_rows
from tests.support.plain import format_code, group_by


def test_approx_distinct_counts_within_error_bound(spark, inputs):
    column_values = {
        (name, column): [value for value in table.column(column) if value is not None]
        for name, table in inputs.respondent_tables.items()
        for column in table.types
    }
    rows = collect_rows(quality.approx_distinct_profile(spark, inputs.folder))
    assert sorted(row[:2] for row in rows) == sorted(column_values)
    for name, column, n_values, estimate in rows:
        n_distinct = len(set(column_values[name, column]))
        assert n_values == len(column_values[name, column])
        assert abs(estimate - n_distinct) <= (
            max(2, 0.05 * n_distinct) if n_distinct else 0
        )


def test_approx_portion_quantiles_within_rank_error(spark, inputs):
    values = [
        (row["drxfdcd"], column.upper(), row[column])
        for row in inputs.rows("food_records")
        for column in ("drxgrms", "drxkcal")
        if None not in (row["drxfdcd"], row[column])
        and (column, row[column]) != ("drxgrms", 99999)
    ]
    values_by_key = group_by(values, lambda value: value[:2])
    actual = group_by(
        collect_rows(diet.approx_portion_quantiles(spark, inputs.folder)),
        lambda r: r[:2],
    )
    assert actual.keys() == values_by_key.keys()
    for key, rows in actual.items():
        sorted_values = sorted(value for *_, value in values_by_key[key])
        _, _, percentiles, counts, estimates = zip(*sorted(rows))
        assert percentiles == (5, 25, 50, 75, 95)
        assert set(counts) == {len(sorted_values)}
        assert list(estimates) == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            tolerance = 0.01 * len(sorted_values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(sorted_values) * percentile / 100
                <= max_rank + tolerance
            )


def test_approx_food_reach_within_error_bound(spark, inputs):
    records = [
        (row["drxfdcd"], day, row["seqn"])
        for row in inputs.rows("food_records")
        if None not in (row["seqn"], row["drxfdcd"], row["drxday"])
        for day in (format_code(row["drxday"]), "all")
    ]
    records_by_key = group_by(records, lambda record: record[:2])
    rows = collect_rows(diet.approx_food_reach(spark, inputs.folder))
    assert sorted(row[:2] for row in rows) == sorted(records_by_key)
    for food, day, n_records, estimate in rows:
        n_respondents = len(set(records_by_key[food, day]))
        assert n_records == len(records_by_key[food, day])
        assert abs(estimate - n_respondents) <= max(2, 0.05 * n_respondents)
