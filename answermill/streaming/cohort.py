"""Build the cohort incrementally from laboratory and questionnaire rows arriving in any order.

A matching row can arrive arbitrarily late and join keys are not unique, so state can never be
evicted. A stream-stream join would keep all rows of a hot key in one partition. Instead, the keyed
state is a fixed-size aggregate per respondent: the first sample, plus counts of samples, yes
answers and no answers. Rows are partially aggregated before the shuffle, and each micro-batch
looks up only its own respondents, so its cost does not grow with the history.

The state holds only one sample per respondent. Samples of respondents with several are also stored
as Parquet, which is read only when one of them has a new answer. Demographics are read once per
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answermill.operators.cohort import (
    LAB_COLUMNS,
    Cohort,
    unpivot_status_counts,
    clear_answers,
    filter_complete_samples,
    select_study_columns,
)
from answermill.operators.skew import MIN_SLICE_ROWS, LookupTable
from answermill.runtime import SHUFFLE_PARTITIONS
from answermill.sources.scratch import ScratchFolder, observe_metrics
from answermill.sources.warehouse import ANALYSIS, Warehouse
from answermill.streaming.sinks import (
    AVAILABLE_NOW,
    BatchTransaction,
    IncrementalTables,
    Trigger,
)

COHORT_TABLE = "cohort"
_REPEATED_SAMPLES_TABLE = "repeated_samples"

# Session config that keeps state off the JVM heap and checkpoints only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_cohort_stream(
    lab: DataFrame,
    answers: DataFrame,
    warehouse: Warehouse,
    demographics: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each row to the cohort table once both its sample and its answer have arrived.

    Unless there are few respondents, read the streams in a session with `ROCKSDB_STATE_STORE_CONF`.
    """

    def process_batch(batch_df: DataFrame, batch: BatchTransaction) -> None:
        with ScratchFolder(warehouse.spark, "cohort") as scratch:
            batch_df = scratch.store(batch_df)
            new_rows = batch_df.where("n_samples IS NULL")
            new_samples = filter_complete_samples(new_rows)
            new_answers = clear_answers(new_rows)
            prev_state, seqn_bounds = observe_metrics(
                _get_previous_state(batch_df),
                least=F.min("seqn"),
                greatest=F.max("seqn"),
            )
            prev_state = scratch.store(prev_state)
            in_seqn_range = F.col("seqn").between(
                seqn_bounds.get["least"], seqn_bounds.get["greatest"]
            )
            respondents = scratch.store(
                _filter_by_respondents(prev_state, cohort.people().where(in_seqn_range))
            )
            all_answers = new_answers.union(
                _expand_previous_answers(prev_state.where("n_new_samples > 0"))
            )
            prev_samples = _get_previous_samples(
                prev_state.where("n_new_answers > 0"), batch
            )
            new_sample_matches = Cohort(new_samples, respondents, all_answers).rows()
            prev_sample_matches = Cohort(prev_samples, respondents, new_answers).rows()
            batch.add(
                COHORT_TABLE,
                select_study_columns(new_sample_matches.union(prev_sample_matches)),
            )
            batch.add(
                _REPEATED_SAMPLES_TABLE,
                _get_new_repeated_samples(prev_state, new_samples),
            )

    # Union samples, answers and state rows into one stream. Non-null columns identify the row type.
    cohort = Cohort(lab, demographics, answers)
    events_df = cohort.samples().unionByName(
        cohort.clear_answers(), allowMissingColumns=True
    )
    combined_df = events_df.unionByName(
        _aggregate_respondent_state(events_df), allowMissingColumns=True
    )
    return _get_incremental_tables(warehouse).keep(
        combined_df, process_batch, trigger, "update"
    )


def compact_cohort(warehouse: Warehouse) -> None:
    """Compact the per-batch files, sorted by `seqn`. The stream must be stopped first."""
    _get_incremental_tables(warehouse).compact("seqn")


def _get_incremental_tables(warehouse: Warehouse) -> IncrementalTables:
    return IncrementalTables(
        warehouse, COHORT_TABLE, {_REPEATED_SAMPLES_TABLE: None, COHORT_TABLE: ANALYSIS}
    )


def _aggregate_respondent_state(events_df: DataFrame) -> DataFrame:
    """Aggregate the first sample and the sample and answer counts for each respondent.

    Spark merges stored state before a batch's rows, so the first sample is stable across batches.
    """
    return events_df.groupBy("seqn").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in LAB_COLUMNS),
        F.expr("count(urxums) AS n_samples"),
        F.expr("count_if(diq010 = 1) AS n_yes"),
        F.expr("count_if(diq010 = 2) AS n_no"),
    )


def _get_previous_state(batch_df: DataFrame) -> DataFrame:
    """Derive each respondent's pre-batch counts by subtracting the batch's own rows.

    The batch's own rows are counted in `n_new_samples` and `n_new_answers`.
    """
    n_new_samples_expr = "count(urxums) FILTER (WHERE n_samples IS NULL)"
    first_sample_exprs = (
        f"max({name}) FILTER (WHERE n_samples > 0) AS {name}" for name in LAB_COLUMNS
    )
    return batch_df.groupBy("seqn").agg(
        *map(F.expr, first_sample_exprs),
        F.expr(f"max(n_samples) - {n_new_samples_expr} AS n_samples"),
        F.expr("max(n_yes) - count_if(diq010 = 1) AS n_yes"),
        F.expr("max(n_no) - count_if(diq010 = 2) AS n_no"),
        F.expr(f"{n_new_samples_expr} AS n_new_samples"),
        F.expr("count(diq010) AS n_new_answers"),
    )


def _get_previous_samples(before: DataFrame, batch: BatchTransaction) -> DataFrame:
    """Return the samples from earlier batches for the respondents in the state `before`."""
    single_samples = filter_complete_samples(before.where("n_samples = 1"))
    multi_sample_state = before.where("n_samples > 1")
    if multi_sample_state.isEmpty():
        return single_samples
    return single_samples.union(
        _filter_by_respondents(
            multi_sample_state, batch.earlier(_REPEATED_SAMPLES_TABLE, single_samples)
        )
    )


def _expand_previous_answers(before: DataFrame) -> DataFrame:
    """Explode answer counts back into one row per answer, spreading hot keys across tasks."""
    n_partitions = int(before.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    slice_start = F.expr(f"explode(sequence(0, n_answers - 1, {MIN_SLICE_ROWS}))")
    slices = (
        unpivot_status_counts(before)
        .withColumn("start", slice_start)
        .repartition(n_partitions, "seqn", "start")
    )
    copy_index = F.expr(
        f"explode(sequence(1, least(n_answers - start, {MIN_SLICE_ROWS})))"
    )
    return slices.withColumn("copy", copy_index).selectExpr(
        "seqn", "2 - diabetes_status AS diq010"
    )


def _get_new_repeated_samples(before: DataFrame, new_samples: DataFrame) -> DataFrame:
    """Return the samples not yet persisted for respondents who now have more than one."""
    multi_sample_state = before.where(
        "n_new_samples > 0 AND n_samples + n_new_samples > 1"
    )
    return _filter_by_respondents(multi_sample_state, new_samples).union(
        filter_complete_samples(multi_sample_state.where("n_samples = 1"))
    )


def _filter_by_respondents(respondents: DataFrame, df: DataFrame) -> DataFrame:
    return LookupTable(respondents.select("seqn"), ["seqn"]).matching(df)
