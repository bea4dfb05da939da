"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of input tables. All
stages but the last preserve their input columns, regardless of name. Every stage processes texts
of any length without truncation and returns an empty result for empty input.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

writes each stage's documents and the padded sequences. A rerun skips completed stages.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from answermill.llm.markov import generate_labelled_samples, train_model
from answermill.llm.mixing import mix_sources, round_robin_weights
from answermill.llm.packing import pack
from answermill.llm.quality import drop_low_quality
from answermill.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    compute_packing_layout,
    read_corpus_table,
    tokenizer_path,
)
from answermill.llm.secret_scan import mask_secrets
from answermill.llm.simhash import drop_near_duplicates
from answermill.session import get_or_create_session
from answermill.sources import filesystem
from answermill.sources.scratch import ScratchFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive texts, and outliers within each language and source.

    Null and empty texts are dropped. IDs are ignored, so duplicates are kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Duplicate rows are reduced to one, even if their ID is null. Texts with no words form one
    cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`. No documents are dropped.

    IDs are ignored, and null and empty texts pass through unchanged.
    """
    return mask_secrets(docs, train_model(generate_labelled_samples(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep the original ID.

    Null is treated as its own source. Rows with null or duplicate IDs are counted individually.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document, including upsampled copies, to a training sequence.

    A null or empty text yields only the end token. Rows with null or duplicate IDs are all packed.
    """
    return compute_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result and then deleting the prior one."""
    docs = read_corpus_table(spark, sf_dir)
    prev_scratch = None
    for stage_name, stage_fn in STAGES:
        scratch = ScratchFolder(spark, stage_name)
        docs = scratch.store(stage_fn(spark, docs, sf_dir))
        if prev_scratch:
            prev_scratch.remove()
        prev_scratch = scratch
    return docs


def build_padded_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack documents as in the last stage and return the padded token IDs for training."""
    return pack(docs, tokenizer_path(), END_ID, capacity=SEQUENCE_TOKENS).sequences()


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, int]:
    """Write each stage's documents and the `sequences` under `output_dir`, and return row counts.

    Each stage writes to a staging directory that is renamed on completion and never overwritten,
    so an interrupted run resumes after the last completed stage. Use a new `output_dir` for
    different input.
    """
    docs = read_corpus_table(spark, sf_dir)
    row_counts = {}
    for stage_name, stage_fn in [*STAGES[:-1], ("sequences", build_padded_sequences)]:
        output_path = f"{output_dir}/{stage_name}"
        if not filesystem.exists(spark, output_path):
            staging_path = f"{output_path}.draft-{uuid.uuid4().hex}"
            stage_fn(spark, docs, sf_dir).write.parquet(staging_path)
            filesystem.move_path(spark, staging_path, output_path)
        docs = spark.read.parquet(output_path)
        row_counts[stage_name] = docs.count()
    return row_counts


def main() -> None:
    """Parse command-line arguments and call `run_pipeline`."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the results of all stages")
    args = parser.parse_args()
    for stage_name, n_rows in run_pipeline(
        get_or_create_session(), args.inputs, args.output
    ).items():
        print(f"{stage_name}\t{n_rows}")


if __name__ == "__main__":
    main()
