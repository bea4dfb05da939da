from collections import Counter

import corpus_pipeline
from answermill.llm.queries import read_corpus_table
from tests.llm.corpus import (
    FAKE_HEX_TOKEN,
    FAKE_API_KEY,
    create_documents_df,
    generate_low_quality_texts,
    generate_text,
    token_ids,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    documents_df = read_corpus_table(spark, data_dir)
    stage_outputs = []
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        stage(spark, documents_df, data_dir).write.parquet(f"{data_dir}/{name}")
        documents_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(documents_df.collect())
    filtered, deduplicated, masked, mixed = (
        [row.text for row in rows] for rows in stage_outputs[:4]
    )

    assert (
        {generate_text(seed, 60 + 7 * seed) for seed in range(2, 120)}
        <= set(deduplicated)
        <= set(filtered)
    )
    assert not {*generate_low_quality_texts(200), None, "", "a b c " * 40} & set(
        filtered
    )
    assert (
        filtered.count(generate_text(1, 900)),
        deduplicated.count(generate_text(1, 900)),
    ) == (2, 1)
    assert (
        len(masked) == len(deduplicated) and len(set(masked) - set(deduplicated)) == 1
    )
    assert not any(FAKE_HEX_TOKEN in text or FAKE_API_KEY in text for text in masked)
    (masked_row,) = set(stage_outputs[2]) - set(stage_outputs[1])
    assert masked_row.n_chars == len(masked_row.text)
    assert set(mixed) < set(masked) and max(Counter(mixed).values()) == 3

    remaining_tokens = Counter()
    for row in stage_outputs[3]:
        remaining_tokens[row.doc_id] += len(token_ids(row.text))
    for chunk in stage_outputs[4]:
        remaining_tokens[chunk.doc_id] -= chunk.length
    assert not any(remaining_tokens.values())


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, empty=True)).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    texts = [generate_text(seed, 900) for seed in range(6)]
    output_dir = tmp_path / "output"
    for name, _ in corpus_pipeline.STAGES[:3]:
        create_documents_df(spark, texts).write.parquet(str(output_dir / name))
    (output_dir / "source_mixing.draft-stopped").mkdir()

    row_counts = corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path), str(output_dir)
    )
    sequences = spark.read.parquet(str(output_dir / "sequences")).collect()
    assert list(row_counts.values()) == [6, 6, 6, 6, len(sequences)]
    assert sum(row.n_tokens for row in sequences) == sum(
        len(token_ids(text)) for text in texts
    )
