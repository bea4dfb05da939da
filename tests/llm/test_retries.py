"""Check that operator results are unchanged when tasks fail midway, as on executor loss."""

import pytest

from answermill.llm import queries
from answermill.llm.token_files import read_documents, write_token_files
from tests.llm.corpus import create_documents_df, generate_text, token_ids, write_corpus
from tests.support.compare import assert_rows, collect_rows
from tests.support.faults import inject_task_failures


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_pages,
        queries.evaluate_document_quality,
        queries.pack_documents,
        queries.scan_secrets,
        queries.group_near_duplicates,
        queries.score_documents,
        queries.shard_documents,
        queries.search_neighbours,
        queries.mix_documents,
    ],
)
def test_task_retries_do_not_change_results(spark, tmp_path, monkeypatch, query):
    data_dir = write_corpus(tmp_path)
    original_read = queries.read_corpus_table
    expected = collect_rows(query(spark, data_dir))
    monkeypatch.setattr(
        queries,
        "read_corpus_table",
        lambda *args: inject_task_failures(original_read(*args)),
    )
    assert_rows(query(spark, data_dir), expected)


def test_token_files_not_in_manifest_are_ignored(spark, tmp_path):
    texts = [generate_text(seed, 40) for seed in range(20)]
    (tmp_path / "tokens").mkdir()
    # Simulate a partial file left by a task attempt that failed mid-write.
    (tmp_path / "tokens" / "lost.dac").write_bytes(b"ARROW1")
    documents_df = inject_task_failures(create_documents_df(spark, texts).coalesce(1))
    manifest_df = write_token_files(
        documents_df, str(tmp_path), queries.tokenizer_path(), queries.END_ID
    )
    stored_df = read_documents(manifest_df).select("doc_id", "n_tokens")
    assert_rows(stored_df, enumerate(len(token_ids(text)) for text in texts))
