from __future__ import annotations

import pytest

from tests.conftest import DATA_SETS, get_test_data_dir
from tests.llm.corpus import read_rows, write_corpus


@pytest.fixture(scope="session", params=dict.fromkeys([*DATA_SETS, "empty"]))
def corpus_dir(request, tmp_path_factory):
    if request.param in ("awkward", "empty"):
        return write_corpus(
            tmp_path_factory.mktemp("corpus"), empty=request.param == "empty"
        )
    return get_test_data_dir(request.param)


@pytest.fixture(scope="session")
def texts(corpus_dir):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir)}
