import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(data_folder, tmp_path_factory) -> str:
    """Copy the smallest test corpus, append edge-case documents and return its path."""
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), data_folder / "sf0.001", EDGE_CASE_TEXTS
    )


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")
