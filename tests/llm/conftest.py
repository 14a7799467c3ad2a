"""Fixture for the sample corpus location."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus():
    """Return the folder with 1,000 documents, their labels, pages, embeddings and a benchmark."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
