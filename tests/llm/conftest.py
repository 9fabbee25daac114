"""Model fixtures shared across test modules."""

import pytest

from listweave.llm.main_text import train_block_labeller
from listweave.llm.tables import read_corpus_table


@pytest.fixture(scope="session")
def block_labeller(spark, data_root):
    """A block labeller trained on the smallest sample, so the other samples' pages are held out."""
    return train_block_labeller(
        read_corpus_table(spark, str(data_root / "sf0.001"), "pages")
    )
