"""Extracting the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. A bidirectional LSTM reads the vectors of their tag paths and
hashed words, so each block is judged in view of the whole page (Leonhardt, Anand and Khosla, 2020).
It is trained without hand labels: on pages whose markup declares their article, and on the
corpus's words set in random layouts.
"""

import random
from collections.abc import Iterator, Sequence
from functools import partial
from io import BytesIO
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.llm.batches import map_text_batches
from listweave.llm.block_features import block_features
from listweave.llm.frames import bounded_sample, with_struct_fields
from listweave.llm.html_blocks import (
    BOILERPLATE_MASK,
    HEADER_MASK,
    Block,
    Element,
    read_blocks,
)
from listweave.llm.learning import Weights
from listweave.llm.page_layouts import generate_synthetic_page
from listweave.llm.recurrent import ForwardPass, train_labeller

Example = tuple[str, set[str]]

_MAX_TRAINING_BYTES = 200_000
_MAX_TRAINING_BLOCKS = 200
_WORDS_PER_PAGE = 500


def label_blocks_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Label the blocks by markup, if the page's only ``h1`` lies directly in an ``article``."""
    holders = [block.element.parent for block in blocks if block.element.tag == "h1"]
    if len(holders) != 1:
        return None
    article = holders[0].parent if holders[0].tag == "header" else holders[0]
    if article.tag != "article":
        return None

    def is_main(element: Element) -> bool:
        part = element.furniture
        if part is None or part.depth <= article.depth:
            return True
        return element.tag == "h1" and part.marks & BOILERPLATE_MASK == HEADER_MASK

    inside = range(article.first, article.stop)
    return [at in inside and is_main(block.element) for at, block in enumerate(blocks)]


def _generate_training_sequences(
    sample: Sequence[str], examples: Sequence[Example], composed_pages: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words, chance = [], random.Random(seed)
    for blocks in map(read_blocks, sample):
        words += " ".join(block.text for block in blocks).split()[:_WORDS_PER_PAGE]
        if len(blocks) <= _MAX_TRAINING_BLOCKS and (
            labels := label_blocks_from_markup(blocks)
        ):
            yield block_features(blocks), np.array(labels)
    for page, main in chain(
        examples,
        (generate_synthetic_page(words, chance) for _ in range(composed_pages)),
    ):
        if blocks := read_blocks(page):
            yield block_features(blocks), np.array(
                [block.text in main for block in blocks]
            )


def train_block_labeller(
    pages: DataFrame,
    html: str = "html",
    sample_pages: int = 200,
    composed_pages: int = 4000,
    examples: Sequence[Example] = (),
    seed: int = 0,
) -> Weights:
    """Train the labeller. It also works without pages, on composed ones alone.

    Args:
        sample_pages: The most pages of the corpus to train on. They are chosen by their hash
            among those of up to 200 kB.
        composed_pages: How many pages to compose from the words of the sample.
        examples: Hand-labelled pages, if there are any: their HTML and their main blocks' texts.
    """

    # In a task NumPy keeps to one thread. More would only get in each other's way at this size.
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = _generate_training_sequences(
                batch[0][0].as_py(), examples, composed_pages, seed
            )
            np.savez(saved := BytesIO(), **train_labeller(list(sequences), seed=seed))
            yield pa.record_batch({"weights": [saved.getvalue()]})

    small = pages.select(
        F.when(F.octet_length(html) <= _MAX_TRAINING_BYTES, F.col(html))
    )
    sample = bounded_sample(small.toDF("html"), sample_pages)
    trained = sample.agg(F.sort_array(F.collect_list("html"))).mapInArrow(
        train, "weights binary"
    )
    return dict(np.load(BytesIO(trained.first().weights)))


def main_texts(pages: Sequence[str], weights: Weights) -> list[str]:
    """The main text of each of some pages."""
    parsed = list(map(read_blocks, pages))
    lengths = list(map(len, parsed))
    logits = ForwardPass(
        weights, np.concatenate(list(map(block_features, parsed))), lengths
    ).logits
    return [
        "\n".join(block.text for block in compress(blocks, kept))
        for blocks, kept in zip(
            parsed, np.split(logits > 0, np.cumsum(lengths)), strict=False
        )
    ]


def extract_main_text(
    pages: DataFrame, weights: Weights, html: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks of each page's article, in page order, one on each line.

    Character references are decoded, and white space or ``br`` within a block becomes one space.
    Broken markup is read as far as it goes. The text is empty for a null page or one without
    an article.
    """
    text = map_text_batches(
        lambda: partial(main_texts, weights=weights), html, "string"
    )
    return with_struct_fields(pages, F.struct(text.alias("text")))
