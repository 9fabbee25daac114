"""Feature vectors for HTML blocks: tag paths, hashed word counts and DOM structure."""

import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np

from listweave.llm.html_blocks import NUM_FLAGS, Block, Element

_FLAG_BYTES = (NUM_FLAGS + 7) // 8
_WORD_BUCKETS = 64
_NUM_STRUCTURAL_FEATURES = 21
_SENTENCE_ENDS = (".", "!", "?", "。", '."', ".”")

NUM_FEATURES = 2 * 8 * _FLAG_BYTES + _WORD_BUCKETS + _NUM_STRUCTURAL_FEATURES


def _encode_tag_paths(elements: Sequence[Element]) -> np.ndarray:
    """Multi-hot encode the tags and roles on each element's path and on the element itself."""
    bitmasks = (element.path << 8 * _FLAG_BYTES | element.marks for element in elements)
    packed = b"".join(bits.to_bytes(2 * _FLAG_BYTES) for bits in bitmasks)
    return np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(len(elements), -1)


def _count_hashed_words(blocks: Sequence[Block]) -> np.ndarray:
    """Count each block's words per hash bucket."""
    hashes, word_counts = [], []
    for block in blocks:
        words = block.text.encode().lower().split()
        hashes += map(zlib.crc32, words)
        word_counts.append(len(words))
    flat_indices = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts)
    flat_indices += np.array(hashes, np.int64) % _WORD_BUCKETS
    return np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )


def _compute_structural_features(
    blocks: Sequence[Block], word_counts: np.ndarray
) -> np.ndarray:
    """Compute each block's text statistics, depth change from the previous block, and container features."""
    non_link_words = word_counts * (
        1 - np.array([block.link_share for block in blocks])
    )
    cumulative_share = [
        0.0,
        *(np.cumsum(non_link_words) / max(non_link_words.sum(), 1)).tolist(),
    ]
    words_by_parent: Counter[Element] = Counter()
    for block, count in zip(blocks, non_link_words.tolist(), strict=True):
        words_by_parent[block.element.parent] += count
    main_container = max(words_by_parent, key=words_by_parent.get)
    heading_indices = [
        i
        for i, block in enumerate(blocks[: main_container.stop])
        if block.element.tag == "h1"
    ]
    if not heading_indices and blocks[main_container.first].element.tag in ("h2", "h3"):
        heading_indices = [main_container.first]
    headline_index = heading_indices[-1] if heading_indices else -1

    def text_share(element: Element | None) -> float:
        return (
            cumulative_share[element.stop] - cumulative_share[element.first]
            if element
            else 0.0
        )

    def contains_block(element: Element | None, index: int) -> bool:
        return element is not None and element.first <= index < element.stop

    containers = {
        *words_by_parent,
        *(container.parent for container in words_by_parent),
    }
    style_counts = Counter(
        (container.parent, container.style) for container in containers
    )

    def repetition_score(element: Element) -> float:
        return min(style_counts[element.parent, element.style] - 1, 4) / 2

    headline_container = (
        blocks[headline_index].element.parent if heading_indices else None
    )
    log_lengths = (np.log1p(word_counts) / 4).clip(max=1.5).tolist()
    return np.array(
        [
            (
                log_lengths[i],
                link_share,
                text.endswith(_SENTENCE_ENDS),
                min(blocks[i - 1].element.depth - shared_depth, 4) / 2 if i else 0,
                min(element.depth - shared_depth, 4) / 2,
                max(min(element.depth - main_container.depth - 1, 3), -3) / 3,
                cumulative_share[i],
                text_share(element.parent),
                text_share(element.parent.parent),
                text_share(element.furniture),
                min(element.parent.stop - element.parent.first, 12) / 6,
                repetition_score(element.parent),
                repetition_score(element.parent.parent),
                contains_block(main_container, i),
                not heading_indices,
                i >= headline_index,
                contains_block(headline_container, i),
                contains_block(element.parent.parent, headline_index),
                contains_block(element.parent, headline_index),
                contains_block(element.furniture, headline_index),
                contains_block(element.furniture, main_container.first)
                and contains_block(element.furniture, headline_index),
            )
            for i, (text, element, link_share, shared_depth) in enumerate(blocks)
        ]
    )


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return a page's feature matrix, with one row of ``NUM_FEATURES`` values per block."""
    if not blocks:
        return np.zeros((0, NUM_FEATURES), np.float16)
    bucket_counts = _count_hashed_words(blocks)
    word_counts = bucket_counts.sum(axis=1)
    feature_groups = (
        _encode_tag_paths([block.element for block in blocks]),
        bucket_counts / (word_counts[:, None] + 2),
        _compute_structural_features(blocks, word_counts),
    )
    return np.hstack(feature_groups, dtype=np.float16)
