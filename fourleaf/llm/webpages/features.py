"""Feature vectors for the block classifier: tag path flags, layout features and hashed word frequencies."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourleaf.llm.texts import (
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    split_words,
    hash_words,
)
from fourleaf.llm.webpages.blocks import (
    LEAF_TAGS,
    MAIN_CONTENT_MASK,
    BLOCK_FLAGS,
    Block,
    Path,
)

WORD_BUCKETS = 32

# Matches comment section headings in English, German, French and Spanish, with an optional count.
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?'?|user|leave a|add a|post a|one|no) )?"
    r"(?:comments?|reply|replies|responses|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}


def flag_comment_sections(blocks: Sequence[Block]) -> Iterator[bool]:
    """Flag blocks from a heading like "3 comments" up to the next heading of the same or a higher level."""
    section_level = 0
    for text, _, path, _ in blocks:
        if (level := _HEADING_LEVELS.get(path.leaf)) and not 0 < section_level < level:
            section_level = (
                level
                if level > 1
                and not path.side
                and _COMMENT_HEADING_PATTERN.fullmatch(text)
                else 0
            )
        yield section_level > 0


def _hashed_word_features(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each block's words in each hash bucket."""
    words, offsets = split_words(pc.ascii_lower(texts))
    flat_indices = offsets_to_row_indices(offsets) * WORD_BUCKETS + (
        hash_words(words) % WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        len(texts), WORD_BUCKETS
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def build_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a matrix with one row per block, in order, and the hashed word features last. Requires at least one block."""
    texts, link_density, paths, _ = zip(
        *(block for blocks in pages for block in blocks)
    )
    texts = pa.array(texts)
    link_density = np.array(link_density)
    path = Path(*map(np.array, zip(*paths)))
    page_ids = offsets_to_row_indices(lengths_to_offsets(list(map(len, pages))))
    char_counts = pc.utf8_length(texts).to_numpy()
    ancestor_ids = path.container, path.outer, path.side, path.article
    container_ids, outer_ids, boilerplate_ids, article_ids = (
        factorize(page_ids << 32 | ids) for ids in ancestor_ids
    )

    def group_sum(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, values)[group_ids]

    path_flags = path.traits[:, None] >> np.arange(len(BLOCK_FLAGS)) & 1
    in_main = path.traits & MAIN_CONTENT_MASK > 0
    in_boilerplate = path.side > 0
    is_headline = path.leaf == "h1"
    in_article_with_headline = (path.article > 0) & (
        group_sum(is_headline, article_ids) > 0
    )
    layout_features = [
        [
            is_comment
            for blocks in pages
            for is_comment in flag_comment_sections(blocks)
        ],
        (path.article == 0)
        & (group_sum((path.article > 0) & ~in_boilerplate, page_ids) > 0),
        ~in_article_with_headline & (group_sum(in_article_with_headline, page_ids) > 0),
        *(
            in_main,
            in_boilerplate,
            path.main_in_side,
            group_sum(in_main & ~in_boilerplate, page_ids) > 0,
        ),
        *(
            np.isin(path.leaf, LEAF_TAGS),
            run_start_mask(container_ids),
            run_start_mask(outer_ids),
            np.minimum(path.depth, 8) / 8,
        ),
        *(
            link_density,
            group_sum(link_density * char_counts, container_ids)
            / group_sum(char_counts, container_ids),
        ),
        *(
            group_sum(char_counts, ids) / group_sum(char_counts, page_ids)
            for ids in (container_ids, outer_ids)
        ),
        in_boilerplate
        & (
            group_sum(char_counts, boilerplate_ids)
            > 0.9 * group_sum(char_counts, page_ids)
        ),
        group_sum(is_headline, container_ids) > 0,
        np.minimum(np.log(char_counts), 7) / 7,
        pc.is_in(pc.utf8_slice_codeunits(texts, -1), pa.array(".!?。")).to_numpy(
            zero_copy_only=False
        ),
    ]
    return np.column_stack(
        [path_flags, *layout_features, _hashed_word_features(texts)]
    ).astype(np.float32)
