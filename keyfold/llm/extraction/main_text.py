"""Main text extraction from HTML pages using two-pass, rule-based block classification.

The first pass classifies each block independently by length, stop word density and link density,
along with markup that identifies it as a menu, advert or article. The second pass classifies each
undecided block from its nearest good or bad neighbours. The algorithm follows Pomikálek,
"Removing boilerplate and duplicate content from web corpora", 2011.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from keyfold.llm.documents import utf8_bytes
from keyfold.llm.extraction.blocks import HEADING_TAGS, Block, Region, split_blocks
from keyfold.llm.stop_words import STOP_WORDS
from keyfold.llm.tasks import ship_package

_PROSE_TAGS = HEADING_TAGS | {"p", "li", "blockquote", "pre", "dd", "dt", "figcaption"}


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    AMBIGUOUS = auto()


class _Neighbour(NamedTuple):
    is_good: bool
    shared_depth: float


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from each page's full ``html`` into a ``text`` column.

    Any existing ``text`` column is replaced. The text is empty if the HTML is null or has no
    article. Rows are processed independently with no shuffle, so duplicate rows and nulls in other
    columns are preserved. Empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(html.as_py().decode(errors="replace"), rules)
            for html in html_batch
        ]
        return pa.array(texts, pa.string())

    ship_package(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf(utf8_bytes("html")))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of the page's good blocks in order, joined by single spaces."""
    blocks, labels = _split_and_classify(html, rules)
    keep_mask = _classify_by_context(blocks, _restrict_to_article(blocks, labels))
    return " ".join(
        block.text for block, keep in zip(blocks, keep_mask, strict=True) if keep
    )


def classify_block(block: Block, rules: BlockRules = BlockRules()) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    in_article = block.region.is_content
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.region in (Region.BOILERPLATE, Region.FORM) or (
        "©" in block.text and not in_article
    ):
        return Label.BAD
    if block.link_density > max_link_density and not (in_article and block.tag == "h1"):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.AMBIGUOUS
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(".,;:!?\"'()") in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    return (
        Label.NEAR_GOOD if stop_density >= rules.low_stop_density else Label.AMBIGUOUS
    )


def _split_and_classify(
    html: str, rules: BlockRules
) -> tuple[list[Block], list[Label]]:
    """Split a page into blocks and return them with their first-pass labels.

    If no article is found, the page is parsed again without trusting wrappers, since a wrapper such
    as ``layout-sidebar`` or a form around the whole page can make it look like boilerplate.
    """
    attempts = []
    for trust_wrappers in (True, False):
        blocks = split_blocks(html, trust_wrappers)
        labels = [classify_block(block, rules) for block in blocks]
        candidates = compress(blocks, (label is not Label.BAD for label in labels))
        if any(
            b.region.is_content or len(b.text) >= rules.short_length for b in candidates
        ):
            return blocks, labels
        attempts.append((blocks, labels))
    return attempts[0]


def _restrict_to_article(blocks: Sequence[Block], labels: list[Label]) -> list[Label]:
    """Label blocks outside the article as bad, and promote the longest candidate if none is good.

    Unmarked comments and teasers resemble article text and can only be identified by position.
    Promotion is needed because a short article, or one in an unsupported language, has no good
    block for its neighbours to inherit a label from.
    """
    sizes = [
        len(block.text) * (labels[i] is not Label.BAD) for i, block in enumerate(blocks)
    ]
    in_article = _find_article_extent(blocks, sizes)
    labels = [
        label if keep else Label.BAD
        for label, keep in zip(labels, in_article, strict=True)
    ]
    candidates = [i for i, label in enumerate(labels) if label is not Label.BAD]
    if candidates and Label.GOOD not in labels:
        labels[max(candidates, key=sizes.__getitem__)] = Label.GOOD
    return labels


def _find_article_extent(blocks: Sequence[Block], sizes: list[int]) -> list[bool]:
    """Return a mask of the blocks that belong to the article.

    Use the article markup if it is plausible. Otherwise, use the headline's nearest ancestor that
    contains at least half of the remaining text, or the whole page if there is no headline.
    """
    h1_indices = [i for i, block in enumerate(blocks) if block.tag == "h1" and sizes[i]]
    for regions in ({Region.ARTICLE}, {Region.ARTICLE, Region.MAIN}):
        mask = [block.region in regions for block in blocks]
        has_headline = any(mask[i] for i in h1_indices)
        if 4 * sum(compress(sizes, mask)) > sum(sizes) or (
            has_headline and sum(mask) > 1
        ):
            for i in h1_indices:
                mask[i] |= blocks[i].region.is_content or any(mask[i + 1 : i + 2])
            return mask
    if not h1_indices:
        return [True] * len(blocks)
    i, depths = h1_indices[-1], [block.shared_depth for block in blocks]
    before = accumulate(depths[i:0:-1], min)
    after = accumulate(depths[i + 1 :], min)
    ancestor_depths = [*reversed([*before]), math.inf, *after]
    nearest_first = sorted(zip(ancestor_depths, sizes, strict=True), reverse=True)[1:]
    remaining_chars, depth = (sum(sizes) - sizes[i]) / 2, 0.0
    for depth, size in nearest_first:
        if (remaining_chars := remaining_chars - size) <= 0:
            break
    return [ancestor_depth >= depth for ancestor_depth in ancestor_depths]


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> Iterator[bool]:
    """Yield whether to keep each block, using its neighbours as context (second pass).

    When the neighbours disagree, a near-good block is kept. An ambiguous block takes the label of
    the neighbour that is closer in the DOM tree; on a tie, it is kept if it has a prose tag.
    """
    depths = [block.shared_depth for block in blocks]
    preceding = _find_decided_neighbours(blocks, labels, depths)
    following = _find_decided_neighbours(
        blocks[::-1], labels[::-1], [*depths[1:], 0][::-1]
    )[::-1]
    for block, label, *neighbours in zip(
        blocks, labels, preceding, following, strict=True
    ):
        worse, better = sorted(neighbours)
        if label in (Label.GOOD, Label.BAD):
            yield label is Label.GOOD
        elif worse.is_good or label is Label.NEAR_GOOD or block.region.is_content:
            yield better.is_good or (
                label is Label.NEAR_GOOD and block.region.is_content
            )
        else:
            is_closer = (
                better.shared_depth + (block.tag in _PROSE_TAGS) > worse.shared_depth
            )
            yield better.is_good and is_closer


def _find_decided_neighbours(
    blocks: Sequence[Block], labels: Sequence[Label], depths: Sequence[int]
) -> list[_Neighbour]:
    """Return the nearest preceding good or bad neighbour of each block.

    A page boundary counts as bad, and the boundary of a marked article counts as good. Marked
    boilerplate, such as an advert between two paragraphs, is skipped because it gives no signal
    about the surrounding blocks.
    """
    neighbours = []
    is_good = False
    shared_depth = 0.0
    in_article = False
    for block, label, depth in zip(blocks, labels, depths, strict=False):
        shared_depth = min(shared_depth, depth)
        is_eligible = block.region.is_content or block.region is Region.UNMARKED
        if is_eligible:
            is_good |= block.region.is_content and not in_article
            in_article = block.region.is_content
        neighbours.append(_Neighbour(is_good, shared_depth))
        if is_eligible and label in (Label.GOOD, Label.BAD):
            is_good = label is Label.GOOD
            shared_depth = math.inf
    return neighbours
