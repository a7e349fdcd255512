"""Identify a page's article blocks based on how often each block recurs across pages of the same host."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from fairfunnel.llm.html_blocks import Block

# Weight multiplier for text inside a declared article or beside the headline, used to locate the article body.
_LANDMARK_WEIGHT = 4
# Fixed-point scale for per-page shares. Integer sums do not depend on aggregation order.
_SHARE_SCALE = 1 << 24
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for detecting a host's template (boilerplate).

    A block *recurs* on a page if substrings of at least ``min_tokens`` tokens from that page cover
    ``block_coverage`` of its words. It is boilerplate if it recurs on ``page_share`` of the pages. Because
    articles also get copied and quoted, an article paragraph must reach ``article_page_share``, and also
    ``min_article_pages`` if the markup declares the article. Blocks of mostly link text count as navigation.
    """

    min_tokens: int = 5
    block_coverage: float = 0.8
    page_share: float = 0.5
    article_page_share: float = 0.8
    min_article_pages: int = 5
    max_link_share: float = 0.8


class BlockFeatures(NamedTuple):
    """Features used to classify a block, excluding its text.

    ``first`` and ``end`` give the block range the article would span if it contained this block: the enclosing
    declared article or main region, falling back to the container shared with a headline, then its own container.
    """

    number: int
    slot: int
    tag: str
    n_words: int
    n_chars: int
    link_share: float
    is_suspect: bool
    in_article: bool
    in_main: bool
    beside_headline: bool
    is_box: bool
    first: int
    end: int


class SlotStats(NamedTuple):
    """Additive statistics for one layout slot over one or more pages of a host."""

    slot: int
    n_pages: int
    unique_share: int
    chars: int
    repeated_chars: int

    @property
    def repeated_share(self) -> float:
        return self.repeated_chars / self.chars


def extract_block_features(blocks: list[Block]) -> list[BlockFeatures]:
    """Return the content and layout features of each block of a page."""
    features, headline_box = [], None
    for block in blocks:
        element = block.element
        headline_box = (
            element.box
            if element.tag == "h1"
            else (
                headline_box
                if headline_box and block.number < headline_box.end
                else None
            )
        )
        region = element.article or element.main or headline_box or element.box
        content = len(block.words), block.n_chars, block.link_share, element.is_suspect
        layout = (
            bool(element.article),
            bool(element.main),
            element.box is headline_box,
            element is element.box,
        )
        features.append(
            BlockFeatures(
                block.number,
                element.slot,
                element.tag,
                *content,
                *layout,
                region.first,
                region.end
            )
        )
    return features


def count_recurrences(
    blocks: list[BlockFeatures], repeats: Iterable[Mapping], rule: TemplateRule
) -> list[int]:
    """Count the pages each block recurs on, including its own, from the page's repeated spans."""
    page_counts: dict[int, list[int]] = {}
    for repeat in repeats:
        index = repeat["block"]
        span = slice(repeat["start"], repeat["start"] + len(repeat["n_pages"]))
        if index not in page_counts:
            page_counts[index] = [1] * blocks[index].n_words
        page_counts[index][span] = map(max, page_counts[index][span], repeat["n_pages"])
    recurrences = {
        i: sorted(counts)[-math.ceil(len(counts) * rule.block_coverage)]
        for i, counts in page_counts.items()
    }
    return [recurrences.get(i, 1) for i in range(len(blocks))]


def compute_slot_stats(
    blocks: list[BlockFeatures], n_recurrences: list[int]
) -> list[SlotStats]:
    """Compute per-slot statistics for a single page."""
    weights = Counter()
    chars = Counter()
    repeated_chars = Counter()
    for block, n in zip(blocks, n_recurrences, strict=True):
        boost = _LANDMARK_WEIGHT if block.in_article or block.beside_headline else 1
        weights[block.slot] += (
            boost * (1 + block.n_chars * (1 - block.link_share)) / n**2
        )
        chars[block.slot] += block.n_chars
        repeated_chars[block.slot] += block.n_chars * (n > 1)
    scale = _SHARE_SCALE / weights.total()
    return [
        SlotStats(
            slot, 1, round(weights[slot] * scale), chars[slot], repeated_chars[slot]
        )
        for slot in weights
    ]


def article(
    blocks: list[BlockFeatures],
    n_recurrences: list[int],
    host_stats: Mapping[int, SlotStats],
    rule: TemplateRule,
) -> list[int]:
    """Return the indices of the blocks in the article body's region that are neither boilerplate nor link lists.

    The body is the slot with the largest share of unique text across the host; ties go to the earliest on the page.
    If the page declares a main region, only slots in that region are considered.
    """
    candidates = [block for block in blocks if block.in_main] or blocks
    body = max(
        (host_stats[block.slot] for block in candidates),
        key=lambda stats: stats.unique_share / stats.n_pages,
    )
    body_blocks = [block for block in blocks if block.slot == body.slot]
    first = min(block.first for block in body_blocks)
    end = max(block.end for block in body_blocks)
    is_content = [
        _is_page_specific(block, n, host_stats[block.slot], body, rule)
        for block, n in zip(blocks, n_recurrences, strict=True)
    ]
    # Subheadings such as "History" recur across articles, so keep one whenever the text below it is kept.
    for i in reversed(range(len(blocks) - 1)):
        is_content[i] |= (
            blocks[i].tag in _SUBHEADINGS
            and is_content[i + 1]
            and blocks[i].slot == blocks[i + 1].slot
        )
    content_blocks = {i: block for i, block in enumerate(blocks) if is_content[i]}
    headlines = [
        block.number
        for block in content_blocks.values()
        if block.tag == "h1" and block.number < end
    ]
    return [
        i
        for i, block in content_blocks.items()
        if min([first, *headlines[-1:]]) <= block.number < end
    ]


def _is_page_specific(
    block: BlockFeatures,
    n_recurrences: int,
    slot: SlotStats,
    body: SlotStats,
    rule: TemplateRule,
) -> bool:
    is_body_text = slot == body and not block.is_box and block.tag != "li"
    if block.link_share > rule.max_link_share and not is_body_text:
        return False
    if (
        block.in_article
        and body.repeated_share > 0.5
        and (slot == body or not block.is_suspect)
    ):
        # These pages are mostly duplicates of one article, so recurrence does not indicate boilerplate.
        return True
    if slot == body or block.tag == "h1":
        min_pages = rule.min_article_pages if block.in_article else 2
        return n_recurrences < max(min_pages, rule.article_page_share * body.n_pages)
    # Each rotating ad appears on only a few pages, but its slot consists almost entirely of repeated text.
    is_rotating = slot.repeated_share > (1 + body.repeated_share) / 2
    return n_recurrences < (
        2 if is_rotating else max(2, rule.page_share * body.n_pages)
    )
