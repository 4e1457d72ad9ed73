"""Shallow text features for classifying text blocks.

The word counts and link densities of a block and its two neighbours follow Kohlschütter, Fankhauser and
Nejdl, "Boilerplate Detection using Shallow Text Features", 2010. The same two metrics are also computed for its
enclosing elements. They cannot distinguish a one-line paragraph from a one-line advert, so the tree also gets
markup features, and learns how reliable those are from pages with missing or misleading markup.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from farelane.llm.extraction.blocks import HEADING_TAGS, PROSE_TAGS, Block, Element
from farelane.llm.extraction.marks import BoilerplateLevel

# On an untitled page, an element with a boilerplate class or id and more than this fraction of the words is
# treated as a page wrapper.
_DOMINANT_TEXT_RATIO = 0.9


class BlockFeatures(NamedTuple):
    """The feature vector of a text block.

    The *container* is the block's nearest non-prose element, and the largest container is the non-boilerplate one
    with the most words. The *section* contains the title and the content that follows it. The *marked* element is
    the enclosing element with the highest boilerplate level.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float

    container_against_largest: float
    container_link_density: float
    container_blocks: int
    section_against_largest: float
    marked_words: int
    marked_link_density: float

    mark: int
    opens_with_subtitle: bool
    in_header: bool
    is_heading: bool
    is_prose: bool
    zone: int
    zones_below_best: int
    blocks_after_title: int
    under_title: bool
    outside_running_text: bool


# Monotonic constraints: higher values of these features can only increase, or only decrease, the predicted
# probability of main text. This keeps the tree from overfitting a small training set.
_INCREASING_FEATURES = "words container_against_largest section_against_largest marked_words is_prose zone under_title".split()
_DECREASING_FEATURES = (
    "link_density previous_link_density next_link_density container_link_density marked_link_density mark "
    "in_header zones_below_best outside_running_text"
).split()
MONOTONIC_CONSTRAINTS = [
    (name in _INCREASING_FEATURES) - (name in _DECREASING_FEATURES)
    for name in BlockFeatures._fields
]


def extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Return the feature matrix for a page, with one ``BlockFeatures`` row per block."""
    ancestors = _find_boilerplate_ancestors(blocks)
    content = [
        block.element
        for block, ancestor in zip(blocks, ancestors)
        if ancestor.mark < BoilerplateLevel.NAMED
    ]
    word_counts, link_counts = Counter(), Counter()
    for block in blocks:
        word_counts[block.element.container] += block.words - block.link_words
        link_counts[block.element.container] += block.link_words
    largest_container = max(
        (element.container for element in content),
        key=word_counts.get,
        default=Element(""),
    )
    max_words = max(word_counts[largest_container], 1)
    best_zone = max((element.zone for element in content), default=0)
    title, section = _find_title_and_section(content, largest_container, best_zone)
    is_article_in_largest = (
        title.container is largest_container
        and largest_container.end - largest_container.start > 1
    )

    shallow_features = [
        (0, 0.0),
        *((block.words, block.link_words / block.words) for block in blocks),
        (0, 0.0),
    ]
    rows = [
        BlockFeatures(
            *shallow_features[index + 1],
            *shallow_features[index],
            *shallow_features[index + 2],
            container_against_largest=min(
                word_counts[element.container] / max_words, 1
            ),
            container_link_density=_link_density(
                word_counts[element.container], link_counts[element.container]
            ),
            container_blocks=element.container.end - element.container.start,
            section_against_largest=min(section.words / max_words, 1),
            marked_words=ancestor.words,
            marked_link_density=_link_density(ancestor.words, ancestor.link_words),
            mark=ancestor.mark,
            opens_with_subtitle=blocks[
                (ancestor if ancestor.mark else element.container).start
            ].element.tag
            == "h2",
            in_header=element.in_header,
            is_heading=element.tag in HEADING_TAGS,
            is_prose=element.tag in PROSE_TAGS,
            zone=element.zone,
            zones_below_best=best_zone - element.zone,
            blocks_after_title=max(-1, min(index - title.start, 2)),
            under_title=section.start <= index < section.end,
            outside_running_text=is_article_in_largest
            and element.container is not largest_container,
        )
        for index, ((*_, element), ancestor) in enumerate(zip(blocks, ancestors))
    ]
    return np.array(rows, np.float32).reshape(len(blocks), len(BlockFeatures._fields))


def _link_density(words: int, link_words: int) -> float:
    return link_words / max(words + link_words, 1)


def _find_title_and_section(
    content: list[Element], largest_container: Element, best_zone: int
) -> tuple[Element, Element]:
    """Return the most likely title and its nearest non-header ancestor that extends past it.

    If there is no title, the largest container is returned for both.
    """
    titles = [
        element
        for element in content
        if element.tag == "h1" and element.start < largest_container.end
    ]
    title = section = max(
        titles,
        key=lambda element: (element.zone == best_zone, element.start),
        default=largest_container,
    )
    while (
        titles
        and section.parent is not None
        and (section.in_header or section.end == title.end)
    ):
        section = section.parent
    return title, section


def _find_boilerplate_ancestors(blocks: list[Block]) -> list[Element]:
    """Return each block's enclosing element with the highest boilerplate level, or an empty element if there is none.

    Ties go to the innermost element. An element that contains the title and most of the text, such as a page-wide
    <form>, is treated as a page wrapper and ignored. One that begins after the start of the article is not a wrapper,
    regardless of its length.
    """
    total_words = sum(block.words - block.link_words for block in blocks)
    has_title = any(block.element.tag == "h1" for block in blocks)
    article_start = next(
        (index for index, block in enumerate(blocks) if block.element.zone > 1),
        len(blocks),
    )

    def is_page_wrapper(element: Element) -> bool:
        if has_title or element.mark == BoilerplateLevel.DECLARED:
            return element.holds_title and 2 * element.words > total_words
        return (
            element.words > _DOMINANT_TEXT_RATIO * total_words
            and element.start <= article_start
        )

    ancestor_cache = {None: Element("")}
    for block in blocks:
        unresolved, element = [], block.element.marked
        while element not in ancestor_cache:
            unresolved.append(element)
            element = element.parent.marked
        for element in reversed(unresolved):
            outer = ancestor_cache[element.parent.marked]
            ancestor_cache[element] = (
                outer
                if outer.mark > element.mark or is_page_wrapper(element)
                else element
            )
    return [ancestor_cache[block.element.marked] for block in blocks]
