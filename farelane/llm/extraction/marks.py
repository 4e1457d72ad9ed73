"""Classify HTML elements by their start tags.

Classes and ids are only hints, because authors also use the same keywords to describe an article's topic.
"""

import re
from enum import IntEnum
from typing import NamedTuple

# Tags and ARIA roles that declare boilerplate, and class or id keywords that suggest it.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form label menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that indicate the main article.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Keywords that only describe layout or position.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container inner item items left link links list right slot top unit wrap "
    "wrapper".split()
)
# A class or id with one of these prefixes describes the element's topic or state rather than its purpose.
_QUALIFIER_WORDS = frozenset("cat category has is no tag topic with without".split())

_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateLevel(IntEnum):
    """Strength of the boilerplate signal, e.g. "related-work" (MENTIONED), "site-footer" (NAMED), <nav> (DECLARED)."""

    NONE = 0
    MENTIONED = 1
    NAMED = 2
    DECLARED = 3


class TagHints(NamedTuple):
    """Hints from a start tag. ``zone`` is 3 for <article>, 2 for <main>, 1 for an article-like name, and 0 otherwise."""

    mark: BoilerplateLevel
    zone: int
    is_header: bool
    is_hidden: bool


def classify_tag(tag: str, attributes: str) -> TagHints:
    """Classify a tag and its attributes. An article-like name caps the name-based boilerplate level at MENTIONED."""
    level = (
        BoilerplateLevel.DECLARED if tag in _BOILERPLATE_TAGS else BoilerplateLevel.NONE
    )
    zone = 3 if tag == "article" else 2 if tag == "main" else 0
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return TagHints(level, zone, tag == "header", False)

    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    name_tokens = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for name in raw_names.split()
    ]
    name_levels = [_get_boilerplate_level(words) for words in name_tokens]
    is_article = any(
        not name_level and _ARTICLE_WORDS.intersection(words)
        for words, name_level in zip(name_tokens, name_levels)
    )
    if attrs.get("role", "").lower() in _BOILERPLATE_ROLES:
        level = BoilerplateLevel.DECLARED
    level = max(
        level,
        min(
            max(name_levels, default=BoilerplateLevel.NONE),
            BoilerplateLevel.MENTIONED if is_article else BoilerplateLevel.NAMED,
        ),
    )
    is_header = tag == "header" or any(
        "header" in words and words[0] not in _QUALIFIER_WORDS for words in name_tokens
    )
    is_hidden = (
        "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    return TagHints(level, zone or int(is_article), is_header, is_hidden)


def _get_boilerplate_level(words: list[str]) -> BoilerplateLevel:
    """Return the boilerplate level of a tokenised name, using its last non-layout word as the head word."""
    if _BOILERPLATE_WORDS.isdisjoint(words):
        return BoilerplateLevel.NONE
    head_word = next(word for word in reversed(words) if word not in _LAYOUT_WORDS)
    return (
        BoilerplateLevel.NAMED
        if head_word in _BOILERPLATE_WORDS and words[0] not in _QUALIFIER_WORDS
        else BoilerplateLevel.MENTIONED
    )
