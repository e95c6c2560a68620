"""Parse HTML into lines of text, each with flags derived from its markup."""

import re
from collections import Counter
from typing import NamedTuple

from firmwatch.functions.markup import NON_TEXT_PATTERN, decode_char_refs

# Line bit flags. FURNITURE is boilerplate, PROSE is a paragraph, heading or similar, and LINKS means mostly link text.
FURNITURE = 1
ARTICLE = 2
MAIN = 4
PROSE = 8
LINKS = 16

_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog search title".split())
_NON_CONTENT_TAGS = frozenset(
    "button select textarea noscript template iframe object svg canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "html head body main article section header hgroup div center address figure details summary".split()
    )
    | frozenset("fieldset legend ul ol dl table thead tbody tfoot tr br hr".split())
)

# Elements that are implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd td th a".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo
    sidebar complementary related share sharing social newsletter subscribe signup
    cookie cookies consent notice popup modal dialog alert comment comments replies""".split()
)

_TAG_PATTERN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Names such as "has-sidebar" or "tag-social" describe the page rather than the element, so they are ignored.
_MODIFIER_WORDS = frozenset("has with no without tag category".split())


class PageLines(NamedTuple):
    """The non-empty lines of a page, with one byte of flags per line."""

    texts: list[str]
    marks: bytearray


def parse_page_lines(html: str) -> PageLines:
    """Parse HTML into one line per text block, decoding character references and collapsing whitespace.

    Scripts, styles, comments and the contents of controls contribute no text. An end tag also closes any elements
    still open inside it, and unmatched end tags close nothing.
    """
    lines = PageLines([], bytearray())
    text_runs = []
    tag_stack = [("", 0)]
    open_counts = Counter()
    position = 0
    for markup in NON_TEXT_PATTERN.finditer(html):
        if markup.start() > position:
            text_runs.append((html[position : markup.start()], tag_stack[-1][1]))
        position = markup.end()
        tag_match = _TAG_PATTERN.match(markup[0])
        if not tag_match:
            continue
        is_end_tag = tag_match[1]
        tag = tag_match[2].lower()
        if text_runs and tag in _BLOCK_TAGS:
            _flush_line(text_runs, lines)
        if open_counts[tag] and (
            is_end_tag or (tag in _IMPLICITLY_CLOSED_TAGS and tag_stack[-1][0] == tag)
        ):
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = tag_stack.pop()
                open_counts[closed_tag] -= 1
        if not (
            is_end_tag
            or tag in _VOID_TAGS
            or tag in ("script", "style")
            or markup[0].endswith("/>")
        ):
            tag_stack.append(
                (
                    tag,
                    _compute_element_flags(
                        tag, markup[0][tag_match.end() : -1], tag_stack[-1][1]
                    ),
                )
            )
            open_counts[tag] += 1
    text_runs.append((html[position:], tag_stack[-1][1]))
    _flush_line(text_runs, lines)
    return lines


def _flush_line(text_runs: list[tuple[str, int]], lines: PageLines) -> None:
    """Flush the buffered text runs as one line, dropping inline boilerplate (e.g. a button) if there is other text."""
    included_runs = text_runs
    if any(run.strip() and not flags & FURNITURE for run, flags in text_runs):
        included_runs = [
            (run, flags) for run, flags in text_runs if not flags & FURNITURE
        ]
    text = " ".join(
        "".join([decode_char_refs(run) for run, _ in included_runs]).split()
    )
    if text:
        flags = next(flags for run, flags in included_runs if run.strip()) & ~LINKS
        link_chars = sum(
            len(run.strip()) for run, run_flags in included_runs if run_flags & LINKS
        )
        lines.texts.append(text)
        lines.marks.append(flags | LINKS * (3 * link_chars > 2 * len(text)))
    text_runs.clear()


def _compute_element_flags(tag: str, attribute_text: str, flags: int) -> int:
    """Return an element's flags, given the ``flags`` inherited from its parent."""
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    tokens = (
        _tokenize_attribute_names(attributes)
        if attributes and tag not in ("html", "body", "main")
        else frozenset()
    )
    if tag == "main" or attributes.get("role") == "main":
        # Reset inherited flags: some sites wrap the whole page in a form, or never close a menu.
        return MAIN
    if (
        tag == "article"
        or attributes.get("role") == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        flags |= ARTICLE
    is_page_header = (tag == "header" or "header" in tokens) and not flags & (
        ARTICLE | MAIN
    )
    is_hidden = "hidden" in attributes or (
        "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    if (
        is_page_header
        or is_hidden
        or tag in _BOILERPLATE_TAGS
        or tag in _NON_CONTENT_TAGS
        or tokens & _BOILERPLATE_KEYWORDS
    ):
        flags |= FURNITURE
    return (
        flags
        | PROSE * (tag in _PROSE_TAGS)
        | LINKS * (tag == "a" and "href" in attributes)
    )


def _tokenize_attribute_names(attributes: dict[str, str]) -> frozenset[str]:
    tokens = []
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words):
            tokens += words
    return frozenset(tokens)
