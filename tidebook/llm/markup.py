"""HTML text extraction: convert a web page to lines of visible text with boilerplate removed."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

# HTML tags by role: containers define the layout, blocks start a new line, void tags have no end tag.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
    "hr li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)

# Keywords that commonly indicate boilerplate in class, id and role attributes.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry post story".split())

# Every alternative can terminate at end of input, so malformed HTML is still tokenized in linear time.
_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | (?P<text>.[^<]*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Skip names such as "has-sidebar", which describe the element's context rather than the element itself.
_NAME_WORD_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|tag|category)-\S*|([A-Z]?[a-z]+|[A-Z]+)"
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the character range of the page text it contains."""

    tag: str
    parent: "Element | None" = field(repr=False)
    start: int
    end: int = 0
    is_furniture: bool = False
    looks_like_furniture: bool = False
    has_headline: bool = False
    link: "Element | None" = field(default=None, repr=False)
    block: "Element | None" = field(default=None, repr=False)
    box: "Element | None" = field(default=None, repr=False)
    article: "Element | None" = field(default=None, repr=False)

    def holds(self, other: "Element") -> bool:
        """Return whether this element's text range contains that of ``other``."""
        return self.start <= other.start and other.end <= self.end


class Line(NamedTuple):
    """The text between two block boundaries, with its link count and number of linked characters."""

    text: str
    block: Element
    n_links: int
    link_chars: int


def extract_visible_lines(page: str) -> list[Line]:
    """Return the page's non-boilerplate lines, with character references decoded and whitespace collapsed."""
    elements, text_nodes = _parse_html(page)
    for element in elements[1:]:
        # An element containing the headline and most of the text is a page wrapper, regardless of its name.
        is_page_wrapper = (
            element.has_headline and 2 * (element.end - element.start) > elements[0].end
        )
        element.is_furniture |= element.parent.is_furniture or (
            element.looks_like_furniture and not is_page_wrapper
        )

    lines = []
    for _, group in groupby(
        (node for node in text_nodes if not node[1].is_furniture), itemgetter(0)
    ):
        _, parents, texts = zip(*group)
        if text := " ".join("".join(texts).split()):
            link_texts = [
                (parent.link, part)
                for parent, part in zip(parents, texts)
                if parent.link
            ]
            link_chars = sum(len(part.strip()) for _, part in link_texts)
            lines.append(
                Line(
                    text,
                    parents[0].block,
                    len({link for link, _ in link_texts}),
                    link_chars,
                )
            )
    return lines


def _parse_html(page: str) -> tuple[list[Element], list[tuple[int, Element, str]]]:
    """Parse a page into elements (parents first) and text nodes as (line number, parent element, text)."""
    root = Element("", None, 0)
    root.block = root.box = root
    elements = [root]
    stack = [root]
    text_nodes = []
    open_counts = Counter()
    line_number = position = 0

    def close_tag(tag: str) -> None:
        while True:
            element = stack.pop()
            element.end = position
            open_counts[element.tag] -= 1
            if stack:
                stack[-1].has_headline |= element.has_headline
            if element.tag == tag:
                return

    for _, closing, tag, attributes, text in (
        token.groups() for token in _TOKEN_PATTERN.finditer(page)
    ):
        if text:
            text_nodes.append((line_number, stack[-1], _unescape_html(text)))
            position += len(text.strip())
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        line_number += tag in BLOCK_TAGS
        if closing:
            if open_counts[tag]:
                close_tag(tag)
            continue
        # Implicitly close paragraphs, list items, cells and links, whose end tags may be omitted.
        block_tag = stack[-1].block.tag
        if (
            block_tag == "p"
            and tag in BLOCK_TAGS
            and tag != "br"
            or block_tag == tag in ("li", "dd", "dt", "td", "th")
        ):
            close_tag(block_tag)
        elif tag == "a" == stack[-1].tag:
            close_tag(tag)
        if tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            elements.append(_build_element(tag, attributes, stack[-1], position))
            stack.append(elements[-1])
            open_counts[tag] += 1
    close_tag("")
    return elements, text_nodes


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. These are not valid code points, so replace them.
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _build_element(
    tag: str, raw_attributes: str, parent: Element, position: int
) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    identifiers = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    keywords = {word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)}
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_page_header = (
        "header" in (tag, *keywords)
        and not parent.article
        and not keywords & ARTICLE_KEYWORDS
    )

    element = Element(
        tag,
        parent,
        position,
        is_furniture=is_hidden or tag in BOILERPLATE_TAGS,
        has_headline=tag == "h1",
    )
    element.looks_like_furniture = (
        tag == "form" or is_page_header or bool(keywords & BOILERPLATE_KEYWORDS)
    )
    element.link = element if tag == "a" and "href" in attributes else parent.link
    element.block = element if tag in BLOCK_TAGS else parent.block
    element.box = parent if parent.tag in CONTAINER_TAGS else parent.box
    element.article = parent.article or (element if tag == "article" else None)
    return element
