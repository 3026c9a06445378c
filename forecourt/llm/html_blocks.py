"""Parse a possibly malformed HTML page into a tree of layout elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level tags, split into layout containers and elements that hold text.
_CONTAINERS = frozenset(
    "article aside audio button canvas center details dialog div fieldset footer form header "
    "iframe main menu nav noscript object section select svg table td template video".split()
)
_PARAGRAPHS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li "
    "ol p pre summary tbody tfoot th thead tr ul".split()
)
_BLOCKS = _CONTAINERS | _PARAGRAPHS
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_TABLE_PARTS = ("tbody", "td", "tfoot", "th", "thead", "tr")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, ARIA roles and class name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select "
    "svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Tokens that only describe where or how boilerplate is displayed. Any other token may change a
# name's meaning, as in "share-price" or "cookie-recipe".
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container inline item items left link links "
    "list main page panel post posts primary right section site slot top unit wrap wrapper".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
        | [!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references long enough to risk exceeding Python's int conversion limit.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes describe an element's topic or neighbours rather than its role.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_][\w-]*"
)


@dataclass(slots=True)
class Element:
    """A node in the page's layout tree. ``style`` is the sequence of its children's labels.

    ``is_furniture`` marks boilerplate identified by its tag or a full role, id or class name.
    ``is_suspect`` requires only one token of a name to match. ``heading`` is the level of the
    highest-ranking heading directly inside the element, or 7 if there is none.
    """

    parent: int
    label: str
    is_furniture: bool = False
    is_suspect: bool = False
    is_landmark: bool = False
    in_landmark: bool = False
    heading: int = 7
    style: list[str] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


class TextBlock(NamedTuple):
    """A block of text with its containing element's index and its link text character count.

    ``is_entry`` marks headings, list items and table cells, which may repeat in similar articles.
    """

    element: int
    text: str
    linked: int
    is_entry: bool


def read_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into elements (parents before children) and text blocks in document order.

    Comments, scripts, styles, titles and inline boilerplate are skipped. Character references are
    decoded, and whitespace and line breaks within a block are collapsed to a single space.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if tag:
            parser.add_tag(tag.lower(), bool(closing_slash), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _AttributeTokens(NamedTuple):
    """Tokens from an element's role, id and classes. Numbers vary by page, so they are dropped."""

    words: tuple[str, ...] = ()
    is_furniture: bool = False


class _BlockParser:
    def __init__(self):
        self.elements = [Element(-1, "body")]
        self.blocks = []
        self._open_tags = [""]
        self._open_elements = [0]
        self._open_counts = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        # The inline boilerplate tag being skipped, its nesting count and its enclosing block depth.
        self._skipped = ""
        self._skipped_times = 0
        self._skipped_depth = 0

    def add_text(self, text: str) -> None:
        if not self._skipped_times:
            self._parts.append(unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)))
            if self._in_link:
                self._linked += len(self._parts[-1].strip())

    def add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            if is_closing:
                self._close(tag)
            elif tag != "hr" and not (tag == "svg" and attributes.endswith("/")):
                self._open(tag, attributes)
        elif tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS and tag not in ("body", "html"):
            self._add_inline_tag(tag, is_closing, attributes)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                is_entry = (
                    self._open_tags[-1] in _HEADINGS
                    or self._open_tags[-1] in _IMPLIED_END_TAGS
                )
                self.blocks.append(
                    TextBlock(self._open_elements[-1], text, self._linked, is_entry)
                )
            self._parts, self._linked = [], 0

    def _add_inline_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        if self._skipped_times:
            self._skipped_times += (tag == self._skipped) * (-1 if is_closing else 1)
        # Inside <pre>, "comment" is a syntax highlighting class rather than boilerplate.
        elif not (is_closing or attributes.endswith("/") or self._open_counts["pre"]):
            if _tokenize_attributes(tag, attributes).is_furniture:
                self._skipped, self._skipped_times = tag, 1
                self._skipped_depth = len(self._open_tags)

    def _close(self, tag: str) -> None:
        self._in_link = False
        if tag in _HEADINGS and self._open_tags[-1] in _HEADINGS:
            tag = self._open_tags[-1]
        target_count = self._open_counts[tag] - 1
        while self._open_counts[tag] > target_count >= 0:
            self._open_counts[self._open_tags.pop()] -= 1
            self._open_elements.pop()
        if len(self._open_tags) < self._skipped_depth:
            self._skipped_times = 0

    def _open(self, tag: str, attributes: str) -> None:
        while self._open_tags[-1] == "p" or self._open_tags[
            -1
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open_tags[-1])
        element_index = self._open_elements[-1]
        parent = self.elements[element_index]
        tokens = _tokenize_attributes(tag, attributes)
        label = ".".join((tag, *tokens.words))
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        if tag in _HEADINGS:
            parent.heading = min(parent.heading, int(tag[1]))
        if tag in _CONTAINERS or tokens.words:
            element = _build_element(element_index, parent, label, tokens)
            # Headings belong to the surrounding text, and main content tables are data, not layout.
            merge_into_parent = tag in _HEADINGS or (
                tag in _TABLE_PARTS and parent.in_landmark
            )
            if element.is_furniture or not merge_into_parent:
                self.elements.append(element)
                element_index = len(self.elements) - 1
        self._open_tags.append(tag)
        self._open_elements.append(element_index)
        self._open_counts[tag] += 1


def _build_element(
    parent_index: int, parent: Element, label: str, tokens: _AttributeTokens
) -> Element:
    tag = label.partition(".")[0]
    tag_matches = _BOILERPLATE_TAGS & {tag}
    word_matches = _BOILERPLATE_WORDS.intersection(tokens.words)
    if parent.in_landmark:
        # A header inside an article contains the headline, so it is not boilerplate.
        tag_matches = tag_matches - {"header"}
        word_matches = word_matches - {"header"}
    is_boilerplate = bool(
        tag_matches or (tokens.is_furniture and word_matches)
    ) or tokens.words == ("hidden",)
    is_landmark = tag in ("article", "main") or tokens.words == ("main",)
    in_landmark = is_landmark or parent.in_landmark
    return Element(
        parent_index,
        label,
        is_boilerplate,
        bool(word_matches),
        is_landmark,
        in_landmark,
    )


def _tokenize_attributes(tag: str, attributes: str) -> _AttributeTokens:
    if not attributes and "-" not in tag:
        return _AttributeTokens()
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return _AttributeTokens(("hidden",), True)
    # Skip heading ids, which are anchors that repeat the text. Treat custom tags like class names.
    attribute_names = ("role", "class") if tag in _HEADINGS else ("role", "id", "class")
    raw_names = " ".join(
        [tag * ("-" in tag), *(values.get(name, "") for name in attribute_names)]
    )
    token_sets = [
        {*map(str.lower, _NAME_WORD.findall(name))}
        for name in _MODIFIER_CLASS.sub("", raw_names).split()
    ]
    is_boilerplate = any(
        set() < tokens - _LAYOUT_WORDS <= _BOILERPLATE_WORDS for tokens in token_sets
    )
    return _AttributeTokens(tuple(sorted(set().union(*token_sets))), is_boilerplate)
