"""Parse possibly malformed HTML into a well-nested tree of block elements and text."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from itertools import groupby

from maisonry.llm.wrappers import TEXT, Term, make_unordered_group, breadth_first

# Label prefix for elements whose tag or attributes identify them as boilerplate rather than article content.
BOILERPLATE = "!"
# Label prefix for elements with an ambiguous name that may indicate boilerplate, like "related-work" or "comments-open".
SUSPECT = "?"

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    rf"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_CHARREF_RE = re.compile(r"(?<=&#)0*+([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_LABELS = HEADINGS | {
    TEXT,
    *"p ul ol li dl dt dd blockquote pre figure figcaption address".split(),
}
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select".split()
)
_BLOCK_TAGS = PROSE_LABELS | frozenset(
    "article main section div center details summary fieldset hgroup nav header footer aside form menu dialog "
    "table caption thead tbody tfoot tr td th".split()
)
_BREAK_TAGS = frozenset("br hr html head body".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Words in a class, id or role that indicate boilerplate.
_FURNITURE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo sidebar "
    "complementary widget related recommended share social notice cookie cookies consent popup modal dialog alert "
    "newsletter subscribe signup login ad ads advert adverts advertisement sponsor sponsored promo comment comments "
    "reply replies".split()
)
# Words that describe only position or structure. They are ignored when inferring an element's purpose from its name.
_LAYOUT_WORDS = frozenset(
    "site page main global primary secondary top bottom left right side inner outer sticky mobile js post article "
    "entry user reader area bar block body box button buttons btn container content form icons item items link links "
    "list media panel posts articles stories section slot text thread unit wrap wrapper".split()
)
# Classes that identify the article itself, which makes boilerplate hints in the element's other classes ambiguous.
_ARTICLE_NAMES = frozenset("article post entry story content page".split())
# Patterns for the class names and leading words of author and date lines in an article's header.
_BYLINE_NAME_RE = re.compile("byline|author|meta|date|time")
_BYLINE_TEXT_RE = re.compile(
    r"(by|par|von|por|posted|published|updated|written)\b", re.IGNORECASE
)
# Prefixes of classes that describe an element's features or category rather than its purpose.
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")


def parse_page(source: str) -> Term:
    """Parse HTML into a term tree. Text blocks are unescaped, whitespace-normalized and numbered in page order.

    Inline tags are stripped. Comments, scripts, styles and elements without text are dropped. Line breaks end a block.
    """
    tokens = _TOKEN_RE.split(source)
    slashes = tokens[2::5]
    tags = [tag and tag.lower() for tag in tokens[3::5]]
    parser = _PageParser(Counter(zip(slashes, tags)))
    parser.text(tokens[0])
    for slash, tag, attributes, text in zip(slashes, tags, tokens[4::5], tokens[5::5]):
        if tag and slash:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
        if text:
            parser.text(text)
    return parser.finish()


@dataclass(slots=True)
class _Element:
    tag: str
    name: str = ""
    hints: frozenset[str] = frozenset()
    is_doubtful: bool = False
    parts: list[Term] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)


@dataclass(slots=True)
class _InlineBoilerplate:
    """An inline boilerplate element being skipped: its tag, stack depth, and nesting level of same-tag elements."""

    tag: str
    depth: int
    nesting: int = 1


class _PageParser:
    """Builds the term tree, tracking the stack of open elements and a buffer for the current text block."""

    def __init__(self, tag_counts: Counter[tuple[str, str]]):
        self.tag_counts = tag_counts
        self.open = [_Element("")]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.blocks = self.link_chars = 0
        self.in_link = False
        self.muted: _InlineBoilerplate | None = None

    def text(self, text: str) -> None:
        if not self.muted:
            self.pieces.append(
                html.unescape(
                    _NUMERIC_CHARREF_RE.sub(r"\1", text) if "&#" in text else text
                )
            )
            self.link_chars += len(self.pieces[-1]) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self.open[-1].tag == "p" or self.open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self.open.append(_Element(tag, *_classify_element(tag, attributes)))
            self.open_tags[tag] += 1
            if tag in ("main", "article", "h1"):
                self.muted = None
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif self.muted:
            self.muted.nesting += tag == self.muted.tag
        elif self._is_inline_furniture(tag, attributes):
            self.muted = _InlineBoilerplate(tag, len(self.open))
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            self.in_link = False
            if self.open_tags[tag]:
                while self._close() != tag:
                    pass
        elif self.muted and tag == self.muted.tag:
            self.muted.nesting -= 1
            if not self.muted.nesting:
                self.muted = None
        elif tag == "a":
            self.in_link = False

    def finish(self) -> Term:
        self._end_block()
        while len(self.open) > 1:
            # Assume an unclosed boilerplate element contains the article if it has a headline and paragraphs.
            if {"h1", "p"} <= self.open[-1].holds:
                self.open[-1].holds.add("main")
            self._close()
        return Term("", _group_prose_runs(self.open[0].parts))

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        """Check for inline boilerplate. Hints are ignored in ``pre`` (syntax highlighting) and on links in prose."""
        parent_tag = self.open[-1].tag
        is_plain_link = tag == "a" and (
            parent_tag in PROSE_LABELS or "class" not in attributes.lower()
        )
        return not (tag in _VOID_TAGS or parent_tag == "pre" or is_plain_link) and bool(
            _classify_element(tag, attributes)[1]
        )

    def _end_block(self) -> None:
        # Inline boilerplate extends past a block boundary only if its start and end tags are balanced across the page.
        if (
            self.muted
            and self.tag_counts["", self.muted.tag]
            != self.tag_counts["/", self.muted.tag]
        ):
            self.muted = None
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            char_counts = {
                "chars": len(text),
                "link_chars": min(self.link_chars, len(text)),
            }
            block = Term(
                TEXT,
                literal=zlib.crc32(text.encode()),
                blocks=[(self.blocks, text)],
                **char_counts,
            )
            self.open[-1].parts.append(block)
            self.blocks += 1
        self.pieces, self.link_chars = [], 0

    def _close(self) -> str:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        if self.muted and len(self.open) < self.muted.depth:
            self.muted = None
        if element.parts:
            element.holds.add(
                "main"
                if element.tag == "article" and "h1" in element.holds
                else element.tag
            )
            label = f"{element.tag}.{element.name}" if element.name else element.tag
            prefix = (
                BOILERPLATE
                if element.hints and self._is_furniture(element)
                else SUSPECT * element.is_doubtful
            )
            self.open[-1].parts.append(
                Term(prefix + label, _group_prose_runs(element.parts))
            )
            self.open[-1].holds |= element.holds
        return element.tag

    def _is_furniture(self, element: _Element) -> bool:
        """Check whether an element with boilerplate hints really is boilerplate.

        Hints can mislead, since an article's container is often named after adjacent content such as a sidebar.
        An article's own header is kept, but filtered in place to its title and lead.
        """
        if "hidden" in element.hints:
            return True
        if element.hints == {"header"} and self.open_tags["article"]:
            element.parts = list(filter(_is_title_or_lead, element.parts))
            return False
        is_article_container = {"h1", "p"} <= element.holds and element.hints <= {
            "sidebar",
            "form",
            "comments",
        }
        return not is_article_container and "main" not in element.holds


def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's name (first class or id, without digits), definite boilerplate hints and ambiguity flag."""
    hints = {tag} & _BOILERPLATE_TAGS
    if not attributes:
        return "", frozenset(hints), False
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    # For headings, ignore the id (it repeats the heading text) and the redundant word "header".
    name_attrs, ignored_words = (
        (("class", "role"), {"header"})
        if tag in HEADINGS
        else (("class", "id", "role"), set())
    )
    raw_names = (
        name for attribute in name_attrs for name in attrs.get(attribute, "").split()
    )
    names = [
        name for name in raw_names if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    is_ambiguous = False
    for name in names:
        words = set(re.findall("[a-z]+", name)) - _LAYOUT_WORDS - ignored_words
        if words <= _FURNITURE_WORDS and _ARTICLE_NAMES.isdisjoint(names):
            hints |= words
        else:
            is_ambiguous |= not _FURNITURE_WORDS.isdisjoint(words)
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        hints.add("hidden")
    return re.sub("[^a-z_-]", "", next(iter(names), "")), frozenset(hints), is_ambiguous


def _is_title_or_lead(part: Term) -> bool:
    """Check whether a child of an article's header is a title or lead rather than a byline.

    Bylines are detected by class name, by their first word, or by being short and lacking sentence-ending punctuation.
    """
    terms = breadth_first(part)
    words = " ".join(
        text for _, text in sorted(block for term in terms for block in term.blocks)
    ).split()
    if any(term.label.lstrip(SUSPECT).partition(".")[0] in HEADINGS for term in terms):
        return True
    if (
        not words
        or _BYLINE_NAME_RE.search(part.label)
        or _BYLINE_TEXT_RE.match(words[0])
        and len(words) < 16
    ):
        return False
    return len(words) >= 8 or words[-1].endswith((".", "!", "?", "…"))


def _group_prose_runs(parts: list[Term]) -> list[Term]:
    """Group consecutive paragraphs, headings and lists, since their order depends on the content, not the template."""
    if len(parts) == 1 and parts[0].label == TEXT:
        return parts
    runs = groupby(parts, lambda part: part.label in PROSE_LABELS)
    return [
        term
        for is_prose, run in runs
        for term in ([make_unordered_group(run)] if is_prose else run)
    ]
