"""Main content extraction for a single page aligned with its wrapper.

The wrapper identifies template text shared by all pages, link-dense text, repeated records and variable text. The
variable region with the highest weight is the article's *main region*. The article also includes its headline and
any other variable regions that follow the headline and are adjacent to the main region.
"""

import math
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from maisonry.llm.markup import SUSPECT, BOILERPLATE, HEADINGS, parse_page
from maisonry.llm.wrappers import PROSE, TEXT, Term, generalise

# Text counts as template text if it is identical on at least this many pages besides the current one.
MIN_TEMPLATE_OCCURRENCES = 3

# Share of a region's weight needed to be selected as the main region, for any child and for an article element.
_DOMINANT_SHARE, _ARTICLE_SHARE = 0.7, 0.2
_MENU_LINK_DENSITY = 0.7
# Down-weight suspected boilerplate so it becomes the main region only if it clearly outweighs the other candidates.
_SUSPECT_WEIGHT = 0.25
_HEADING_LIKE_TAGS = HEADINGS | {"th", "caption", "dt", "summary"}
_CONTENT_TAGS = frozenset("p li dd blockquote pre th".split())

Block = tuple[int, str]


def extract_page_text(
    source: str,
    wrapper: Term | None = None,
    recurring: Mapping[int, bool] | None = None,
) -> str:
    """Extract the main text of a page. The wrapper is generalized locally to fit the page, so no page is rejected.

    ``recurring`` maps the index of each block that recurs on the host to whether it is the usual text for its path.
    """
    page = parse_page(source)
    aligned = generalise([wrapper, page]) if wrapper else page
    if recurring:
        _mark_template_text(aligned, page, recurring)
    regions = _build_regions(aligned)
    main_region = _find_main_region(regions)
    if blocks := list(_iter_content_blocks(main_region, main_region)):
        blocks += _iter_lead_blocks(main_region, min(blocks)[0], regions)
    return "\n".join(text for _, text in sorted(set(blocks)))


def content(term: Term) -> list[Term]:
    """Return a term's children, excluding boilerplate."""
    return [child for child in term.parts if not child.label.startswith(BOILERPLATE)]


def get_tag(term: Term) -> str:
    return term.label.removeprefix(SUSPECT).partition(".")[0]


@dataclass(slots=True, eq=False)
class _Region:
    """A term with statistics aggregated over its subtree.

    ``parts``, ``tags`` and ``first_block`` describe the current page only. ``varying`` counts the characters outside
    links and template text. ``weight`` is the same count with repeated records counted once, so that a long comment
    thread cannot outweigh the article.
    """

    term: Term
    tag: str
    parent: "_Region | None" = None
    parts: list["_Region"] = field(default_factory=list)
    tags: set[str] = field(default_factory=set)
    first_block: float = math.inf
    chars: int = 0
    link_chars: int = 0
    slots: int = 0
    varying: int = 0
    in_records: int = 0
    weight: float = 0
    is_template: bool = True
    is_head: bool = True

    @property
    def repeats(self) -> float:
        """Average number of consecutive repetitions of a group's body."""
        return (
            max((child.seen for child in self.term.parts), default=self.term.seen)
            / self.term.seen
        )

    @property
    def is_menu(self) -> bool:
        return self.link_chars > _MENU_LINK_DENSITY * self.chars

    @property
    def is_thread(self) -> bool:
        return 2 * self.in_records > self.varying

    @property
    def is_prose(self) -> bool:
        """Whether the region's structure is authored content, which is kept or dropped as a unit."""
        return (
            self.tag in (TEXT, PROSE, "p", "h1")
            or self.tag == "table"
            and "th" in self.tags
        )

    @property
    def is_furniture(self) -> bool:
        """Whether the region is suspected boilerplate and not structured like a heading, paragraph or text section."""
        is_section = "p" in self.tags and (
            self.tag in ("p", "section") or not HEADINGS.isdisjoint(self.tags)
        )
        return self.term.label.startswith(SUSPECT) and not (
            self.is_head or is_section and not self.is_thread
        )


def _build_regions(page: Term) -> list[_Region]:
    """Build the page's regions in breadth-first order, so parents precede their children."""
    regions = [_Region(page, "")]
    for region in regions:
        regions += [
            _Region(child, get_tag(child), region)
            for child in reversed(content(region.term))
        ]
    for region in reversed(regions):
        term, parent = region.term, region.parent
        if term.label == TEXT:
            region.chars, region.link_chars, region.slots = (
                term.chars,
                term.link_chars,
                1,
            )
            region.is_template, region.is_head = _is_template(term), False
            region.weight = region.varying = (
                0 if region.is_template else term.chars - term.link_chars
            )
            region.first_block = min(term.blocks)[0] if term.blocks else math.inf
        elif (
            term.is_repeated and term.label != PROSE and not region.tags & {"h2", "td"}
        ):
            region.weight /= region.repeats if region.slots > 1 else 1
            region.in_records = region.varying
        elif term.label.startswith(SUSPECT):
            region.weight *= _SUSPECT_WEIGHT
        region.is_head |= region.tag in _HEADING_LIKE_TAGS
        region.tags.add(region.tag)
        if parent:
            for name in (
                "chars",
                "link_chars",
                "slots",
                "varying",
                "in_records",
                "weight",
            ):
                setattr(parent, name, getattr(parent, name) + getattr(region, name))
            parent.is_template &= region.is_template
            if region.first_block < math.inf:
                parent.parts.append(region)
                parent.tags |= region.tags
                parent.first_block = min(parent.first_block, region.first_block)
                parent.is_head &= region.is_head
    return [
        region
        for region in regions
        if region.first_block < math.inf or not region.parent
    ]


def _find_main_region(regions: list[_Region]) -> _Region:
    """Return the highest-weight article element, falling back to the deepest element with most of the weight."""
    region = regions[0]
    if articles := [candidate for candidate in regions if candidate.tag == "article"]:
        best = max(articles, key=lambda article: article.weight / article.term.seen)
        if "h1" in best.tags or best.chars >= _ARTICLE_SHARE * region.weight:
            return best
    while region.parts:
        best = max(region.parts, key=lambda child: child.weight)
        is_leaf = best.is_prose or best.term.is_repeated and round(best.repeats) > 1
        if is_leaf or best.weight <= _DOMINANT_SHARE * sum(
            child.weight for child in region.parts
        ):
            break
        region = best
    return region


def _iter_lead_blocks(
    main_region: _Region, first_block: int, regions: list[_Region]
) -> Iterator[Block]:
    """If the main region has no headline, yield the preceding one and the content under it, such as an introduction."""
    preceding = [
        region
        for region in regions
        if region.weight and region.first_block < first_block
    ]
    headlines = [region for region in preceding if region.tag == "h1"]
    if "h1" in main_region.tags or not headlines:
        return
    headline = max(headlines, key=lambda region: region.first_block)
    title_block = max(
        block for block in _iter_all_blocks(headline) if block[0] < first_block
    )
    yield title_block

    headline_ancestors = set(_iter_self_and_ancestors(headline))
    current = main_region
    while main_region.tag != "article" and current not in headline_ancestors:
        parent = current.parent
        # In the container shared with the headline, even bare text is content. Deeper down it is a sidebar note.
        is_article_container = (
            parent in headline_ancestors and parent.parent is not None
        )
        for child in _iter_content_children(parent, main_region):
            is_content = (
                is_article_container
                or child.is_head
                or not _CONTENT_TAGS.isdisjoint(child.tags)
            )
            if child is not current and is_content and not child.is_thread:
                yield from (
                    block
                    for block in _iter_content_blocks(child, main_region)
                    if block > title_block
                )
        current = parent


def _iter_self_and_ancestors(region: _Region | None) -> Iterator[_Region]:
    while region:
        yield region
        region = region.parent


def _iter_content_children(region: _Region, main: _Region) -> Iterator[_Region]:
    """Yield children that are neither menus nor template text. A template heading is kept if its section is kept."""
    next_is_kept = False
    for child in reversed(region.parts):
        is_fixed = (
            main.weight
            and child.is_template
            and child.tag != "h1"
            and not (child.is_head and next_is_kept)
        )
        is_article_text = main.tag == "article" and (
            child.is_prose or child.tag == "table" and not child.is_menu
        )
        is_kept = not child.is_furniture and (
            is_article_text or not (is_fixed or child.is_menu)
        )
        if is_kept:
            yield child
        next_is_kept = is_kept and (
            child is main
            or region is main
            or not child.is_thread
            or main.tag == "article"
        )


def _iter_content_blocks(region: _Region, main_region: _Region) -> Iterator[Block]:
    queue = [region]
    for current in queue:
        if (
            current.is_prose
            or current.is_head
            or current.tag == "table"
            and main_region.tag == "article"
        ):
            yield from _iter_all_blocks(current)
        else:
            queue += _iter_content_children(current, main_region)


def _iter_all_blocks(region: _Region) -> Iterator[Block]:
    queue = [region]
    for current in queue:
        yield from current.term.blocks
        queue += [child for child in current.parts if not child.is_furniture]


def _collect_terms(term: Term) -> list[Term]:
    """Return a term and all its descendants, excluding boilerplate."""
    terms = [term]
    for current in terms:
        terms += content(current)
    return terms


def _mark_template_text(
    aligned: Term, page: Term, recurring: Mapping[int, bool]
) -> None:
    """Mark template text on the page using host-level recurrence counts.

    The usual text for a path is always template text. Other recurring text may be an optional notice or a republished
    article, so it is marked only if it is outside the wrapper's slots and the page has more unique text than
    occasionally recurring text.
    """
    non_menu_terms = (
        term
        for term in _collect_terms(page)
        if term.link_chars <= _MENU_LINK_DENSITY * term.chars
    )
    sizes = [
        (recurring.get(index), len(text))
        for term in non_menu_terms
        for index, text in term.blocks
    ]
    unique_chars, occasional_chars = (
        sum(size for is_usual, size in sizes if is_usual is flag)
        for flag in (None, False)
    )
    for term in _collect_terms(aligned):
        if term.blocks and all(index in recurring for index, _ in term.blocks):
            usual_flags = [recurring[index] for index, _ in term.blocks]
            is_slot = (
                not term.is_literal
                and term.seen > len(term.blocks)
                and not any(usual_flags)
            )
            term.is_fixed = (
                all(usual_flags) or unique_chars > occasional_chars and not is_slot
            )


def _is_template(term: Term) -> bool:
    is_common = term.is_literal and term.seen > MIN_TEMPLATE_OCCURRENCES
    return (
        term.is_fixed
        or is_common
        and all(zlib.crc32(text.encode()) == term.literal for _, text in term.blocks)
    )
