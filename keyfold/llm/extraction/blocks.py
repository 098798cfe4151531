"""Split possibly malformed HTML into text blocks in a single linear-time pass."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from enum import Enum, auto
from typing import NamedTuple

# Elements whose content is not markup and is never rendered as text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
# Elements whose content is markup, but serves only as a fallback or a template.
NON_RENDERED_TAGS = frozenset("audio canvas datalist object template video".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup recommended related replies reply search share sharing sidebar
    signup social sponsor subscribe widget""".split()
)
ARTICLE_WORDS = frozenset("article articlebody entry post story".split())

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?:>|[\s/][^>]*>?)|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(r"(has|with|no|without|tag|category)[-_]")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Region(Enum):
    """The page region a block belongs to, inferred from its enclosing markup."""

    UNMARKED = auto()
    MAIN = auto()
    ARTICLE = auto()
    FORM = auto()
    BOILERPLATE = auto()
    HIDDEN = auto()

    @property
    def is_content(self) -> bool:
        return self in (Region.MAIN, Region.ARTICLE)


class Block(NamedTuple):
    """A text block. ``shared_depth`` counts the ancestors it shares with the previous block."""

    text: str
    link_density: float
    tag: str
    region: Region
    shared_depth: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: Region
    is_link: bool
    number: int


def split_blocks(page: str, trust_wrappers: bool = True) -> list[Block]:
    """Return the page's visible blocks, with HTML entities decoded and whitespace collapsed.

    If ``trust_wrappers`` is false, elements enclosing the last ``h1`` (or else the first
    ``article``) are not classified as boilerplate for being a form or by their class, id or role.
    """
    splitter = _split(page, frozenset())
    if not trust_wrappers:
        splitter = _split(page, frozenset(splitter.wrappers()))
    return splitter.blocks


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _split(page: str, wrapper_ids: frozenset[int]) -> "_Splitter":
    splitter, position = _Splitter(wrapper_ids), 0
    while markup := _MARKUP.search(page, position):
        splitter.add_text(page[position : markup.start()])
        position = markup.end()
        if not (tag := (markup["tag"] or "").lower()):
            continue
        if markup["end"]:
            splitter.close(tag)
        elif tag in RAW_TAGS and not _is_self_closing(markup["attributes"]):
            position = _RAW_END[tag].search(page, position).end()
        else:
            splitter.open(tag, markup["attributes"])
    splitter.add_text(page[position:])
    splitter.end_block()
    return splitter


class _Splitter:
    def __init__(self, wrapper_ids: frozenset[int]) -> None:
        self._wrappers = wrapper_ids
        self.blocks: list[Block] = []
        self._open = [_Element("", "", Region.UNMARKED, False, 0)]
        self._parents, self._headline = [0], 0
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_length = self._shared_depth = 0

    def wrappers(self) -> Iterator[int]:
        """Yield the element ids of the headline and its ancestors."""
        element_id = self._headline
        while element_id:
            yield element_id
            element_id = self._parents[element_id]

    def add_text(self, text: str) -> None:
        if self._open[-1].region is Region.HIDDEN:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        if self._open[-1].is_link:
            self._link_length += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._texts.append(" ")
            return
        is_block = tag not in INLINE_TAGS
        if is_block:
            self.close("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.close(self._open[-1].block_tag)
        elif tag == "a":
            self.close("a")
        if tag in VOID_TAGS or _is_self_closing(attributes):
            return
        parent = self._open[-1]
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element_id = len(self._parents)
        self._parents.append(parent.number)
        region = _classify_region(
            tag, attr_map, parent.region, element_id in self._wrappers
        )
        if region not in (parent.region, Region.HIDDEN):
            self.end_block()
        if region is not Region.HIDDEN and (
            tag == "h1" or tag == "article" and not self._headline
        ):
            self._headline = element_id
        is_link = parent.is_link or (tag == "a" and "href" in attr_map)
        block_tag = tag if is_block else parent.block_tag
        self._open.append(_Element(tag, block_tag, region, is_link, element_id))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        while self._n_open[tag]:
            current, parent = self._open[-1], self._open[-2]
            if current.tag not in INLINE_TAGS and tag in INLINE_TAGS:
                return
            if current.region not in (parent.region, Region.HIDDEN):
                self.end_block()
            self._n_open[self._open.pop().tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open))
            if current.tag == tag:
                return

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            _, tag, region, *_ = self._open[-1]
            link_density = self._link_length / len(text)
            self.blocks.append(
                Block(text, link_density, tag, region, self._shared_depth)
            )
            self._shared_depth = len(self._open)
        self._texts, self._link_length = [], 0


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: Region, is_wrapper: bool
) -> Region:
    is_hidden = "hidden" in attributes or _INVISIBLE.search(attributes.get("style", ""))
    if tag in ("html", "body"):
        return parent_region
    if parent_region is Region.HIDDEN or is_hidden or tag in NON_RENDERED_TAGS:
        return Region.HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return Region.MAIN
    if parent_region is Region.BOILERPLATE:
        return parent_region
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    semantic_names = (
        name for name in names.split() if not _LAYOUT_MODIFIER.match(name)
    )
    words = {
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    }
    if is_wrapper:
        words &= ARTICLE_WORDS
    if words & ADVERT_WORDS:
        return Region.BOILERPLATE
    if tag in INLINE_TAGS:
        return parent_region
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return Region.BOILERPLATE
    if tag == "form" and not is_wrapper:
        return Region.BOILERPLATE if parent_region is Region.ARTICLE else Region.FORM
    if tag == "article" or words & ARTICLE_WORDS:
        return Region.ARTICLE
    is_page_header = (
        tag == "header" or "header" in words
    ) and not parent_region.is_content
    return Region.BOILERPLATE if is_page_header else parent_region
