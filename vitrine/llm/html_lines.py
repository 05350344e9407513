"""Linear-time extraction of text lines from HTML."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import Self

# Matches a comment, raw text element, tag or declaration. As in a browser, an unclosed one
# extends to the end of the page, so no position is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*?(?:--!?>|\Z) )
    | (script|style|title|textarea|noscript|iframe|noframes) (?=[\s/>]) [^>]*+
      (?: (?<=/)> | .*?(?:</\1[^>]*+>?|\Z) )
    | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
    | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with several
# thousand digits, so longer numeric character references are truncated.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's context, not its role.
_MODIFIER_CLASS = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without)[_-]\S*+"
    r"|(?<!\S)(?:category-|tag-|comments-open|comments-closed|content-sidebar-wrap)\S*+"
)
# Comment section headings in English, Spanish, Portuguese, French and German.
_COMMENTS_HEADING = re.compile(
    r"(\d++ )?(?:readers?'? |user )?"
    r"(?:comments?|replies|coment[aá]rios|commentaires|kommentare)( \(\d++\))?:?",
    re.IGNORECASE,
)
# Minimum length at which an element's text counts as prose rather than a title, byline or prompt.
_MIN_PROSE_CHARS = 200

# Elements that cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Containers divide a page into layout areas; other block elements only start a new line.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 "
    "h5 h6 hr li menu ol p pre summary table th tr ul".split()
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_HEADING_TAGS = _SUBHEADING_TAGS | {"h1"}
# Section and table headers. Inside an article, the name "header" does not mark them as boilerplate.
_HEADER_LIKE_TAGS = _HEADING_TAGS | {"th", "thead", "tr"}
# Elements implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Tags, and class, id or role tokens, that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement advertisements advertising adverts "
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)


@dataclass(eq=False)
class Element:
    """An HTML element.

    ``size`` is the number of text characters outside links. ``is_furniture`` flags boilerplate.
    """

    tag: str
    names: str = ""
    parent: Self | None = None
    is_furniture: bool = False
    is_article: bool = False
    holds_title: bool = False
    holds_article: bool = False
    has_end_tag: bool = False
    is_hidden: bool = False
    size: int = 0

    def __post_init__(self):
        outer = self.outer_area
        in_article = (
            outer is not None and outer.tag == "article" and self.tag != "article"
        )
        self.area = (
            outer if outer and (in_article or self.tag not in _CONTAINER_TAGS) else self
        )
        self.is_article |= outer is not None and outer.is_article

    @property
    def outer_area(self) -> Self | None:
        return self.parent and self.parent.area

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings with the same tag and class attribute."""
        return self.parent, self.tag, self.names


@dataclass(eq=False)
class Line:
    """The text between two block boundaries. ``linked`` is the number of characters in links."""

    text: str
    linked: int
    element: Element
    area: Element


def lines_of(html: str) -> list[Line]:
    """Return a page's text lines in order, excluding those marked up as boilerplate."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, raw_attrs = match.groups()
        if tag and is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
    parser.add_text(html[position:])
    return parser.finish()


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_invisible(attrs: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return has_hidden_attr or bool(_INVISIBLE.search(attrs.get("style", "")))


def _has_boilerplate_name(tag: str, attrs: dict[str, str], parent: Element) -> bool:
    """Return whether the class, id, role or aria-label indicates boilerplate.

    The id of an article heading is ignored because it only repeats the heading text.
    """
    keys = (
        ("class", "role")
        if tag in _HEADING_TAGS and parent.is_article
        else ("class", "id", "role")
    )
    labels = _MODIFIER_CLASS.sub("", " ".join(attrs.get(key, "") for key in keys))
    names = {
        name.lower()
        for name in (*_NAME_PART.findall(labels), attrs.get("aria-label", ""))
    }
    if tag in _HEADER_LIKE_TAGS and parent.is_article:
        names.discard("header")
    return not _BOILERPLATE_NAMES.isdisjoint(names)


def _is_in_page_anchor(attrs: dict[str, str], parent: Element) -> bool:
    """Return whether an ``a`` is an anchor target or heading permalink rather than a real link."""
    if "href" not in attrs:
        return "name" in attrs or "id" in attrs
    return (
        parent.tag in _HEADING_TAGS
        and attrs["href"].startswith("#")
        and attrs["href"] != "#"
    )


def _build_element(
    tag: str, attrs: dict[str, str], parent: Element, in_code: bool
) -> Element:
    """Build an element and set its boilerplate and article flags.

    Inside code, names such as "comment" are ignored because they only control syntax highlighting.
    """
    is_boilerplate = tag in _BOILERPLATE_TAGS
    if attrs and not is_boilerplate and tag not in ("html", "body", "main"):
        has_boilerplate_name = not in_code and _has_boilerplate_name(tag, attrs, parent)
        is_boilerplate = has_boilerplate_name or _is_invisible(attrs)
    is_article = tag in ("article", "main") or attrs.get("role") in ("article", "main")
    flags = {"holds_title": tag in ("h1", "main"), "holds_article": is_article}
    return Element(
        tag, attrs.get("class", ""), parent, is_boilerplate, is_article, **flags
    )


class _PageParser:
    """Builds lines from start tag, end tag and text events. Unmatched end tags are ignored."""

    def __init__(self):
        self._current = Element("")
        self._elements, self._open = [], Counter()
        self._lines = []
        self._pieces = []
        self._linked = 0
        self._muted_by = None

    def add_text(self, text: str) -> None:
        if self._muted_by is None:
            self._pieces.append(unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)))
            self._linked += (
                len(" ".join(self._pieces[-1].split())) if self._open["a"] else 0
            )

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._current.tag == tag:
            self.close(tag)
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        attrs = _parse_attributes(raw_attrs)
        if tag == "a" and _is_in_page_anchor(attrs, self._current):
            return
        if (
            tag == "article"
            and self._current.area.tag == "article" != self._current.tag
        ):
            # Nested articles are reader comments, so mark their enclosing section as boilerplate.
            self._current.is_furniture = True
        in_code = tag == "span" and self._open["pre"] + self._open["code"] > 0
        self._push(_build_element(tag, attrs, self._current, in_code))
        if self._current.is_furniture and tag not in _BLOCK_TAGS:
            self._muted_by = self._muted_by or self._current

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if not self._open[tag]:
            return
        while (closed := self._pop()).tag != tag:
            pass
        closed.has_end_tag = True
        if tag in _SUBHEADING_TAGS and self._opens_comments(closed):
            closed.is_furniture = True
            self._push(Element("#comments", parent=self._current, is_furniture=True))

    def finish(self) -> list[Line]:
        self._end_line()
        while self._current.parent:
            self._pop()
        for element in self._elements:
            element.is_hidden = self._is_hidden(element)
        lines = [line for line in self._lines if not line.element.is_hidden]
        lines_per_area = Counter(line.area for line in lines)
        for line in lines:
            # Treat a single-line table cell as data rather than as a layout area.
            if line.area.tag == "td" and lines_per_area[line.area] == 1:
                line.area = line.area.outer_area
        return lines

    def _is_hidden(self, element: Element) -> bool:
        """Return whether to drop an element as boilerplate.

        An article's title, the headings in its headers, and its wrapper elements are retained.
        """
        if element.tag == "h1" and element.area.tag == "article":
            return element.area.is_hidden
        ancestor = element.parent
        if (
            element.tag in _HEADING_TAGS
            and ancestor.tag == "header"
            and ancestor.is_article
        ):
            ancestor = ancestor.parent
        return ancestor.is_hidden or (element.is_furniture and not self._wraps(element))

    def _wraps(self, element: Element) -> bool:
        """Return whether apparent boilerplate wraps the article, by design or an unclosed tag."""
        if element.tag in ("header", "nav"):
            return element.holds_article and not element.has_end_tag
        if (
            element.tag == "form"
            and element.size == self._current.size >= _MIN_PROSE_CHARS
        ):
            return True
        may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        return (
            may_wrap and element.holds_title and 3 * element.size > self._current.size
        )

    def _opens_comments(self, heading: Element) -> bool:
        """Return whether the heading starts a comment section spanning the rest of its parent.

        A heading that follows prose must include a comment count, since the article itself may be
        about comments.
        """
        if not self._lines or self._lines[-1].element is not heading:
            return False
        if not (match := _COMMENTS_HEADING.fullmatch(self._lines[-1].text)):
            return False
        chars_before = self._current.size - heading.size
        return chars_before == 0 or (
            chars_before >= _MIN_PROSE_CHARS and any(match.groups())
        )

    def _push(self, element: Element) -> None:
        self._current = element
        self._elements.append(element)
        self._open[element.tag] += 1

    def _pop(self) -> Element:
        if self._current.tag in _BLOCK_TAGS:
            self._end_line()
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        self._current.size += closed.size
        self._current.holds_title |= closed.holds_title
        self._current.holds_article |= closed.holds_article
        if closed is self._muted_by:
            self._muted_by = None
        return closed

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._lines.append(
                Line(text, self._linked, self._current, self._current.area)
            )
            self._current.size += len(text) - self._linked
        self._pieces, self._linked = [], 0
