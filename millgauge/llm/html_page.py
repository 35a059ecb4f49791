"""Parse a web page into scored text containers. Tolerates arbitrarily malformed markup and runs in linear time."""

import re
from collections import Counter
from html import unescape
from itertools import filterfalse

import xxhash

# Tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LIST_TAGS = frozenset("dl ol ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_AUTO_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe menu nav noscript object select svg template video".split()
)
_TAG_WEIGHTS = {"article": 2.0, "main": 1.5, "body": 0.7}
_HEADLINE_WEIGHT = 2.0

# Words in classes, ids and roles that indicate boilerplate, and those that specifically indicate reader comments.
_BOILERPLATE_PATTERN = re.compile(
    "ads?|adsbygoogle|complementary|contentinfo|disqus|gdpr|masthead|nav|pager|pagination|popup|promo|signup|subscribe|"
    "teasers?|toolbar|topbar|.*(?:advert|breadcrumb|comment(?!ar)|cookie|footer|menu|navbar|navigation|newsletter|"
    "sidebar|sponsor).*"
)
_COMMENT_PATTERN = re.compile("comment(?!ar)|discussion|disqus|repl(?:y|ies)|responses")
# Words that could also be an article's topic. They indicate boilerplate only if the other words just describe layout.
_AMBIGUOUS_WORDS = frozenset(
    "alert banner consent copyright dialog discussion foot modal notice related replies reply responses share sharing "
    "side social widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box buttons col column container form icons inner item items js left links "
    "list media outer page panel posts primary rail reader right secondary section site slot stories text thread tools "
    "top unit user wrap wrapper".split()
)
# Modifier classes describe an element's features, topic or state rather than its role.
_MODIFIER_PATTERN = re.compile(
    r"(?:has|no|with|without|category|tag)[-_]|.*[-_](?:open|closed|enabled|disabled)$"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])[0-9]+|[0-9]{3,}")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings. Truncation is safe: eight significant digits exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")

# Path prefixes longer than this are replaced by their hash, which keeps parsing linear for deeply nested pages.
_MAX_LITERAL_PATH_LENGTH = 256

# An element marked as boilerplate is excluded from the surrounding text. A page-wide wrapper can be marked too, so the
# containers inside it remain candidates with a score penalty: mild if they look like an article, severe otherwise.
_PROMISING_SHARE, _DOUBTFUL_SHARE = 0.5, 0.01
# Fraction of content score a container inherits from its best child container, and from each of the others. The others
# are as likely to be sidebars or comment threads as further sections, so a wrapper wins only if together they outweigh
# the best one.
_BEST_SHARE, _OTHER_SHARE = 0.8, 0.2


class Element:
    """An HTML element with text statistics for its subtree. Containers have their own ``path``; others inherit it."""

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.path = parent.path if parent else ""
        self.label = ""
        self.weight = _TAG_WEIGHTS.get(tag, 1.0)
        self.dropped = tag in _BOILERPLATE_TAGS
        self.has_headline = False
        # Treat a nested article as a reader comment or a teaser.
        self.in_comments = tag == "article" and parent.in_article
        self.marked = tag == "form" or self.in_comments
        self.under_mark = False
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.in_header = bool(parent and parent.in_header) and tag not in _HEADING_TAGS
        self.chars = self.link_chars = self.prose = self.best_part = 0
        self.links = int(tag == "a")
        if tag == "header":
            # Keep only the headline from an article's own header.
            self.in_header, self.dropped = self.in_article, not self.in_article
        if attributes:
            self._read(attributes)
        if tag in _CONTAINER_TAGS:
            prefix = (
                self.path
                if len(self.path) <= _MAX_LITERAL_PATH_LENGTH
                else xxhash.xxh3_128_hexdigest(self.path.encode())
            )
            self.path = f"{prefix}>{tag}{_SERIAL_NUMBER_PATTERN.sub('#', self.label)}".removeprefix(
                ">"
            )

    def _read(self, attributes: str) -> None:
        """Parse and apply attributes. Inline tags are only checked for visibility, to keep sentences intact."""
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            self.dropped = True
        if self.tag in _INLINE_TAGS:
            return
        for key in ("class", "id", "role", "itemprop"):
            for name in filterfalse(
                _MODIFIER_PATTERN.match, attrs.get(key, "").split()
            ):
                self._read_name(
                    {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)},
                    is_id=key == "id",
                )
        label_names = (attrs.get("class") or attrs.get("id", "")).lower().split()
        self.label = "".join(
            sorted(
                {
                    "." + name
                    for name in filterfalse(_MODIFIER_PATTERN.match, label_names)
                }
            )
        )

    def _read_name(self, words: set[str], is_id: bool) -> None:
        """Classify the element from the words of one class, id, role or itemprop name.

        Ids are a weaker signal because they are often derived from heading text, nearly always so on headings and
        sections.
        """
        if is_id and self.tag in _HEADING_TAGS:
            return
        boilerplate = set(filter(_BOILERPLATE_PATTERN.fullmatch, words))
        ambiguous = (
            set()
            if is_id and self.tag == "section" and not boilerplate
            else words & _AMBIGUOUS_WORDS
        )
        other_words = words - boilerplate - ambiguous - _LAYOUT_WORDS
        if boilerplate and not is_id or (boilerplate or ambiguous) and not other_words:
            self.marked = True
            self.in_comments |= any(map(_COMMENT_PATTERN.search, words))
        elif other_words == {"header"} and self.tag in ("div", "section"):
            self.in_header, self.marked = (
                self.in_article,
                self.marked or not self.in_article,
            )
        elif words & _ARTICLE_WORDS:
            self.weight = max(self.weight, _TAG_WEIGHTS["main"])

    @property
    def score(self) -> float:
        """Non-link text length minus link text length, decayed by depth and weighted by tag and attribute hints."""
        score = (
            self.content
            * self.weight
            * (_HEADLINE_WEIGHT if self.has_headline and self.parent else 1)
        )
        return (
            score * (_PROMISING_SHARE if self.is_promising else _DOUBTFUL_SHARE)
            if self.under_mark
            else score
        )

    @property
    def is_promising(self) -> bool:
        return (self.weight > 1 or self.has_headline) and not self.in_comments

    @property
    def content(self) -> float:
        return self.prose + (_BEST_SHARE - _OTHER_SHARE) * self.best_part

    def absorb(self, child: "Element") -> None:
        """Accumulate the text statistics of a child that is neither dropped nor marked as boilerplate."""
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.links += child.links
        if child.tag in _CONTAINER_TAGS:
            self.prose += _OTHER_SHARE * child.content
            self.best_part = max(self.best_part, child.content)
        else:
            self.prose += child.prose
            self.best_part = max(self.best_part, child.best_part)
            self.has_headline |= child.has_headline or child.tag == "h1"


class Page:
    """A parsed web page.

    ``containers`` maps each normalised path to its containers in document order, excluding those in boilerplate tags.
    """

    def __init__(self, html: str):
        self._elements = [Element("body", "", None)]
        self._texts = []
        self._parse(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", html))
        self._measure()
        self.containers: dict[str, list[Element]] = {}
        for element in self._elements:
            if element.tag in _CONTAINER_TAGS and not element.dropped:
                self.containers.setdefault(element.path, []).append(element)

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container (the first on ties), or None if there is no text."""
        non_empty = [
            element
            for group in self.containers.values()
            for element in group
            if element.chars
        ]
        eligible = [
            element
            for element in non_empty
            if element.is_promising or not (element.marked or element.in_comments)
        ]
        return (
            max(eligible, key=lambda element: element.score).path if eligible else None
        )

    def text_at(self, path: str | None) -> str:
        """Return the text of the best container at ``path``, plus matching containers if the content is multi-part."""
        if not (candidates := self.containers.get(path)):
            return ""
        best = max(
            candidates,
            key=lambda element: (
                not element.marked,
                element.has_headline,
                element.score,
            ),
        )
        is_multipart = (
            best.tag == "section"
            or best.label
            and best.tag != "article"
            and not best.has_headline
        )
        included = (
            {
                el
                for el in candidates
                if (el.label, el.marked) == (best.label, best.marked)
            }
            if is_multipart
            else {best}
        )
        for element in self._elements:
            if element.parent in included and not (element.dropped or element.marked):
                included.add(element)
        return " ".join(
            "".join(
                text
                for text, parent in self._texts
                if parent is None or parent in included
            ).split()
        )

    def _parse(self, html: str) -> None:
        stack, open_counts = self._elements[:], Counter()

        def close_tag(tag: str) -> None:
            target_count = open_counts[tag] - 1
            while 0 <= target_count < open_counts[tag]:
                open_counts[stack.pop().tag] -= 1

        parts = [None] * 4 + _MARKUP_PATTERN.split(
            html.removeprefix("\N{BYTE ORDER MARK}")
        )
        for slash, name, attributes, text in zip(
            *(parts[offset::5] for offset in range(1, 5))
        ):
            if name and (tag := name.lower()) not in ("html", "head", "body"):
                if tag not in _INLINE_TAGS:
                    self._texts.append((" ", None))
                    if not slash and tag != "br":
                        close_tag("p")
                if slash or tag in _AUTO_CLOSED_TAGS and stack[-1].tag == tag:
                    close_tag(tag)
                if (
                    not slash
                    and tag not in _VOID_TAGS
                    and not (tag in _BOILERPLATE_TAGS and attributes.endswith("/"))
                ):
                    self._elements.append(Element(tag, attributes, stack[-1]))
                    stack.append(self._elements[-1])
                    open_counts[tag] += 1
            if text and not stack[-1].in_header:
                self._texts.append((unescape(text), stack[-1]))

    def _measure(self) -> None:
        """Aggregate text statistics bottom-up, then propagate the dropped, comment and boilerplate flags top-down."""
        for text, element in self._texts:
            if element:
                length = len(text.strip())
                element.chars += length
                element.link_chars += length * element.in_link
                element.prose += -length if element.in_link else length
        wrappers = set()
        for element in reversed(self._elements[1:]):
            parent = element.parent
            if (
                element in wrappers
                or element.tag == "main"
                or element.tag == "h1"
                and element.in_article
            ):
                # A form or boilerplate-like class that wraps the article itself is only layout, so unmark it.
                element.marked = element.in_comments = False
                wrappers.add(parent)
            elif _is_menu(element):
                element.marked = True
            if not (element.dropped or element.marked):
                parent.absorb(element)
        for element in self._elements[1:]:
            element.dropped |= element.parent.dropped
            element.in_comments |= element.parent.in_comments
            element.under_mark = element.marked or element.parent.under_mark


def _is_menu(element: Element) -> bool:
    is_link_group = element.links >= 3 and (
        element.tag in _CONTAINER_TAGS or element.tag in _LIST_TAGS
    )
    return (
        is_link_group
        and not element.in_article
        and element.link_chars >= 0.7 * element.chars
    )


def extract_page_text(
    html: str, preferred_path: str | None = None
) -> tuple[str, str | None]:
    """Return ``(text, path)`` for ``preferred_path`` if the page contains it, otherwise for the page's best path."""
    page = Page(html)
    path = preferred_path if preferred_path in page.containers else page.best_path()
    return page.text_at(path), path
