"""Parse a web page into an element tree for boilerplate detection, content scoring and text extraction.

*Boilerplate* (`is_furniture`) is everything around an article: menus, ads, forms, comments and so on. Any string is
accepted and parsed in linear time, even with deeply nested or unclosed tags.

An article can be misclassified as boilerplate because of a class such as `comments-open` or an unclosed menu. Such
*ambiguous* boilerplate (`is_doubtful`) is kept if it contains the page's only headline and most of its text.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

# Tags grouped by role. Flow elements are parts of an article; containers may also be an entire article.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption address details summary "
    "table caption thead tbody tfoot tr th hr".split()
)
CONTAINER_TAGS = frozenset(
    "article main section div td center form fieldset nav header footer aside menu dialog".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog form button select label noscript template svg canvas object audio "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu comment".split()
)

# Keywords in class names and ids: boilerplate indicators, article indicators and neutral layout terms.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs crumbs pagination pager skip header "
    "masthead footer foot copyright sidebar aside widget related recommended trending share sharing social ad ads "
    "adv advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice "
    "alert popup modal newsletter subscribe signup login comment comments reply replies respond discussion "
    "commentlist disqus adslot adsense adsbygoogle outbrain taboola".split()
)
STORY_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = STORY_WORDS | frozenset("content main text body prose".split())
LAYOUT_WORDS = frozenset(
    "site page top bottom left right inner outer bar box area list block section panel slot unit wrap wrapper "
    "container reader readers thread message msg".split()
)

# Score multipliers for a container with article markup, an article-like class or id, or the headline.
ARTICLE_WEIGHT, NAME_WEIGHT, HEADLINE_WEIGHT = 4.0, 1.5, 3.5
# Fraction of a container's `credit` propagated to its parent container.
DECAY = 0.5
# Minimum link count and link density for classifying an element as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.7

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}
              (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes that describe an element's state or topic rather than its role in the layout.
_MODIFIER = re.compile(r"(?:has|is|with|no|js|tag|category|author)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Comment section headings. A bare 'Comments' is excluded because it may be a section of the article.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+|readers?'?) (?:comments?|repl(?:y|ies)|responses?)|comments ?\(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_BLOCK_TAGS = FLOW_TAGS | CONTAINER_TAGS
# Open elements that each start tag implicitly closes. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, **dict.fromkeys(_HEADINGS, _HEADINGS)}


class Element:
    """An HTML element with text and child elements in `content`. `block` is itself or its nearest block ancestor."""

    # Non-link characters, link characters, link count and depth-weighted characters, all excluding boilerplate.
    prose = link_text = links = credit = 0
    name = ""
    is_furniture = is_doubtful = is_hidden = is_named_article = may_wrap_page = False
    holds_main = holds_h1 = holds_headline = has_headline = False

    def __init__(
        self, tag: str, attributes: str = "", parent: "Element | None" = None
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.content = []
        self.depth = parent.depth + 1 if parent else 0
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        self.is_article = tag == "article"
        self.in_article = bool(parent) and (parent.in_article or parent.is_article)
        self.in_code = tag in ("pre", "code") or bool(parent) and parent.in_code
        self.in_main = tag == "main" or bool(parent) and parent.in_main
        self.is_furniture = tag in BOILERPLATE_TAGS and not (
            tag == "header" and self.in_article
        )
        self.may_head_article = tag == "header" and self.in_main
        self.holds_main = tag == "main"
        self.may_wrap_page = tag == "form"
        if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
            self._read(
                {
                    name.lower(): "".join(value)
                    for name, *value in reversed(_ATTRIBUTE.findall(attributes))
                }
            )

    def _read(self, attributes: dict[str, str]) -> None:
        classes = sorted(
            {
                name
                for name in attributes.get("class", "").split()
                if not _MODIFIER.match(name)
            }
        )
        element_id = attributes.get("id", "")
        role = attributes.get("role", "").lower()
        self.name = (
            "".join(f".{name}" for name in classes)
            or element_id
            and f"#{''.join(element_id.split())}"
        )
        words, id_words = (
            {word.lower() for word in _NAME_WORD.findall(text)}
            for text in (" ".join(classes), element_id)
        )
        # An id may be generated from a heading, such as 'related-work', so use it only if all its words are keywords.
        if not id_words - BOILERPLATE_WORDS - ARTICLE_WORDS - LAYOUT_WORDS:
            words |= id_words
        markers = (
            set()
            if self.in_code or self.tag in _HEADINGS
            else words & BOILERPLATE_WORDS
        )
        if self.in_article:
            markers.discard("header")
        self.is_hidden = (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        self.is_hidden |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        is_explicit = (
            self.is_hidden
            or role in BOILERPLATE_ROLES
            or attributes.get("itemprop") == "comment"
        )
        self.is_doubtful = bool(markers and words - markers - LAYOUT_WORDS) and not (
            self.is_furniture or is_explicit
        )
        self.is_furniture |= bool(markers) or is_explicit
        if markers or is_explicit:
            self.may_head_article = (
                markers == {"header"} and bool(words & STORY_WORDS) and not is_explicit
            )
        self.is_article |= (
            role == "article" or attributes.get("itemprop") == "articleBody"
        )
        self.is_named_article = not words.isdisjoint(ARTICLE_WORDS)
        self.holds_main |= role == "main"
        self.may_wrap_page |= markers == {"sidebar"} and words != markers

    def _opening(self) -> "Element | str | None":
        """Return the first child node that is not whitespace."""
        return next(
            (
                item
                for item in self.content
                if isinstance(item, Element) or item.strip()
            ),
            None,
        )

    def _announces_comments(self) -> bool:
        heading = self._opening()
        if not isinstance(heading, Element) or heading.tag not in _HEADINGS:
            return False
        title = "".join(item for item in heading.content if isinstance(item, str))
        return bool(_COMMENTS_HEADING.fullmatch(" ".join(title.split())))

    def sum_up(self) -> None:
        """Classify this element and, unless it is boilerplate, add its metrics to its parent. Call on children first."""
        if self.tag == "a":
            self.prose, self.link_text, self.links, self.credit = (
                0,
                self.prose + self.link_text,
                1,
                0,
            )
        is_article_header = self.may_head_article and self.holds_h1
        if (
            self.holds_main
            or is_article_header
            or self.may_wrap_page
            and self.holds_headline
        ):
            self.is_furniture = False
        elif (
            self.tag in CONTAINER_TAGS
            and not self.holds_h1
            and self._announces_comments()
        ):
            self.is_furniture = True
        elif (
            self.links >= MENU_LINKS
            and self.block is self
            and self.tag != "p"
            and not self.is_article
        ):
            self.is_furniture |= self.link_text >= MENU_LINK_SHARE * (
                self.prose + self.link_text
            )
        if self.is_furniture:
            return
        parent = self.parent
        is_container = self.tag in CONTAINER_TAGS
        parent.prose += self.prose
        parent.link_text += self.link_text
        parent.links += self.links
        parent.credit += self.credit * DECAY if is_container else self.credit
        parent.holds_main |= self.holds_main
        parent.holds_h1 |= self.holds_h1 or self.tag == "h1"
        parent.holds_headline |= (
            self.holds_headline or self.tag == "h1" or self.is_article
        )
        parent.has_headline |= (
            self.tag == "h1"
            or is_article_header
            or self.has_headline
            and not is_container
        )

    @property
    def score(self) -> float:
        """Content score of this container. Higher values are more likely to be the article."""
        if self.is_article:
            return (
                ARTICLE_WEIGHT
                * HEADLINE_WEIGHT**self.holds_headline
                * (self.prose + self.link_text * DECAY)
            )
        has_article_name = self.is_named_article or self.tag == "main"
        return (
            self.credit
            * NAME_WEIGHT**has_article_name
            * HEADLINE_WEIGHT**self.has_headline
        )

    @property
    def step(self) -> str:
        """Path segment of tag and classes, masking numeric ids that vary between pages of the same template."""
        return self.tag + (self.name and re.sub(r"\d{2,}", "*", self.name))

    @property
    def path(self) -> str:
        """Space-separated path segments of the blocks from the document root to this element."""
        segments, element = [], self
        while element.parent:
            segments.append(element.step)
            element = element.parent.block
        return " ".join(reversed(segments))


def _parse_elements(markup: str) -> list[Element]:
    """Parse HTML into a list of elements in document order, starting with a synthetic root."""
    current = Element("")
    elements, open_by_tag, position = [current], defaultdict(list), 0

    def close(element: Element) -> None:
        nonlocal current
        while current.depth >= element.depth:
            current = open_by_tag[current.tag].pop().parent

    def add_text(text: str) -> None:
        current.content.append(text)
        current.prose += (length := len(text.strip()))
        current.credit += length

    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            add_text(markup[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if (is_end_tag or tag == "a") and (open_elements := open_by_tag[tag]):
            # Closing an inline element, such as <b> or <a>, does not close a block opened inside it.
            if (
                open_elements[-1].block is current.block
                or tag in _BLOCK_TAGS
                or open_elements[-1].is_furniture
            ):
                close(open_elements[-1])
        if is_end_tag:
            continue
        while tag in _BLOCK_TAGS and (
            current.block.tag == "p"
            or current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            close(current.block)
        elements.append(element := Element(tag, attributes, current))
        current.content.append(element)
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            open_by_tag[tag].append(current := element)
    add_text(markup[position:])
    while current.parent:
        current.is_doubtful |= not current.is_hidden
        current = current.parent
    return elements


def _mark_replies(article: Element) -> None:
    """Mark articles nested after the headline and paragraphs as boilerplate. By HTML convention, they are replies."""
    seen_tags, stack = set(), [article]
    while stack:
        element = stack.pop()
        if element.tag == "article" and element is not article:
            element.is_furniture |= (
                seen_tags >= {"h1", "p"} and not element.is_named_article
            )
        elif element is article or not element.is_furniture:
            seen_tags.add(element.tag)
            stack += (
                item for item in reversed(element.content) if isinstance(item, Element)
            )


def _measure_elements(markup: str, main_index: int | None = None) -> list[Element]:
    """Parse the elements and compute their metrics, treating the one at `main_index` as the main content."""
    elements = _parse_elements(markup)
    if main_index:
        elements[main_index].holds_main = True
    articles = [element for element in elements if element.tag == "article"]
    if any(article.in_article for article in articles):
        for article in articles:
            _mark_replies(article)
    for element in reversed(elements[1:]):
        element.sum_up()
    return elements


def _find_misclassified_boilerplate(elements: list[Element]) -> int | None:
    """Return the index of the ambiguous boilerplate containing the article, if the rest of the page clearly lacks it."""
    if elements[0].holds_h1:
        return None
    best_index = None
    max_prose = elements[0].prose
    definite_boilerplate = set()
    for index, element in enumerate(elements):
        if (
            element.parent in definite_boilerplate
            or element.is_furniture
            and not element.is_doubtful
        ):
            definite_boilerplate.add(element)
        elif element.is_furniture and element.holds_h1 and element.prose > max_prose:
            best_index, max_prose = index, element.prose
    return best_index


class Page:
    """A parsed page. `blocks` lists its non-boilerplate blocks in document order, starting with the root."""

    def __init__(self, markup: str) -> None:
        elements = _measure_elements(markup)
        if main_index := _find_misclassified_boilerplate(elements):
            elements = _measure_elements(markup, main_index)
        for element in elements[1:]:
            element.is_furniture |= element.parent.is_furniture
        self.blocks = [
            element
            for element in elements
            if element.block is element and not element.is_furniture
        ]

    def best_container(self) -> Element:
        """Return the highest-scoring container, breaking ties by document order."""
        return max(
            (block for block in self.blocks if block.tag not in FLOW_TAGS),
            key=lambda block: block.score,
        )

    def containers_at(self, path: str) -> list[Element]:
        """Return the best container at `path`, plus any same-named containers there that continue its content."""
        segments = path.split()
        levels = {self.blocks[0]: 0}
        for block in self.blocks[1:]:
            level = levels.get(block.parent.block, len(segments))
            if level < len(segments) and block.step == segments[level]:
                levels[block] = level + 1
        matches = [block for block, level in levels.items() if level == len(segments)]
        best = max(matches, key=lambda block: block.score, default=None)
        is_multipart = best and (best.name or best.tag in ("article", "section"))
        if best and best.tag == "article" and best.holds_h1 and not best.name:
            # When the best article has a headline, those without one are replies or teasers.
            matches = [block for block in matches if block.holds_h1]
        return [
            block
            for block in matches
            if block is best or is_multipart and block.name == best.name
        ]


def _raw_blocks(container: Element) -> Iterator[list[str]]:
    """Yield the text fragments of each block. A single <br> is whitespace; a second consecutive one ends the block."""
    stack = [container]
    texts = []
    follows_break = False
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            texts.append(item)
            follows_break = follows_break and item.isspace()
        elif item is None or item.block is item or item.tag == "br" and follows_break:
            yield texts
            texts, follows_break = [], False
            if item and item.content and not item.is_furniture:
                stack += [None, *reversed(item.content)]
        elif item.tag == "br":
            texts.append(" ")
            follows_break = True
        elif not item.is_furniture:
            stack += reversed(item.content)


def _decode_entities(text: str) -> str:
    # Truncate long references: Python rejects integers with thousands of digits, and eight already exceed Unicode.
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def extract_text(containers: Iterable[Element]) -> str:
    """Extract non-boilerplate text, with entities decoded, whitespace collapsed and blank lines between blocks."""
    blocks = (
        "".join(map(_decode_entities, texts))
        for container in containers
        for texts in _raw_blocks(container)
        if texts
    )
    # Split as bytes so that only ASCII whitespace is collapsed.
    return b"\n\n".join(
        b" ".join(block.encode().split()) for block in blocks if block.strip()
    ).decode()
