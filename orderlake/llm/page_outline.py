"""Parse a web page into text containers, each with a content score and a normalised DOM path."""

import re
import zlib
from collections import defaultdict
from collections.abc import Collection
from html import unescape
from itertools import groupby
from operator import attrgetter, itemgetter

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` describe an element's state or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article center div form main section td".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header menu nav object select svg video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd details dt figcaption li p pre summary th".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _PROSE_TAGS
    | set(
        "aside dialog dl fieldset figure footer header hr menu nav ol table tr ul".split()
    )
)
# Open block elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog discussion disqus foot footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo rail
    recommended related replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_TAG_WEIGHTS = {"article": 2.5, "main": 1.5}
_HEADLINE_WEIGHT, _PARENT_SHARE = 2.2, 0.5
# Longer paths are truncated to a suffix of this length.
_MAX_PATH_LENGTH = 300


class Element:
    """An HTML element. Once it is closed, its statistics include all of its descendants."""

    chars = link_chars = links = prose = score = 0
    has_headline = is_furniture = False
    names = path = ""

    def __init__(self, tag: str, parent: "Element | None", first_run: int):
        self.tag = tag
        self.parent = parent
        self.first_run = first_run
        self.last_run = first_run
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.container = (
            self if parent is None or tag in _CONTAINER_TAGS else parent.container
        )


class Outline:
    """A lenient, linear-time HTML parser that accepts any text. `containers` is sorted by descending score."""

    def __init__(self, html: str):
        root = self._current = Element("body", None, 0)
        root.path = "body"
        self._elements = [root]
        self._open = defaultdict(list)
        self._runs = []
        self._block = 0
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current is not root:
            self._close(self._current)
        root.last_run = len(self._runs)
        self.containers = sorted(self._score(), key=attrgetter("score"), reverse=True)

    def text(self, container: Element, excluded_paths: Collection[str] = ()) -> str:
        """Return the text of a container and its same-class siblings, skipping boilerplate and `excluded_paths`."""
        sibling_key = attrgetter("parent", "tag", "names")
        siblings = [
            other
            for other in self.containers
            if sibling_key(other) == sibling_key(container)
        ]
        siblings = (
            sorted(siblings, key=attrgetter("first_run"))
            if container.names
            else [container]
        )
        runs = (
            (block, text)
            for sibling in siblings
            for block, element, text in self._runs[sibling.first_run : sibling.last_run]
            if not element.is_furniture
            and (
                element.container is sibling
                or element.container.path not in excluded_paths
            )
        )
        blocks = (
            " ".join("".join(map(itemgetter(1), group)).split())
            for _, group in groupby(runs, itemgetter(0))
        )
        return "\n\n".join(filter(None, blocks))

    def checksum(self, container: Element) -> int:
        """Return the CRC-32 of a container's text, used to detect duplicate content across pages."""
        return zlib.crc32(
            "".join(
                map(itemgetter(2), self._runs[container.first_run : container.last_run])
            ).encode()
        )

    def _add_text(self, text: str) -> None:
        self._runs.append((self._block, self._current, _decode(text)))
        self._current.chars += len(text.strip())
        self._current.prose += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block += 1
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.block)
        if tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        element = self._current = Element(tag, self._current, len(self._runs))
        self._elements.append(element)
        self._open[tag].append(element)
        element.has_headline, element.is_furniture = (
            tag in ("h1", "main"),
            tag in _BOILERPLATE_TAGS or tag == "form",
        )
        if attributes and (tag != "a" or "class" in attributes):
            _read_attributes(element, attributes)
        if element.container is element:
            path_segment = ".".join(
                [tag, *sorted(set(_SERIAL_NUMBER.sub("*", element.names).split()))]
            )
            element.path = f"{element.parent.container.path}>{path_segment}"[
                -_MAX_PATH_LENGTH:
            ]

    def _end_tag(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        if self._open[tag] and (
            tag in _BLOCK_TAGS or self._open[tag][-1].block is self._current.block
        ):
            self._close(self._open[tag][-1])

    def _close(self, outermost: Element) -> None:
        while self._current is not outermost.parent:
            element = self._current
            parent = self._current.parent
            self._open[element.tag].pop()
            element.last_run = len(self._runs)
            if element.tag == "a":
                element.link_chars, element.links = element.chars, 1
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.has_headline |= element.has_headline
            self._current = parent

    def _score(self) -> list[Element]:
        """Score each container by its prose length plus half that of nested containers, weighted by tag and headline."""
        root = self._elements[0]
        for element in self._elements[1:]:
            if element.is_furniture:
                # A page-level wrapper can look like boilerplate: it may be a form or be named after a sidebar it contains.
                is_wrapper = (
                    element.has_headline
                    and 2 * element.chars > root.chars
                    and element.tag not in _BOILERPLATE_TAGS
                )
                element.is_furniture = not is_wrapper
            elif (
                element.links > 1
                and element.block is element
                and not element.has_headline
            ):
                element.is_furniture = (
                    element.link_chars > 0.8 * element.chars
                    and element.tag != "article"
                )
            element.is_furniture |= element.parent.is_furniture

        containers = []
        for element in reversed(self._elements):
            if element.is_furniture or element.tag == "a":
                continue
            if element.container is element:
                headline_weight = _HEADLINE_WEIGHT if element.has_headline else 1
                element.score = (
                    element.prose * _TAG_WEIGHTS.get(element.tag, 1) * headline_weight
                )
                containers.append(element)
            if element is not root:
                is_standalone = (
                    element.container is element and element.tag != "section"
                )
                element.parent.prose += element.prose * (
                    _PARENT_SHARE if is_standalone else 1
                )
        return containers


def _read_attributes(element: Element, source: str) -> None:
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    element.names = attributes.get("class") or attributes.get("id", "")
    labels = _MODIFIER_CLASS.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    # Labels on headings describe the topic and labels in code blocks describe syntax, so neither indicates a role.
    labels_indicate_role = (
        element.tag not in _HEADING_TAGS and element.block.tag != "pre"
    )
    element.is_furniture |= (
        (
            labels_indicate_role
            and not _BOILERPLATE_WORDS.isdisjoint(
                map(str.lower, _NAME_PART.findall(labels))
            )
        )
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )


def _decode(text: str) -> str:
    # Truncate numeric entities: Python rejects integers with thousands of digits, and code points have at most seven.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text
