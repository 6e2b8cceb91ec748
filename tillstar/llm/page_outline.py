"""Parse an HTML page into text blocks and a tree of containers with generalised tag-class paths."""

import re
from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from typing import NamedTuple, Self

# HTML tags grouped by role.
CONTAINERS = {"article", "center", "div", "main", "section", "td"}
PROSE = {"blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"}
CLOSED_BY_SIBLING = {"dd", "dt", "li", "td", "th", "tr"}
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
CONTROLS = {"audio", "button", "canvas", "object", "select", "svg", "template", "video"}
OTHER_BLOCKS = {
    "address",
    "caption",
    "details",
    "dl",
    "fieldset",
    "figcaption",
    "figure",
    "form",
    "header",
    "hgroup",
}
LISTS = {"ol", "summary", "table", "ul"}
BLOCKS = (
    CONTAINERS | PROSE | CLOSED_BY_SIBLING | BOILERPLATE_TAGS | OTHER_BLOCKS | LISTS
)
VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
DOCUMENT_TAGS = {"body", "head", "html"}

# Keywords in a class, id or role. Boilerplate is never article content; layout elements may also wrap a whole page.
BOILERPLATE_PATTERN = re.compile(
    r"\b(ads?|advert\w*|sponsor\w*|promo\w*|comments?|repl(y|ies)|discussion|cookies?|consent|gdpr|notices?|alert|popup"
    r"|modal|dialog|newsletter|subscribe|signup|share|sharing|social|related|recommended|breadcrumbs?|pagination"
    r"|complementary|contentinfo)\b"
)
LAYOUT = re.compile(
    r"\b(nav|navbar|navigation|menu|banner|masthead|topbar|foot|footer|side|sidebar|aside|widget)\b"
)
# Classes that describe the article rather than identify a page region.
QUALIFIER = re.compile(
    r"(has|with|no|tag|category)[-_]|(article|entry|post|story)[-_]+header"
)

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

CONTENT, WRAPPER, NOISE = range(3)
BODY_PATH_ID = 0
# The fraction of a container's text weight propagated to its parent, followed by the score multipliers.
SCORE_PROPAGATION_FACTOR = 0.7
ARTICLE_BONUS = 1.5
WRAPPED_PENALTY = 0.2


@dataclass(eq=False)
class Container:
    """An element that may contain the article, or that marks its content as separate from the article."""

    step: str
    parent: Self | None
    kind: int = CONTENT
    worst_kind: int = CONTENT
    path_id: int = BODY_PATH_ID
    weight: float = 0
    has_title: bool = False

    @property
    def path(self) -> str:
        """Path from the root, e.g. `body > div.page > article`. Its hash, `path_id`, has constant cost at any depth."""
        segments, container = [], self
        while container:
            segments.append(container.step)
            container = container.parent
        return " > ".join(reversed(segments))

    @property
    def tag(self) -> str:
        return self.step.partition(".")[0]

    @property
    def score(self) -> float:
        """Content score based on non-link text length, boosted for an `article` tag or for containing the title."""
        n_signals = (self.tag == "article") + self.has_title
        if self.worst_kind == CONTENT:
            return self.weight * ARTICLE_BONUS**n_signals
        is_wrapped_article = (
            self.worst_kind == WRAPPER
            and self.kind == CONTENT
            and (n_signals or self.tag == "main")
        )
        return self.weight * WRAPPED_PENALTY if is_wrapped_article else 0


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    block: str


class Outline:
    """Single-pass HTML parser that accepts any string. Like a browser, it tolerates missing or unmatched end tags."""

    def __init__(self, html: str):
        self._containers = [Container("body", None)]
        self._blocks: list[tuple[Container, str]] = []
        self._open = [_OpenElement("body", self._containers[0], "body")]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        html = OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
        pos = 0
        for markup in MARKUP.finditer(html):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            if tag := markup["tag"]:
                (
                    self._close(tag.lower())
                    if markup["closing"]
                    else self._start(tag.lower(), markup["attributes"])
                )
        self._add_text(html[pos:])
        self._end_block()
        for container in reversed(self._containers[1:]):
            container.parent.weight += (
                SCORE_PROPAGATION_FACTOR
                * container.weight
                * (container.kind == CONTENT)
            )

    def candidates(self) -> list[Container]:
        """Return the candidate article containers, sorted by descending score."""
        return sorted(
            (node for node in self._containers if node.score > 0),
            key=lambda node: -node.score,
        )

    def path_ids(self) -> list[int]:
        """Return the path ids that could contain the article in this layout, including those empty on this page."""
        return [node.path_id for node in self._containers if node.worst_kind != NOISE]

    def find(self, path_id: int) -> Container | None:
        """Return the highest-scoring container with this path id, or None if there is no match."""
        matches = (node for node in self._containers if node.path_id == path_id)
        return max(matches, key=lambda node: node.score, default=None)

    def text(self, root: Container) -> str:
        """Return the text under `root` in document order, excluding nested boilerplate."""
        content_nodes = {root}
        for container in self._containers:
            if container.parent in content_nodes and container.kind == CONTENT:
                content_nodes.add(container)
        return " ".join(
            text for container, text in self._blocks if container in content_nodes
        )

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID
            or tag in DOCUMENT_TAGS
            or (tag in CONTROLS and attributes.endswith("/"))
        ):
            self._add_text(" " if tag in ("br", "hr") else "")
            return
        if tag == "a":
            self._close("a")
        if tag in BLOCKS:
            block = self._open[-1].block
            if block == "p" or (
                tag in CLOSED_BY_SIBLING and block in CLOSED_BY_SIBLING - {"tr"}
            ):
                self._close(block)
            self._end_block()
        parent = self._open[-1]
        segment, kind = _classify_element(
            tag,
            attributes,
            self._open_counts["article"] + self._open_counts["main"] > 0,
        )
        container = (
            self._child(parent.container, segment, kind)
            if tag in CONTAINERS or kind
            else parent.container
        )
        self._open.append(
            _OpenElement(tag, container, tag if tag in BLOCKS else parent.block)
        )
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag does not close nested blocks."""
        if tag in BLOCKS:
            self._end_block()
        while self._open_counts[tag] and (
            tag in BLOCKS or tag in CONTROLS or self._open[-1].tag not in CONTAINERS
        ):
            if self._open[-1].tag in BLOCKS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _child(self, parent: Container, segment: str, kind: int) -> Container:
        path_id = int.from_bytes(
            blake2b(f"{parent.path_id} {segment}".encode(), digest_size=8).digest(),
            signed=True,
        )
        child = Container(segment, parent, kind, max(kind, parent.worst_kind), path_id)
        self._containers.append(child)
        return child

    def _add_text(self, raw_text: str) -> None:
        container = self._open[-1].container
        if (
            raw_text
            and container.worst_kind != NOISE
            and (container.kind == CONTENT or container.tag in BLOCKS)
        ):
            self._pieces.append(unescape(raw_text))
            self._linked += (
                len(self._pieces[-1].strip()) if self._open_counts["a"] else 0
            )

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        link_chars = self._linked
        self._pieces, self._linked = [], 0
        _, container, block = self._open[-1]
        while container.parent and container.tag not in BLOCKS:
            container = container.parent
        is_menu_entry = block not in PROSE and link_chars >= 0.6 * len(text)
        if text and not is_menu_entry:
            self._blocks.append((container, text))
            container.weight += max(1, len(text) - link_chars)
            container.has_title |= block == "h1" and not link_chars


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """Return an element's path segment and kind. The segment omits labels containing digits, as they vary by page."""
    attrs = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    labels = (
        CAMEL_CASE_BOUNDARY.sub(
            "-", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        )
        .lower()
        .split()
    )
    words = " ".join(
        re.sub("[^a-z]", " ", label) for label in labels if not QUALIFIER.match(label)
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    if (
        tag in BOILERPLATE_TAGS
        or tag in CONTROLS
        or is_hidden
        or (tag != "main" and BOILERPLATE_PATTERN.search(words))
    ):
        kind = NOISE
    elif (
        tag == "form"
        or LAYOUT.search(words)
        or (not in_article and "header" in (tag, *words.split()))
    ):
        kind = CONTENT if tag in ("article", "main") else WRAPPER
    else:
        kind = CONTENT
    stable_labels = sorted(
        {label for label in labels if not any(map(str.isdigit, label))}
    )
    return ".".join([tag, *stable_labels, *["!"] * kind]), kind
