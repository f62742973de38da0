"""Separate a page's content from boilerplate and score candidate content containers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from wattledger.llm.html_tree import HEADING_TAGS, Element, HtmlTree

# Tags and keywords (from class names, ids and roles) used to classify elements.
_CONTAINER_TAGS = frozenset("body main article section div td center form".split())
_ARTICLE_TAGS = frozenset(["main", "article"])
_CODE_TAGS = frozenset(["pre", "code"])
_LIST_TAGS = frozenset("div section ul ol table".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner brand
    breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog
    disclaimer foot footer gdpr legal login logo masthead menu modal nav navigation newsletter
    notice pager pagination paywall popup promo promoted recommended related search share sharing
    side signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main text".split())

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_SUFFIX = re.compile(
    r"(?:area|bar|block|box|container|form|links|list|slot|wrap|wrapper)$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_ATTRIBUTES = frozenset(
    "data-ad data-ad-client data-ad-slot data-ad-unit".split()
)

# Heading ids usually just repeat the heading text. These ones identify a comment section.
_COMMENT_HEADING_ID = re.compile(
    r"(?:comments|reply|respond)(?:[-_](?:title|heading))?"
)

# Volatile names are specific to a page or state and say nothing about the layout. In grid column
# names, by contrast, the numbers do describe the layout.
_VOLATILE_CLASS_NAME = re.compile(
    r"(?:author|category|format|has|is|no|status|tag|with)[-_].*|(?=.*\d)[0-9a-f-]{6,}"
)
_GRID_CLASS_NAME = re.compile(r"(?:col|grid|span)(?![a-z])")

# Text weight decays with each container between the text and the container being scored.
_SCORE_DECAY = 0.7
_ARTICLE_BONUS = 3.0
_LEAD_ARTICLE_BONUS = 16.0
_HEADLINE_BONUS = 3.0
_CONTENT_BONUS = 1.5

_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.8


class _Node:
    """Features from an element's own markup, plus statistics aggregated over its subtree.

    ``in_`` flags are inherited from ancestors and ``holds_`` flags propagate up from descendants.
    ``step`` is the element's path segment, and ``words`` are its class, id and role tokens.
    """

    words: frozenset[str] = frozenset()
    is_hidden = False
    chars = link_chars = links = 0
    weight = 0.0
    holds_headline = holds_lead = owns_headline = owns_only_headline = False
    is_furniture = in_header = in_heading = in_code = False

    def __init__(self, element: Element) -> None:
        self.tag = self.step = element.tag
        self.parent = element.parent
        if element.attributes:
            self._read_attributes(element.attributes)
        self.holds_article = self.tag in _ARTICLE_TAGS or self.tag == "h1"
        self.holds_content = bool(
            self.words & _CONTENT_WORDS and not self.words & _BOILERPLATE_WORDS
        )
        self.in_article = self.tag in _ARTICLE_TAGS or bool(self.words & _ARTICLE_WORDS)

    def _read_attributes(self, source: str) -> None:
        attrs = {
            name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
        }
        self.is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        classes, ids, roles = (
            [
                name
                for name in attrs.get(key, "").split()
                if not _VOLATILE_CLASS_NAME.fullmatch(name)
            ]
            for key in ("class", "id", "role")
        )
        if self.tag in HEADING_TAGS:
            ids = list(filter(_COMMENT_HEADING_ID.fullmatch, ids))
        if self.tag in _CONTAINER_TAGS and attrs.get("aria-label", "").isalpha():
            roles.append(attrs["aria-label"])
        if not _ADVERT_ATTRIBUTES.isdisjoint(attrs):
            roles.append("advert")
        if names := classes + ids + roles:
            words = [word.lower() for word in _NAME_WORD.findall(" ".join(names))]
            self.words = frozenset(
                words + [_WORD_SUFFIX.sub("", word) for word in words]
            )
            self.step = ".".join(
                [self.tag, *sorted(set(map(_normalize_class_name, classes or ids)))]
            )

    @property
    def is_content(self) -> bool:
        """Whether the node is content. Inside a header, only article headings qualify."""
        return not self.is_furniture and (
            not self.in_header or self.in_heading and self.in_article
        )

    @property
    def score(self) -> float:
        bonus = (
            _CONTENT_BONUS if self.tag == "main" or self.words & _CONTENT_WORDS else 1
        )
        if self.tag == "article":
            bonus = _LEAD_ARTICLE_BONUS if self.owns_only_headline else _ARTICLE_BONUS
        return self.weight * bonus * (_HEADLINE_BONUS if self.owns_headline else 1)


class PageLayout:
    """A page's containers, each identified by its path of tags and classes from the body."""

    def __init__(self, source: str) -> None:
        tree = HtmlTree(source)
        self.runs = tree.runs
        self.nodes = list(map(_Node, tree.elements))
        own_chars = [0] * len(self.nodes)
        for index, text in self.runs:
            own_chars[index] += len(text.strip())
        self._mark_lead()
        self._count(own_chars)
        self._mark_furniture()
        self._weigh(own_chars)
        self.best = self._best(range(len(self.nodes)))

    def best_path(self) -> str | None:
        """Return the top-scoring container's path (first on ties), or None if there is no text."""
        if not self.nodes[0].weight:
            return None
        segments, index = [], self.best
        while index:
            node = self.nodes[index]
            if node.tag in _CONTAINER_TAGS:
                segments.append(node.step)
            index = node.parent
        return " ".join(["body", *reversed(segments)])

    def extract(self, paths: Sequence[str]) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first of ``paths`` that matches the page.

        If the page's best container includes the headline, a matching path must include it too,
        and the page's own path takes priority, since the others come from different templates.
        If nothing matches, fall back to the page's own path. When several containers share a path,
        their text is concatenated if it ends in a class; otherwise the top-scoring one is used.
        """
        own_path = self.best_path()
        has_headline = self.nodes[self.best].holds_headline
        for path in [own_path] if has_headline and own_path in paths else paths:
            matches = self._containers_at(path)
            if matches and (
                not has_headline
                or any(self.nodes[index].holds_headline for index in matches)
            ):
                has_class_or_id = self.nodes[matches[0]].step not in _CONTAINER_TAGS
                return (
                    self._text(matches if has_class_or_id else [self._best(matches)]),
                    path,
                )
        return self._text([self.best]), own_path

    def _mark_lead(self) -> None:
        """If one article contains every h1 except the site title, mark it and its ancestors."""
        article_by_node, lead_candidates = {0: 0}, set()
        for index, node in enumerate(self.nodes[1:], 1):
            if node.parent in article_by_node and node.tag not in _BOILERPLATE_TAGS:
                article = (
                    index if node.tag in _ARTICLE_TAGS else article_by_node[node.parent]
                )
                if node.tag == "h1":
                    lead_candidates.add(article)
                elif article or node.tag != "header":
                    article_by_node[index] = article
        index = lead_candidates.pop() if len(lead_candidates) == 1 else 0
        while index:
            self.nodes[index].holds_lead = True
            index = self.nodes[index].parent

    def _count(self, own_chars: list[int]) -> None:
        """Aggregate character and link counts bottom-up, skipping obvious boilerplate."""
        for index in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[index]
            parent = self.nodes[node.parent]
            node.chars += own_chars[index]
            if node.tag in _BOILERPLATE_TAGS or (
                node.words & _COMMENT_WORDS and not node.holds_lead
            ):
                continue
            parent.chars += node.chars
            parent.link_chars += node.chars if node.tag == "a" else node.link_chars
            parent.links += 1 if node.tag == "a" else node.links
            parent.holds_article |= node.holds_article
            parent.holds_content |= node.holds_content
        self.nodes[0].chars += own_chars[0]

    def _mark_furniture(self) -> None:
        """Flag boilerplate nodes, ignoring class, id and role names where they are unreliable.

        An element containing the lead article, or an article and most of the text, is a wrapper.
        Inside code blocks, span names describe syntax highlighting.
        """
        body = self.nodes[0]
        for node in self.nodes[1:]:
            parent = self.nodes[node.parent]
            node.in_article |= parent.in_article
            node.in_heading = parent.in_heading or node.tag in HEADING_TAGS
            node.in_header = parent.in_header or node.tag == "header"
            node.is_furniture = (
                parent.is_furniture or node.is_hidden or node.tag in _BOILERPLATE_TAGS
            )
            node.in_code = parent.in_code or parent.tag in _CODE_TAGS
            if node.holds_lead or (node.in_code and node.tag == "span"):
                continue
            wraps_content = (
                node.holds_article if body.holds_article else node.holds_content
            )
            if (
                wraps_content
                and 2 * node.chars > body.chars
                and not node.words & _COMMENT_WORDS
            ):
                continue
            node.in_header |= "header" in node.words
            node.is_furniture |= node.tag == "form" or bool(
                node.words & _BOILERPLATE_WORDS
            )
            if node.links >= _MENU_LINKS and node.tag in _LIST_TAGS:
                node.is_furniture |= node.link_chars >= _MENU_LINK_DENSITY * node.chars

    def _weigh(self, own_chars: list[int]) -> None:
        """Compute text weights and assign each headline to its nearest container with body text."""
        has_body_text = [False] * len(self.nodes)
        has_unassigned_headline = [False] * len(self.nodes)
        for index in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[index]
            if own_chars[index] and node.is_content:
                node.weight += own_chars[index]
                has_body_text[index] |= not node.in_heading
            if not node.weight:
                continue
            is_container = node.tag in _CONTAINER_TAGS
            if has_unassigned_headline[index] or node.tag == "h1":
                node.owns_headline = is_container and has_body_text[index]
                has_unassigned_headline[node.parent] |= not node.owns_headline
            self.nodes[node.parent].holds_headline |= (
                node.holds_headline or node.tag == "h1"
            )
            has_body_text[node.parent] |= has_body_text[index]
            self.nodes[node.parent].weight += node.weight * (
                _SCORE_DECAY if is_container else 1
            )
        self.nodes[0].weight += own_chars[0]
        if len(owners := [node for node in self.nodes if node.owns_headline]) == 1:
            owners[0].owns_only_headline = True

    def _best(self, indices: Sequence[int]) -> int:
        containers = (
            index for index in indices if self.nodes[index].tag in _CONTAINER_TAGS
        )
        return max(containers, key=lambda index: self.nodes[index].score)

    def _containers_at(self, path: str) -> list[int]:
        segments = path.split(" ")
        matches = [0] if len(segments) == 1 else []
        matched_depths = {0: 1}
        for index, node in enumerate(self.nodes[1:], 1):
            depth = matched_depths.get(node.parent, len(segments))
            if node.tag not in _CONTAINER_TAGS:
                matched_depths[index] = depth
            elif (
                depth < len(segments)
                and node.step == segments[depth]
                and not node.is_furniture
            ):
                matched_depths[index] = depth + 1
                if depth + 1 == len(segments):
                    matches.append(index)
        return matches

    def _text(self, containers: Sequence[int]) -> str:
        subtree_indices = set(containers)
        for index, node in enumerate(self.nodes):
            if node.parent in subtree_indices:
                subtree_indices.add(index)
        content_indices = {
            index for index in subtree_indices if self.nodes[index].is_content
        }
        text = "".join(
            text for index, text in self.runs if index in content_indices or text == " "
        )
        return " ".join(text.split())


def _normalize_class_name(name: str) -> str:
    return name if _GRID_CLASS_NAME.match(name) else re.sub(r"\d+", "*", name.lower())
