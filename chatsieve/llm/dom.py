"""Parse the block structure of HTML pages into flat arrays. Accepts any input, including malformed markup."""

import re
from collections import Counter
from html import unescape

import numpy as np

from chatsieve.llm.batches import MemoCache

# HTML tags grouped by semantic role. Unlisted tags are treated as generic containers.
TAG_KINDS = {
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "subheading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr figure",
    "item": "li dt dd td th caption figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav aside footer menu dialog search",
    "form": "form fieldset",
    "control": "button select option label legend svg canvas iframe object video audio noscript template",
    "inline": "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var",
}

# Common keywords in class, id and role attributes, grouped by the type of content they indicate.
ATTRIBUTE_WORDS = {
    "says_content": "article body content entry main post prose story text",
    "says_comment": "comment comments discussion disqus feedback replies reply respond responses",
    "says_furniture": "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright foot footer gdpr legal login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo recommended related search share side sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget",
    "says_header": "header head top",
}

# `keep` and `drop` are training labels from the `data-extract` attribute. They are never used as features.
FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*TAG_KINDS, *ATTRIBUTE_WORDS, "hidden", "text", "keep", "drop"]
    )
}

_TAG_FLAGS = {
    tag: FLAGS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_ATTRIBUTE_WORD_FLAGS = {
    word: FLAGS[category]
    for category, words in ATTRIBUTE_WORDS.items()
    for word in words.split()
}
_ROOT_TAG = ""
_IGNORED_TAGS = set(
    "area base col embed head html img input link meta param source track wbr".split()
)
# Inline elements get their own node only if they may need to be removed as boilerplate.
_BOILERPLATE_MASK = FLAGS["says_furniture"] | FLAGS["hidden"]
_ANNOTATION_MASK = FLAGS["keep"] | FLAGS["drop"]
_INLINE_MASK = FLAGS["inline"] | FLAGS["control"]
# Maps a start tag to the elements it implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
    "option": "option",
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)[\s>].*?(?:</\1\s*>|\Z)
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No code point needs this many digits, and Python raises an error when parsing integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _parse_attribute_flags(attributes: str) -> int:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    hint_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    flags = {
        _ATTRIBUTE_WORD_FLAGS.get(word.lower(), 0)
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        flags.add(FLAGS["hidden"])
    if values.get("data-extract") in ("keep", "drop"):
        flags.add(FLAGS[values["data-extract"]])
    return sum(flags)


class _PageParser:
    """HTML parser that accumulates elements and text across successive pages.

    Attributes:
        nodes: parent, page, depth and flags of each retained element.
        pieces: text fragments in document order.
        runs: owning element, preceding node count, in-link flag and preceding tag count of each fragment.
    """

    def __init__(self):
        self.nodes, self.pieces, self.runs = [], [], []
        self._flags_of = MemoCache(_parse_attribute_flags)
        self._path = []
        self._n_open = Counter()
        self._link_depth = 0

    def _open(self, tag: str, page: int, flags: int) -> None:
        node_id = len(self.nodes)
        self.nodes.append(
            [self._path[-1][1] if self._path else node_id, page, len(self._path), flags]
        )
        self._path.append((tag, node_id))
        self._n_open[tag] += 1

    def _close_up_to(self, target_tag: str) -> None:
        """Close open elements up to and including `target_tag`, along with any unclosed link inside it."""
        tag = None
        while tag != target_tag:
            tag, _ = self._path.pop()
            self._n_open[tag] -= 1
        if self._link_depth > len(self._path):
            self._link_depth = 0

    def _start_tag(self, tag: str, attributes: str, page: int) -> None:
        flags = _TAG_FLAGS.get(tag, 0) | self._flags_of[attributes]
        to_close = _IMPLIED_END_TAGS.get(tag, "").split()
        while (innermost := self._path[-1][0]) in to_close or (
            innermost == "p" and not flags & _INLINE_MASK
        ):
            self._close_up_to(innermost)
        if tag == "body":
            # Classes on <body> describe the whole page rather than a section, so keep only its annotation.
            self.nodes[self._path[0][1]][-1] |= flags & _ANNOTATION_MASK
        elif (
            not flags & FLAGS["inline"] or flags & _BOILERPLATE_MASK or tag == innermost
        ):
            self._open(tag, page, flags)
        if tag == "a":
            self._link_depth = len(self._path)

    def _end_tag(self, tag: str) -> None:
        # A misnested inline end tag must not close blocks opened after its start tag.
        if self._n_open[tag] and (
            _TAG_FLAGS.get(tag) != FLAGS["inline"] or self._path[-1][0] == tag
        ):
            self._close_up_to(tag)
        if tag == "a":
            self._link_depth = 0

    def read(self, page: int, html: str) -> None:
        parts, n_tags, separator = (
            _MARKUP.split(_OVERLONG_REFERENCE.sub("&#xFFFD;", html)) + [None] * 4,
            0,
            "",
        )
        self._open(_ROOT_TAG, page, 0)
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            if text.isspace():
                separator = " "
            elif text:
                self.pieces.append(separator + unescape(text))
                self.runs.append(
                    (self._path[-1][1], len(self.nodes), self._link_depth > 0, n_tags)
                )
                n_tags, separator = 0, ""
            n_tags += 1
            if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if _TAG_FLAGS.get(tag) != FLAGS["inline"]:
                separator = " "
            if closing:
                self._end_tag(tag)
            elif tag not in ("br", "hr"):
                self._start_tag(tag, attributes, page)
        self._close_up_to(_ROOT_TAG)


class DomForest:
    """DOM trees for a batch of pages. Each node is stored after its `parent`, and each root is its own parent.

    `pieces` holds the text fragments in document order, with a space at each block boundary. Each fragment's `owner`
    is a leaf node: text with sibling elements gets its own text node.
    """

    def __init__(self, pages: list[bytes]):
        parser = _PageParser()
        for page, html in enumerate(pages):
            parser.read(page, html.decode("utf-8-sig", errors="replace"))
        self.pieces = parser.pieces
        nodes, runs = (
            np.array(rows, np.int64).reshape(-1, 4).T
            for rows in (parser.nodes, parser.runs)
        )
        self.owner, n_nodes_before, self.in_link, self.n_tags_before = runs

        needs_node = np.isin(self.owner, nodes[0][nodes[2] > 0])
        keys, inverse = np.unique(
            np.stack([self.owner, n_nodes_before])[:, needs_node],
            axis=1,
            return_inverse=True,
        )
        self.owner[needs_node] = nodes.shape[1] + inverse
        text_nodes = [
            keys[0],
            nodes[1][keys[0]],
            nodes[2][keys[0]] + 1,
            np.full(keys.shape[1], FLAGS["text"]),
        ]
        self.parent, self.page, self.depth, self.flags = np.hstack([nodes, text_nodes])
        self._sort_into_levels()
        self.annotated_as_main = self.has("keep")[
            self.nearest(self.has("keep", "drop"))
        ]
        self._bypass_wrappers()

    def _bypass_wrappers(self) -> None:
        """Reparent nodes past generic single-child containers, which are common in layouts but carry no signal."""
        is_plain = self.flags & ~_ANNOTATION_MASK == 0
        is_wrapper = is_plain & (self.over_children(np.ones(len(self.parent))) == 1)
        self.parent = self.nearest(~is_wrapper)[self.parent]
        for level in self.levels:
            self.depth[level] = self.depth[self.parent[level]] + 1
        self._sort_into_levels()

    def _sort_into_levels(self) -> None:
        ends = np.cumsum(np.bincount(self.depth))
        self.roots, *self.levels = np.split(
            np.argsort(self.depth, kind="stable"), ends[:-1]
        )

    def has(self, *names: str) -> np.ndarray:
        return self.flags & sum(FLAGS[name] for name in names) != 0

    def own(self, piece_values: np.ndarray) -> np.ndarray:
        """Sum per-fragment values by owning node."""
        return np.bincount(self.owner, piece_values, len(self.parent)).astype(float)

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(self.parent))

    def over_subtree(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        combined = values.astype(float)
        for level in reversed(self.levels):
            combine.at(combined, self.parent[level], combined[level])
        return combined

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by `mask`, falling back to the root."""
        ancestors = np.arange(len(mask))
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors
