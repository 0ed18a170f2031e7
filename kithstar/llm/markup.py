"""Parse HTML into a tree of block-level elements and text, repairing bad nesting and collapsing repeated elements."""

import html
import re
import zlib
from collections import Counter

from kithstar.llm.wrappers import TEXT, Part, collapse_repeats

# Node roles. FURNITURE marks boilerplate; a name that only contains a boilerplate word ("related-work") is HINTED.
ARTICLE = "article"
FURNITURE = "furniture"
HINTED = "hinted"
LINKS = "links"

# Matches a comment, an element whose content is not page text, a tag, or a declaration.
TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML elements that end a text block, void elements, and the open elements that each start tag implicitly closes.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr", "html", "head", "body"})
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement promo sponsored".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies reply "
    "share sharing sidebar social sponsor subscribe widget".split()
)

# Words for article content, and neutral words that do not change a boilerplate word's meaning, as in "top-nav".
ARTICLE_WORDS = frozenset("article content entry post section story".split())
NEUTRAL_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box buttons container form icons inline inner item left links list main page "
    "panel posts primary right signup site slot stories text top unit user wrap wrapper".split()
)

# Beyond this depth, an element is merged into its parent if one with the same tag and role is already open there.
PLAIN_DEPTH = 100


def parse_page(source: str) -> tuple[Part, list[str]]:
    """Return the page's tree as a single-page wrapper, and its text blocks, unescaped and with whitespace collapsed."""
    builder, cursor = _PageBuilder(), 0
    for token in TOKEN_PATTERN.finditer(source):
        if token.start() > cursor:
            builder.add_text(source[cursor : token.start()])
        cursor, (_, is_end_tag, tag, attributes) = token.end(), token.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(source[cursor:])
    return builder.finish(), builder.blocks


class _PageBuilder:
    """Builds a page tree from a stack of open elements and the text buffered since the last block boundary.

    ``muted`` holds the open inline boilerplate tags, whose text is skipped.
    """

    def __init__(self):
        self.open = [Part("page")]
        self.tags = ["page"]
        self.open_tags = Counter()
        self.deep_kinds: set[tuple[str, str]] = set()
        self.open_articles = 0
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.pieces: list[str] = []
        self.muted: list[str] = []
        self.in_link, self.link_chars = False, 0

    def add_text(self, raw: str) -> None:
        if not self.muted:
            self.pieces.append(
                html.unescape(OVERLONG_REFERENCE_PATTERN.sub("�", raw))
                if "&" in raw
                else raw
            )
            self.link_chars += len(self.pieces[-1].strip()) if self.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self.tags[-1] == "p" or self.tags[-1] in CLOSED_BY.get(tag, ()):
                self._close()
            self._open(tag, Part(*self._describe(tag, attributes)))
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag not in VOID_TAGS:
            self.in_link |= tag == "a"
            is_boilerplate = (
                self.tags[-1] != "pre"
                and self._describe(tag, attributes)[1] == FURNITURE
            )
            if (is_boilerplate or self.muted[-1:] == [tag]) and not attributes.endswith(
                "/"
            ):
                self.muted.append(tag)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self._end_block()
            if self.open_tags[tag]:
                self.in_link = False
                while self._close() != tag:
                    pass
        else:
            self.in_link &= tag != "a"
            if self.muted[-1:] == [tag]:
                self.muted.pop()

    def finish(self) -> Part:
        self._end_block()
        while len(self.open) > 1:
            self._close()
        collapse_repeats(root := self.open[0])
        for part in root.walk():
            part.pages = 1
            if part.blocks:
                text = "".join([self.blocks[block] for block in part.blocks])
                part.fills, part.chars, part.content = (
                    len(part.blocks),
                    len(text),
                    zlib.crc32(text.encode()),
                )
                part.linked = sum([self.linked[block] for block in part.blocks])
        return root

    def _describe(self, tag: str, attributes: str) -> tuple[str, str]:
        """Return an element's label (its tag and first class name, without digits) and its role."""
        role = (
            FURNITURE
            if tag in BOILERPLATE_TAGS
            else ARTICLE if tag == "article" else ""
        )
        if not attributes and tag != "header":
            return tag, role
        attrs = {
            name: "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        is_heading = tag[1:].isdigit()
        names = f"{attrs.get('class', '')} {'' if is_heading else attrs.get('id', '')} {attrs.get('role', '')}"
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_article = (
            "article" in (tag, attrs.get("role"))
            or attrs.get("itemprop") == "articlebody"
        )
        is_article_context = bool(
            is_heading or self.open_articles or self.open_tags["main"]
        )
        # Inline elements can be part of a sentence, so only advert keywords count as boilerplate for them.
        keywords = BOILERPLATE_WORDS if tag in BLOCK_TAGS else ADVERT_WORDS
        name_roles = {
            _classify_class_or_id(name, keywords, is_article_context)
            for name in (tag, *names.split())
        }
        if (
            is_hidden
            or tag in BOILERPLATE_TAGS - {"header"}
            or (FURNITURE in name_roles and tag != "main")
        ):
            role = FURNITURE
        else:
            role = (
                ARTICLE
                if is_article
                else (
                    HINTED
                    if HINTED in name_roles and tag != "main" and not is_heading
                    else ""
                )
            )
        first_name = re.sub("[^a-z-]+", "", names.split()[0]) if names.strip() else ""
        return f"{tag}.{first_name}" if first_name else tag, role

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            is_menu_like = self.tags[-1] in (
                "div",
                "td",
                "page",
            ) and 2 * self.link_chars > len(text)
            self.open[-1].parts.append(
                Part(TEXT, LINKS if is_menu_like else "", blocks=[len(self.blocks)])
            )
            self.blocks.append(text)
            self.linked.append(min(self.link_chars, len(text)))
        self.pieces, self.muted, self.link_chars = [], [], 0

    def _open(self, tag: str, element: Part) -> None:
        is_deep = len(self.open) >= PLAIN_DEPTH
        if is_deep and (tag, element.role) in self.deep_kinds:
            element = self.open[-1]
        else:
            self.open_articles += element.role == ARTICLE
            if is_deep:
                self.deep_kinds.add((tag, element.role))
        self.open.append(element)
        self.tags.append(tag)
        self.open_tags[tag] += 1

    def _close(self) -> str:
        """Close the innermost element and return its tag. An element with no text is dropped."""
        element, tag = self.open.pop(), self.tags.pop()
        self.open_tags[tag] -= 1
        if element is not self.open[-1]:
            self.open_articles -= element.role == ARTICLE
            self.deep_kinds.discard((tag, element.role))
            if len(element.parts) > 1:
                collapse_repeats(element)
            if element.parts:
                self.open[-1].parts.append(element)
        return tag


def _classify_class_or_id(
    name: str, keywords: frozenset[str], is_article_context: bool
) -> str:
    """Classify a class or id as boilerplate (``FURNITURE``), possible boilerplate (``HINTED``) or neither (``""``).

    An article's own header is not boilerplate.
    """
    words = set(re.findall("[a-z]{2,}", name))
    if is_article_context or words & ARTICLE_WORDS:
        words.discard("header")
    return (
        ""
        if words.isdisjoint(keywords)
        else HINTED if words - BOILERPLATE_WORDS - NEUTRAL_WORDS else FURNITURE
    )
