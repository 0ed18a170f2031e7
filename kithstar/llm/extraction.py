"""Extract the main text of web pages using per-host wrapper induction.

Pages with the same structure (shape) are merged map-side, so a large host shuffles little more than its distinct
shapes. Shapes are aligned within groups and then across groups in a deterministic order, so the wrapper does not depend
on input partitioning. Matching a page against its wrapper separates template text from variable slots and identifies
optional, repeated records such as reader comments. The article is taken from the container with the most variable
text, and spans all blocks from its first variable slot to its last.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from kithstar.llm.markup import ARTICLE, FURNITURE, HINTED, LINKS, parse_page
from kithstar.llm.tasks import (
    Batches,
    rows_to_column_batches,
    map_batches,
    named,
    iter_rows,
    strings,
)
from kithstar.llm.wrappers import (
    TEXT,
    Part,
    align,
    generalise,
    label_fit,
    collapse_wide_elements,
)
from kithstar.operators.skew import HotKeys
from kithstar.settings import Setting
from kithstar.sources.scratch import snapshot

# Maximum total size of the wrappers for a broadcast join. Above this, a shuffle join is used.
BROADCAST_BYTES = Setting("spark.kithstar.llm.broadcastBytes", 32 << 20)

GROUPS_PER_HOST = 64
MAX_SHAPES_IN_MEMORY = 2_000

# Text that appears on at least this many pages and never varies is treated as template text.
MIN_TEMPLATE_PAGES = 3

CONTAINER_TAGS = frozenset(
    {"div", "section", "main", "article", "form", "center", "table", "tr", "td"}
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
BODY_TEXT_TAGS = frozenset({"p", "li", "td", "dd", "pre", "blockquote", "figcaption"})

# Maximum average length of a byline block, such as a name or date. A record with a byline may be a comment.
MAX_BYLINE_CHARS = 48


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or an empty string if the URL is null or has no host."""
    return coalesce(
        regexp_extract(
            lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
        ),
        lit(""),
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host from the ``url`` and ``html`` columns.

    Returns ``host, pages, expression, wrapper``, where ``expression`` is human-readable and ``wrapper`` is serialized
    for :func:`extract_main_text`. Pages without a host are skipped.
    """
    html_df = pages.select(
        extract_host("url").alias("host"), col("html").cast("string")
    ).filter("host <> ''")
    shapes = map_batches(
        html_df, _merge_equal_shapes, "host string, shape string, wrapper string"
    )
    bucketed_df = shapes.select(
        "host",
        pmod(xxhash64("shape"), lit(GROUPS_PER_HOST)).alias("group"),
        "shape",
        "wrapper",
    )
    group_wrappers = _align_wrappers(bucketed_df)
    return _align_wrappers(
        group_wrappers.selectExpr("host", "0L AS group", "group AS shape", "wrapper")
    ).drop("group")


def _merge_equal_shapes(batches: Batches) -> Iterator[list]:
    merged: dict[tuple[str, str], Part] = {}
    for batch in batches:
        for host, html in zip(*map(strings, batch.columns), strict=True):
            page = collapse_wide_elements(parse_page(html)[0])
            key = host, page.expression()
            merged[key] = generalise(merged[key], page) if key in merged else page
        if len(merged) > MAX_SHAPES_IN_MEMORY:
            yield from rows_to_column_batches(
                (*key, wrapper.to_json()) for key, wrapper in merged.items()
            )
            merged = {}
    yield from rows_to_column_batches(
        (*key, wrapper.to_json()) for key, wrapper in merged.items()
    )


def _align_wrappers(wrappers: DataFrame) -> DataFrame:
    """Merge ``host, group, shape, wrapper`` rows into one wrapper per host and group in a streaming pass."""

    def merge(parts: Iterable[Part]) -> Part:
        return functools.reduce(
            lambda wrapper, sample: collapse_wide_elements(generalise(wrapper, sample)),
            parts,
        )

    def align_groups(batches: Batches) -> Iterator[tuple]:
        for key, group in itertools.groupby(iter_rows(batches), itemgetter(0, 1)):
            shapes = itertools.groupby(group, itemgetter(2))
            wrapper = merge(
                merge(Part.from_json(row[3]) for row in shape_rows)
                for _, shape_rows in shapes
            )
            yield *key, wrapper.pages, wrapper.expression(), wrapper.to_json()

    sorted_df = wrappers.repartition("host", "group").sortWithinPartitions(
        "host", "group", "shape"
    )
    schema = "host string, group long, pages long, expression string, wrapper string"
    return map_batches(
        sorted_df, lambda batches: rows_to_column_batches(align_groups(batches)), schema
    )


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and the article ``text`` of each row's ``html``, one line per block in page order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. Null or empty HTML
    produces empty text. Pages whose ``url`` has no wrapper, and page parts that do not match the wrapper, are scored on
    their own text. If containers tie on content score, the first is selected. Duplicate rows are preserved. Each page
    is parsed in full, using memory proportional to its size.
    """
    keep_cols = [name for name in keep if name.lower() != "text"]
    passthrough_cols = [
        named(name).alias(f"kept_{i}") for i, name in enumerate(keep_cols)
    ]
    input_df = pages.select(
        extract_host("url").alias("host"), col("html").cast("string"), *passthrough_cols
    )
    wrapper_snapshot = snapshot(
        wrappers.select("host", "pages", "wrapper"),
        size="coalesce(sum(octet_length(host) + octet_length(wrapper)), 0)",
        largest="coalesce(max(pages), 0)",
    )
    host_wrappers = wrapper_snapshot.frame.drop("pages")
    if wrapper_snapshot.metrics["size"] <= BROADCAST_BYTES.get(pages.sparkSession):
        joined_df = input_df.join(broadcast(host_wrappers), "host", "left")
    else:
        hot_hosts = HotKeys.from_counts(
            wrapper_snapshot.frame.select("host", "pages"),
            wrapper_snapshot.metrics["largest"],
        )
        joined_df = hot_hosts.join(
            input_df.filter("host <> ''"), host_wrappers, "host", "left"
        )
        joined_df = joined_df.unionByName(
            input_df.filter("host = ''"), allowMissingColumns=True
        )

    def extract(batches: Batches) -> Iterator[list]:
        load_wrapper = functools.lru_cache(256)(Part.from_json)
        for batch in batches:
            rows = zip(strings(batch["html"]), strings(batch["wrapper"]), strict=True)
            texts = [
                extract_page_text(html, load_wrapper(wrapper) if wrapper else None)
                for html, wrapper in rows
            ]
            yield [*batch.columns[2:], texts]

    schema = StructType(input_df.schema.fields[2:]).add("text", "string")
    return map_batches(
        joined_df.select("html", "wrapper", *input_df.columns[2:]), extract, schema
    ).toDF(*keep_cols, "text")


def extract_page_text(html: str, wrapper: Part | None) -> str:
    """Extract the text in a page's article slots. If ``wrapper`` is None, only the page's own structure is used."""
    page, blocks = parse_page(html)
    if wrapper:
        _match_wrapper(page, wrapper)
    return "\n".join([blocks[block] for block in _MatchedPage(page).article_blocks()])


def _match_wrapper(part: Part, wrapper: Part) -> None:
    """Recursively match a page against its wrapper, copying host-level statistics onto each matched part."""
    part.pages, part.fills, part.chars, part.linked = (
        wrapper.pages,
        wrapper.fills,
        wrapper.chars,
        wrapper.linked,
    )
    part.content, part.optional, part.repeated = (
        wrapper.content,
        wrapper.optional,
        part.repeated or wrapper.repeated,
    )
    loop_parts = [
        inner for start, stop in wrapper.loops for inner in wrapper.parts[start:stop]
    ]
    for child, match in align(part.parts, wrapper.parts):
        if child and not match:
            # An unmatched child may be another occurrence of a repeated part or group.
            candidates = [
                *loop_parts,
                *(inner for inner in wrapper.parts if inner.repeated),
            ]
            match = max(
                candidates, key=functools.partial(label_fit, child), default=None
            )
        if child and match and label_fit(child, match):
            _match_wrapper(child, match)


class _MatchedPage:
    """Locates the article in a page that has been matched against its wrapper."""

    def __init__(self, page: Part):
        self.page = page
        titles = [
            part
            for part in _iter_non_boilerplate(page)
            if part.tag == "h1" and _has_variable_content(part)
        ]
        self.headline_tag = "h1" if titles else "h2"

    def article_blocks(self) -> list[int]:
        self._drop(
            self.page, lambda part: part.role == FURNITURE and not self._is_frame(part)
        )
        roots = self._article_places()
        body_slots = [
            slot for root in roots for tag, slot, _ in _iter_slots(root) if tag != "h1"
        ]
        # If little text varies, the host's pages are duplicates of one article, so the fixed text is not a template.
        if 3 * sum(map(_mean_chars, filter(_is_template, body_slots))) > 2 * sum(
            map(_mean_chars, body_slots)
        ):
            for slot in body_slots:
                slot.content = None
        for root in roots:
            self._drop(
                root,
                lambda part: part.role == HINTED
                and not (_has_body_text(part) or self._has_headline(part)),
            )
        blocks = sorted(
            (block, tag, not (in_record or _is_trimmable(tag, slot, root is self.page)))
            for root in roots
            for tag, slot, in_record in _iter_slots(root)
            for block in slot.blocks
        )
        content_indices = [i for i, (*_, is_content) in enumerate(blocks) if is_content]
        first, last = (
            (content_indices[0], content_indices[-1]) if content_indices else (0, -1)
        )
        while (
            first and blocks[first - 1][1] in HEADING_TAGS and blocks[first][1] != "h1"
        ):
            first -= 1
        while first < last < len(blocks) - 1 and blocks[last][1] in HEADING_TAGS:
            last -= 1
        return [block for block, *_ in blocks[first : last + 1]]

    def _drop(self, root: Part, should_drop: Callable[[Part], bool]) -> None:
        for element in root.walk():
            if any(part.role for part in element.parts):
                element.parts = [
                    part for part in element.parts if not should_drop(part)
                ]

    def _is_frame(self, part: Part) -> bool:
        """Return whether a part marked as boilerplate actually contains the article or its title."""
        tags = {inner.tag for inner in part.walk()}
        has_varying_title = any(
            inner.pages > 1 and self._is_headline(inner) for inner in part.parts
        )
        if "main" in tags or (part.tag == "header" and has_varying_title):
            return True
        if (
            "p" not in tags
            or part.tag in ("nav", "aside", "footer")
            and "h1" not in tags
        ):
            return False
        is_only_article = (
            part.tag == "article" and self.headline_tag != "h1" and not part.repeated
        )
        return (is_only_article or self._has_headline(part)) and 2 * _content_score(
            part
        ) > _content_score(self.page)

    def _article_places(self) -> list[Part]:
        """Return the container with most of the content, preceded by its headline if that appears before it."""
        node, headlines = self.page, []
        while node.role != ARTICLE and (
            containers := [part for part in node.parts if part.tag in CONTAINER_TAGS]
        ):
            best = max(containers, key=self._promise)
            sibling_score = sum(
                _content_score(part)
                for part in node.parts
                if part.tag not in CONTAINER_TAGS | HEADING_TAGS
            )
            if self._promise(best) <= max(
                _content_score(node) / 2, 6 * sibling_score
            ) or self._is_one_section(best, node):
                break
            preceding = itertools.takewhile(lambda part: part is not best, node.parts)
            headlines += [
                inner
                for part in preceding
                for inner in part.walk()
                if self._is_headline(inner)
            ]
            node = best
        return [node] if self._has_headline(node) else [*headlines[-1:], node]

    def _promise(self, container: Part) -> float:
        """Return a container's content score, boosted for a headline and more strongly for article markup."""
        has_article_role = any(
            part.role == ARTICLE and not part.repeated for part in container.walk()
        )
        weight = (
            3
            if self._has_headline(container)
            else 0.3 if container.role == HINTED else 1
        )
        return _content_score(container) * (10 if has_article_role else 1) * weight

    def _is_one_section(self, container: Part, parent: Part) -> bool:
        """Return whether the article continues in siblings: paragraphs under a title, or similar sections."""
        if any(part.role == ARTICLE or part.tag == "h1" for part in container.walk()):
            return False
        siblings = [
            part
            for part in parent.parts
            if part is not container and _has_body_text(part)
        ]
        if any(map(self._is_headline, parent.parts)) and any(
            part.tag in ("p", "section") for part in siblings
        ):
            return True
        opening_tags = container.tag, container.parts[0].tag
        return opening_tags[1] in HEADING_TAGS and any(
            (part.tag, part.parts[0].tag) == opening_tags for part in siblings
        )

    def _is_headline(self, part: Part) -> bool:
        return part.tag in ("h1", self.headline_tag) and _has_variable_content(part)

    def _has_headline(self, part: Part) -> bool:
        return any(map(self._is_headline, part.walk()))


def _iter_non_boilerplate(part: Part) -> Iterator[Part]:
    stack = [part]
    while stack:
        yield (part := stack.pop())
        stack += [inner for inner in part.parts if inner.role != FURNITURE]


def _iter_slots(root: Part) -> Iterator[tuple[str, Part, bool]]:
    """Yield ``(parent tag, slot, in_record)`` for each slot, flagging those inside optional comment-like records."""
    stack = [(root, False, False)]
    while stack:
        element, parent_optional, in_record = stack.pop()
        for part in element.parts:
            if part.label == TEXT:
                yield element.tag, part, in_record
            else:
                is_optional = parent_optional or part.optional
                stack.append(
                    (
                        part,
                        is_optional,
                        in_record
                        or is_optional
                        and _is_record(part)
                        and _has_byline(part),
                    )
                )


def _is_trimmable(tag: str, slot: Part, root_is_page: bool) -> bool:
    """Return whether a slot can be trimmed from either end of the article: template text or likely menu links."""
    if _is_template(slot):
        return tag not in ("h1", "th", "dt")
    is_link_heavy = (
        slot.linked > 0.7 * slot.chars and tag != "p" and tag not in HEADING_TAGS
    )
    return is_link_heavy and (root_is_page or slot.role == LINKS)


def _is_template(slot: Part) -> bool:
    return slot.content is not None and slot.pages >= MIN_TEMPLATE_PAGES


def _has_variable_content(element: Part) -> bool:
    return any(slot.content is None or slot.pages == 1 for slot in element.parts)


def _has_body_text(part: Part) -> bool:
    """Return whether a part has body text, excluding template text, link-heavy text and records with bylines."""
    if _is_record(part) and _has_byline(part):
        return False
    direct_slots = (
        slot for slot in part.parts if slot.label == TEXT and part.tag in BODY_TEXT_TAGS
    )
    if any(
        not _is_template(slot) and slot.linked <= 0.7 * slot.chars
        for slot in direct_slots
    ):
        return True
    return any(map(_has_body_text, part.parts))


def _is_record(part: Part) -> bool:
    """Return whether a part is a repeated container with multiple children and no headline, such as a comment."""
    is_repeated = (
        part.repeated and part.tag in ("div", "li", "article") and len(part.parts) > 1
    )
    return is_repeated and not any(inner.tag in ("h1", "h2") for inner in part.parts)


def _has_byline(record: Part) -> bool:
    candidates = (
        slot
        for element in record.walk()
        if element.tag in ("div", "h4", "h5", "h6")
        for slot in element.parts
    )
    return any(
        slot.label == TEXT and slot.chars <= MAX_BYLINE_CHARS * slot.fills
        for slot in candidates
    )


def _content_score(part: Part) -> float:
    """Score a part by non-link characters per page. Fixed text counts once across pages; records are down-weighted."""
    if part.label == TEXT:
        return (part.chars - part.linked) / part.pages ** (
            1 if part.content is None else 2
        )
    return sum(map(_content_score, part.parts)) * (0.1 if _is_record(part) else 1)


def _mean_chars(slot: Part) -> float:
    return slot.chars / slot.pages
