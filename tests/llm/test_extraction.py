"""Tests for wrapper inference and main text extraction on synthetic sites with known article text."""

import functools
import itertools
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithstar.llm import queries
from kithstar.llm.extraction import extract_main_text, infer_wrappers, extract_page_text
from kithstar.llm.markup import parse_page
from kithstar.llm.wrappers import (
    MAX_SIBLINGS,
    TEXT,
    Part,
    align,
    generalise,
    collapse_wide_elements,
)
from tests.llm.corpus import write_data_folder, generate_text, table
from tests.support import assert_same_rows, rows

COLUMNS = "page_id url html"

SITES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>let end = "</p>";</script></head><body>
        <header><h1>Site</h1></header><nav>{links}</nav><div class="ad">{noise}</div><!-- <p>hidden</p> -->
        <article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside><form><label>Name</label></form>
        <section id="comments">{comments}</section></article><footer>{noise}</footer>""",
    "classes": """<div class="page has-sidebar"><div class="top">{links}</div><div class="x1"><h1>{title}</h1>
        <div class="story">{body}<div class="plea">Please tell your friends about this story.</div></div></div>
        <div class="x2">{comments}</div><div class="legal">{fixed}</div></div>""",
    "bare": """<div>{links}</div><div><h1>{title}</h1>{body}</div><div><h3>Readers</h3>{comments}</div>
        <div>{fixed}</div>""",
    "meaningless": """<div class="qa"><div class="zx">{links}</div><div class="kk">{fixed}</div><div class="pw">
        <div class="mm">Filed under news</div><h2 class="yy">{title}</h2>{body}<div class="uu">Thanks for reading.</div>
        <h3 class="vv">Readers</h3>{comments}</div><div class="jj">{noise}</div></div>""",
    "tables": """<table><tr><td>{links}<td><h1>{title}</h1>{body}<td><h4>About</h4>{fixed}</table>""",
}


def page(rng: Random, site: str) -> tuple[str, str]:
    """Generate a page from the site's template and return its HTML and expected article text."""
    title, *paragraphs = (
        generate_text(rng, rng.randint(3, 40)) for _ in range(rng.randint(2, 7))
    )
    comment_template = "<div><div><b>{}</b></div><p>{}</p></div>"
    html = SITES[site].format(
        title=title,
        body="".join(
            f"<p>{paragraph}{rng.choice(('', '</p>'))}" for paragraph in paragraphs
        ),
        links=" | ".join(
            f'<a href="/{word}">{word}</a>' for word in generate_text(rng, 6).split()
        ),
        comments="".join(
            comment_template.format(generate_text(rng, 1), generate_text(rng, 40))
            for _ in range(rng.randint(0, 6))
        ),
        noise=generate_text(rng, 30),
        fixed="All rights are reserved by the owners of this site. " * 20,
    )
    return html, "\n".join([title, *paragraphs])


def induce_wrapper(*pages: str) -> Part:
    return functools.reduce(
        lambda wrapper, sample: collapse_wide_elements(generalise(wrapper, sample)),
        (parse_page(html)[0] for html in pages),
    )


def to_regex(part: Part) -> str:
    child_patterns = [to_regex(child) for child in part.parts]
    for start, stop in part.loops:
        child_patterns[start] = f"(?:{child_patterns[start]}"
        child_patterns[stop - 1] += ")+"
    pattern = (
        "[^<]+"
        if part.label == TEXT
        else rf"<{part.tag}\b[^>]*>{''.join(child_patterns)}</{part.tag}>"
    )
    return f"(?:{pattern})" + ("", "?", "+", "*")[part.optional + 2 * part.repeated]


def matches_wrapper(wrapper: Part, html: str) -> bool:
    """Return whether the wrapper, converted to a regular expression, matches the given well-formed HTML."""
    return re.fullmatch(to_regex(wrapper), f"<page>{html}</page>") is not None


def flat_page(tags) -> str:
    return "".join(f"<{tag}>text</{tag}>" for tag in tags)


TAG_LISTS = st.lists(st.sampled_from(["p", "h1", "h2", "pre"]), max_size=7)


@settings(deadline=None)
@given(st.lists(TAG_LISTS, min_size=1, max_size=3))
def test_wrapper_matches_its_training_pages(pages):
    assert all(
        matches_wrapper(induce_wrapper(*map(flat_page, pages)), flat_page(tags))
        for tags in pages
    )


@settings(deadline=None)
@given(TAG_LISTS, TAG_LISTS)
def test_align_finds_longest_common_subsequence(left, right):
    def subsequences(tags: list[str]) -> set[tuple]:
        return {
            subsequence
            for size in range(len(tags) + 1)
            for subsequence in itertools.combinations(tags, size)
        }

    pairs = align([*map(Part, left)], [*map(Part, right)])
    assert [[pair[side].label for pair in pairs if pair[side]] for side in (0, 1)] == [
        left,
        right,
    ]
    assert sum(all(pair) for pair in pairs) == max(
        map(len, subsequences(left) & subsequences(right))
    )


def test_detects_wide_repeated_group():
    tags = ["h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"]
    assert (
        induce_wrapper(flat_page(tags * 3)).expression()
        == f"<page>({flat_page(tags).replace('text', TEXT)})+</page>"
    )


def test_preserves_text_of_many_irregular_siblings():
    def build_section(seed: int) -> str:
        class_names = Random(seed).choices("abcdefgh", k=400)
        return (
            "<div class=part>"
            + "".join(
                f"<p class={name}>{seed} {i}" for i, name in enumerate(class_names)
            )
            + "</div>"
        )

    pages = [
        f"<article>{build_section(seed)}{build_section(seed + 10)}</article>"
        for seed in range(3)
    ]
    assert extract_page_text(pages[0], induce_wrapper(*pages)) == "\n".join(
        f"{seed} {n}" for seed in (0, 10) for n in range(400)
    )


@pytest.mark.parametrize(
    ("article", "text"),
    [
        (
            '<article class="post tag-cookies"><h2>{0}</h2><p>{1}</p></article>',
            "{0}\n{1}",
        ),
        (
            '<article class="post cookies"><h2>{0}</h2><p>{1} {2}</p></article>',
            "{0}\n{1} {2}",
        ),
        (
            '<article><p>{0}</p><section id="related-work"><h2>Related</h2><p>{1}</section></article>',
            "{0}\nRelated\n{1}",
        ),
        (
            '<article><p>{0} at <span class="share-price">41.20</span> <b class=share>up</b></article>',
            "{0} at 41.20 up",
        ),
        (
            "<article><h1>{0}</h1><h2>Ingredients</h2><p>{1}</p></article>",
            "{0}\nIngredients\n{1}",
        ),
        ("<article><h2>Ingredients</h2><p>{1}</p></article>", "Ingredients\n{1}"),
        ("<article><p>{0}</p><ul><li><a href=x>{1}</a></ul></article>", "{0}\n{1}"),
        (
            "<div><h1>{0}</h1><section id=a><p>{1} {1} {1}</section><section id=b><p>{2}</section></div>",
            "{0}\n{1} {1} {1}\n{2}",
        ),
        (
            '<article><p>{0}<div class="ad-leaderboard">{1}</div><p>{2}<ul class=related-reads><li><a>{1}</ul></article>',
            "{0}\n{2}",
        ),
    ],
)
def test_boilerplate_like_name_alone_does_not_drop_article_content(article, text):
    slot_values = [
        [generate_text(Random(3 * seed + slot), 12) for slot in range(3)]
        for seed in range(5)
    ]
    pages = [
        f"<nav><a href=/>Home</a></nav>{article.format(*values)}<footer>Imprint</footer>"
        for values in slot_values
    ]
    assert (
        extract_page_text(pages[0], induce_wrapper(*pages))
        == extract_page_text(pages[0], None)
        == text.format(*slot_values[0])
    )


def test_main_texts_reports_length_in_code_points(spark, tmp_path):
    pages = [(1, "http://a.example", "<article><p>é 𝒳</article>"), (2, None, None)]
    result_df = queries.main_texts(
        spark, write_data_folder(tmp_path, pages=(COLUMNS, pages))
    )
    assert sorted(rows(result_df)) == [
        (1, "http://a.example", "é 𝒳", 3),
        (2, None, "", 0),
    ]


def test_mismatches_generalise_to_slots_optional_parts_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>One</h1><h2>Terms</h2><dl><dt>a<dd>1<dt>b<dd>2</dl><p>x<p>y",
        "<h1>Two</h1><pre>code</pre><h2>Terms</h2><dl><dt>c<dd>3</dl>",
    )
    expected = "<h1>#text</h1>(<pre>#text</pre>)?<h2>#fixed</h2><dl>(<dt>#text</dt><dd>#text</dd>)+</dl>(<p>#text</p>)*"
    assert (
        wrapper.expression()
        == Part.from_json(wrapper.to_json()).expression()
        == f"<page>{expected}</page>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b&nbsp;&#233;\n\t c<br>d</p><p> </p>", "a & b é c\nd"),
        (
            "<p>un<b>bro</b>ken <a title='a > b' href=x>link</a> 1 < 2</p>",
            "unbroken link 1 < 2",
        ),
        (
            "<p>same</p><ul><li>x<li>y</ul><p>same</p><ul><li>z</ul>",
            "same\nx\ny\nsame\nz",
        ),
        (
            "<p>a <button>Click</button><span class='ad'><span>buy</span> now</span>b<div hidden>no</div>",
            "a b",
        ),
        ("<nav>only a menu</nav><script>unclosed <p>code", ""),
        ("plain text", "plain text"),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep"),
        pytest.param(
            "<div>" * 500 + "<nav>menu</nav><p>deep</p>" + "</div>" * 500,
            "deep",
            id="deep menu",
        ),
        pytest.param(
            "<nav>" + "<div>" * 500 + "menu</nav><p>after", "after", id="deep unclosed"
        ),
        pytest.param(
            "<div class=a><h1>one</h1><p>text</div><div class=b><h1>two</h1><p>text</div>",
            "one\ntext",
            id="tie",
        ),
        pytest.param("<p>line" * 20_000, "\n".join(["line"] * 20_000), id="long"),
    ],
)
def test_extracts_text_without_wrapper(html, text):
    assert extract_page_text(html, None) == text


def test_wrapper_size_is_bounded_and_matches_all_pages():
    pages = [
        f'<div class="{generate_text(Random(seed), 3).replace(" ", "")}"><p>text {seed}</p></div>'
        for seed in range(200)
    ]
    wrapper = induce_wrapper(*pages)
    assert len(wrapper.parts) <= MAX_SIBLINGS and all(
        matches_wrapper(wrapper, html) for html in pages
    )
    assert [extract_page_text(html, wrapper) for html in pages] == [
        f"text {seed}" for seed in range(200)
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_extracts_exact_article_text_for_all_sites(request, session):
    rng, sites = Random(0), [*SITES] * 25
    cases = [
        (page_id, f"https://{site.upper()}.example:80/{page_id}", *page(rng, site))
        for page_id, site in enumerate(sites)
    ]
    cases += [
        (page_id, "http://copies.example/", *cases[0][2:])
        for page_id in (200, 201, 202, 202)
    ]
    cases += [
        (None, None, *cases[0][2:]),
        (300, cases[0][1], None, ""),
        (301, "nonsense", "", ""),
    ]
    pages_df = table(
        request.getfixturevalue(session), [case[:3] for case in cases], COLUMNS
    )
    result_df = extract_main_text(pages_df, infer_wrappers(pages_df))
    assert_same_rows(
        rows(result_df), [(page_id, url, text) for page_id, url, _, text in cases]
    )


@pytest.mark.parametrize("site", ["classes", "meaningless"])
def test_removing_template_text_requires_wrapper(site):
    rng = Random(1)
    (html, text), *training_pages = (page(rng, site) for _ in range(20))
    assert (
        extract_page_text(
            html, induce_wrapper(*(sample for sample, _ in training_pages))
        )
        == text
        != extract_page_text(html, None)
    )


def test_empty_table_returns_no_rows(spark):
    pages_df = table(spark, [], COLUMNS)
    assert rows(extract_main_text(pages_df, infer_wrappers(pages_df))) == []
