"""Tests for HTML text extraction. The sites are synthetic, and some of their markup is deliberately malformed."""

import html
import random
import re

import pytest

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_rows_equal, connect_duckdb
from tierforge.llm.dom import parse_page
from tierforge.llm.html_text import (
    assign_cohorts,
    extract_main_text,
    extract_site_texts,
)
from tierforge.llm.queries import page_texts
from tierforge.llm.wrappers import Slot, align_page

PAGES_SCHEMA = "page_id bigint, url string, html string"
LEGAL_TEXT = random_text(random.Random(0), 300)

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>
        {body}<aside>{advert}</aside><footer>Filed under news</footer></article>
        <section id="comments">{comments}</section></main>
        <form><label>{advert}</label></form><footer>{legal}</footer>""",
    "named": """<div class="page has-sidebar"><div class="cookie-notice">{legal}</div><div id="menu">{menu}</div>
        <div class="post post-{number}"><h1>{title}</h1>{body}<div class="adSlot">{advert}</div></div>
        <div class="comment-list">{comments}</div><div class="sidebar"><p>{advert}</p></div></div>""",
    "obfuscated": """<div class="q1">{menu}</div><div class="q2"><p>{legal}</p></div><div class="q3">{advert}</div>
        <div class="q4"><h1>{title}</h1><div class="q5">{body}<p>Thanks for reading</p><div class="q6">{offer}</div>
        </div><div class="q7">{comments}</div></div>""",
    "bare": """<div>{menu}</div><div><p>{advert}</p></div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div><p>{legal}</p></div>""",
    "flat": """<ul><li>{menu}</ul><div class="q3">{offer}</div><h1>{title}</h1>{body}
        <div class="q7"><h3>Your views</h3>{comments}</div><div class="q8">{legal}</div>""",
    "split": """<div class="q1">{menu}</div><div class="q2"><div class="q3"><h1>{title}</h1></div>
        <div class="q4">{body_in_divs}</div><div class="q5"><p>{advert}</p><p>{advert} too</p></div></div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{legal}</table></form>""",
}


def site(layout: str, num_pages: int) -> tuple[list[str], list[str]]:
    """Generate a synthetic site and return its HTML pages and their expected article texts."""
    rng = random.Random(layout)
    pages = []
    articles = []
    for page_idx in range(num_pages):
        title, *paragraphs = random_text(rng, 5), *(
            random_text(rng, rng.randint(3, 70)) for _ in range(rng.randint(1, 8))
        )
        tags = [
            "p",
            *rng.choices(["p", "p", "p", "h2", "blockquote"], k=len(paragraphs) - 1),
        ]
        comment_template = '<div class="q9"><div class="u">{}</div><p>{}</p></div>'
        fragments = {
            "body": "".join(
                f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, paragraphs)
            ),
            "menu": " ".join(
                f'<a href="/">{random_text(rng, 2)}</a>' for _ in range(9)
            ),
            "comments": "".join(
                comment_template.format(random_text(rng, 2), random_text(rng, 60))
                for _ in range(rng.randrange(7))
            ),
            "advert": random_text(rng, 12),
            "offer": ["Subscribe today", "Try our app"][page_idx % 2],
        }
        fragments["body_in_divs"] = (
            fragments["body"]
            .replace("<p>", '<div class="q0">')
            .replace("</p>", "</div>")
        )
        body = LAYOUTS[layout].format(
            title=title, legal=LEGAL_TEXT, number=page_idx, **fragments
        )
        pages.append(f"<title>{title}</title>{body}")
        articles.append("\n".join([title, *paragraphs]))
    return pages, articles


def parse_and_extract(*pages: str) -> list[str]:
    return extract_site_texts([parse_page(page) for page in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_cross_page_comparison_removes_boilerplate(layout):
    pages, articles = site(layout, 20)
    assert parse_and_extract(*pages) == articles


def test_single_page_extraction_relies_on_markup_hints():
    for layout in ("semantic", "named"):
        pages, articles = site(layout, 10)
        assert [parse_and_extract(page)[0] for page in pages] == articles
    assert any(
        LEGAL_TEXT in parse_and_extract(page)[0] for page in site("obfuscated", 10)[0]
    )


def test_duplicate_pages_and_shared_paragraphs_are_not_treated_as_boilerplate():
    pages, articles = site("bare", 6)
    near_duplicates = [
        pages[0].replace("</h1>", f"</h1><p>v{version}</p>") for version in range(30)
    ]
    assert parse_and_extract(*pages, *[pages[0]] * 30) == [
        *articles,
        *[articles[0]] * 30,
    ]
    assert parse_and_extract(*pages, *near_duplicates)[-1] == articles[0].replace(
        "\n", "\nv29\n", 1
    )
    overlapping_pages = [
        f"<article><h1>Same</h1><p>Shared line</p><p>Own text {'x' * n}</p></article>"
        for n in (10, 11)
    ]
    assert [
        text.splitlines()[:2] for text in parse_and_extract(*overlapping_pages)
    ] == [["Same", "Shared line"]] * 2
    retitled_pages = [
        f"<article><h1>{title}</h1><p>One body</p></article>" for title in "AB"
    ]
    assert parse_and_extract(*retitled_pages) == ["A\nOne body", "B\nOne body"]


SECTION = '<div class="section"><h2>{text}</h2><p>{text}</p></div>'
STEP = "<li>{text}<p>{text}</p></li>"
COMMENT = '<div class="q9"><div class="u">{other}</div><p>{other}</p></div>'
QUOTING_COMMENT = COMMENT.replace("<p>", "<blockquote>{other}</blockquote><p>")
TEASER = '<div class="q8"><h2><a href="/">{other}</a></h2><p>{other}</p></div>'


@pytest.mark.parametrize("count", [1, 12])
@pytest.mark.parametrize(
    ("tag", "leads", "rest"),
    [
        pytest.param("article", 1, SECTION * 2, id="sectioned body"),
        pytest.param("article", 9, SECTION * 2, id="sections after a long lead"),
        pytest.param("div", 1, SECTION * 2, id="sections without an article element"),
        pytest.param("article", 1, f"<ol>{STEP * 3}</ol>", id="body of steps"),
        pytest.param(
            "article",
            12,
            "<p>{text}</p>" + COMMENT * 2 + QUOTING_COMMENT,
            id="ending beside comments",
        ),
        pytest.param(
            "div", 2, "<p>{text}</p>" + TEASER * 2, id="ending beside teasers"
        ),
    ],
)
def test_preserves_article_text_continued_in_nested_container(tag, leads, rest, count):
    rng = random.Random(1)
    layout = (
        f"<{tag}><h1>{{text}}</h1>{'<p>{text}</p>' * leads}<div>{rest}</div></{tag}>"
    )
    articles = [
        [random_text(rng, 12) for _ in range(layout.count("{text}"))]
        for _ in range(count)
    ]
    pages = [
        layout.replace("{text}", "{}").format(*lines, other=random_text(rng, 12))
        for lines in articles
    ]
    assert parse_and_extract(*pages) == ["\n".join(lines) for lines in articles]


def test_tree_matching_aligns_around_an_optional_branch():
    wrapper = Slot("body")
    shared_html = "<div><h1>t</h1><p>x</p></div><div>end</div>"
    base_root = parse_page(shared_html).root
    extended_root = parse_page(f"<div>optional</div>{shared_html}").root
    base_slots = align_page(wrapper, base_root)
    extended_slots = align_page(wrapper, extended_root)
    assert [base_slots[node] for node in base_root.children] == [
        extended_slots[node] for node in extended_root.children[1:]
    ]
    assert wrapper.children == [extended_slots[node] for node in extended_root.children]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a&nbsp;&amp;\n b<b>c</b> &#233;&lt;p&gt;<p><i>d<br>e<ul><li>f<li>g</ul>h",
            "a & bc é<p>\nd\ne\nf\ng\nh",
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- c --><p hidden>no<p>yes<button>no</button></p>',
            "yes",
        ),
        ("</div></p><![bogus[ x ]]><p>kept<a href='cut off", "kept"),
        (
            f"just text &#{'0' * 5000}65; &#{'9' * 5000};",
            "just text A \N{REPLACEMENT CHARACTER}",
        ),
        (
            "".join(
                f'<p class="{"k" * (n % 90)} {"j" * (n // 90)}">x' for n in range(8000)
            ),
            "\n".join("x" * 8000),
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>menu</nav><article></article><div>unmarked advert</div>", ""),
    ],
    ids=range(7),
)
def test_handles_malformed_and_minimal_markup(markup, text):
    assert parse_and_extract(markup) == [text]


def test_handles_multiple_cohorts_edge_case_rows_and_long_pages(frame):
    pages, articles = site("obfuscated", 60)
    rows = [
        (page_id, f"https://User@Hot.example:80/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    edge_case_rows = [
        (None, None, "<p>a</p>"),
        (None, None, "<p>a</p>"),
        (70, "no url", None),
        (71, "http://x.example", ""),
    ]
    long_row = (
        72,
        "http://x.example/long",
        "<article>" + "".join(f"<h2>{n}</h2><p>é {n}" for n in range(20_000)),
    )
    pages_df = with_conflicting_columns(
        frame(PAGES_SCHEMA, [*rows, *edge_case_rows, long_row]),
        "host cohort text n_chars",
    )
    texts = [
        *articles,
        "a",
        "a",
        "",
        "",
        "\n".join(f"{n}\né {n}" for n in range(20_000)),
    ]
    expected = [
        (*row[:2], text, len(text))
        for row, text in zip([*rows, *edge_case_rows, long_row], texts)
    ]
    assert_rows_equal(extract_main_text(pages_df, cohort_pages=25), expected)
    assert extract_main_text(frame(PAGES_SCHEMA, [])).isEmpty()


def test_duplicate_rows_and_page_ids_do_not_skew_cohorts(frame):
    pages, articles = site("named", 200)
    page_indices = [*range(200), *[0] * 10_500]
    url = "https://hot.example/"
    pages_df = frame(PAGES_SCHEMA, [(None, url, pages[i]) for i in page_indices])
    assert (
        assign_cohorts(pages_df, 20)
        .groupBy("cohort")
        .count()
        .filter("count > 40")
        .isEmpty()
    )
    text_counts_df = (
        extract_main_text(pages_df, cohort_pages=20).groupBy("text").count()
    )
    assert_rows_equal(
        text_counts_df,
        [(articles[0], 10_501), *((article, 1) for article in articles[1:])],
    )


def test_extracted_text_matches_article_element_for_every_page(spark, data_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = (
        connect_duckdb(data_dir).execute("SELECT page_id, html FROM pages").fetchall()
    )
    assert_rows_equal(
        page_texts(spark, data_dir).select("page_id", "text"),
        [(page_id, extract_article_text(page)) for page_id, page in pages],
    )
