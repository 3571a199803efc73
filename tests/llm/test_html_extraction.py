"""Test that HTML extraction recovers the exact article text from synthetic sites."""

import html
import random
import re

import pytest

from tests.llm.corpus import collect_by_id, prose, table, with_conflicting_columns
from wattwake.llm import queries
from wattwake.llm.html_extraction import extract_main_text
from wattwake.llm.page_trees import parse_page
from wattwake.llm.wrappers import extract_articles

PAGES_SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = (
    "This site stores small files on your device, and by reading on you agree to all of that. "
    * 6
)
COMMENT_TEMPLATE = "<div class='u'><b>Kim</b><p>{}</p></div>"
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        "<div class='share-bar'>{noise}</div><footer>{noise}</footer></article>"
        "<section id='comments'><article>{noise}</article></section></main><aside>{noise}</aside>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id='topMenu'>{menu}</div><div class='post'><h1>{title}</h1>"
        "<div class='text'>{body}<div class='ad-slot'>{noise}</div></div></div>"
        "<div class='sidebar'>{noise}</div></div><form>{noise}</form>"
    ),
    "meaningless names": (
        "<div class='q'>{menu}</div><div class='w'>{notice}</div><div class='e'><h1>{title}</h1>"
        "<div class='r'>Listen now</div><div class='t'>{body}<p>Thank you for reading.</p><ul>{links}</ul></div>"
        "{comments}</div><div class='z'>{noise}</div>"
    ),
    "no names": "<div>{menu}</div>{optional}<div><h1>{title}</h1>{body}</div><div><p>{notice}</p></div>",
    "table": "<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<tr><td>{notice}</table>",
}


def make_site_pages(layout: str, n_pages: int, seed: int = 22) -> list[tuple[str, str]]:
    """Generate (HTML, expected article text) pairs for the given layout."""
    rng, result = random.Random(seed), []
    for _ in range(n_pages):
        title, paragraphs = prose(rng, 4), [
            prose(rng, rng.randint(15, 40)) for _ in range(rng.randint(2, 6))
        ]
        body = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            menu="<a href='/'>Home</a> <a href='/news'>News</a>",
            links="".join(f"<li><a href='/x'>{prose(rng, 6)}</a>" for _ in range(4)),
            notice=COOKIE_NOTICE,
            noise=prose(rng, 10),
            optional=rng.choice(["", f"<div><div>{prose(rng, 8)}</div></div>"]),
            comments="".join(
                COMMENT_TEMPLATE.format(prose(rng, 30))
                for _ in range(rng.randint(0, 9))
            ),
        )
        page = f"<html><head><title>{title}</title></head><body>{body}</body></html>"
        result.append((page, "\n".join([title, *paragraphs])))
    return result


def extract_texts(*pages: str) -> list[str]:
    return extract_articles([parse_page(page) for page in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_separates_article_from_boilerplate(layout):
    pages, articles = zip(*make_site_pages(layout, 12), strict=True)
    assert extract_texts(*pages) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_single_page_and_exact_duplicates_use_markup_heuristics(layout):
    (page, article), *_ = make_site_pages(layout, 1)
    assert (
        extract_texts(page) == [article] and extract_texts(*[page] * 5) == [article] * 5
    )


def test_near_duplicates_retain_article_text():
    (page, article), *_ = make_site_pages("semantic", 1)
    pages = [page.replace("</p>", f" v{n}</p>", 1) for n in range(8)]
    assert [re.sub(" v[0-9]", "", text) for text in extract_texts(*pages)] == [
        article
    ] * 8


def make_article_with_classes(
    paragraphs: list[str], extras: list[str]
) -> tuple[str, str]:
    """Build an (HTML, expected article text) pair. Each item in `extras` appears once in a list and once in a table."""
    body = "".join(f"<p class='t'>{paragraph}</p>" for paragraph in paragraphs)
    body += "".join(
        f"<ul><li>{extra}</ul><table><tr><td>{extra}</table>" for extra in extras
    )
    return f"<article>{body}</article>", "\n".join(
        [*paragraphs, *[f"{extra}\n{extra}" for extra in extras]]
    )


@pytest.mark.parametrize("copies, others", [(2, 0), (2, 1), (2, 8), (8, 2), (30, 2)])
def test_near_duplicates_retain_lists_tables_and_paragraphs_with_classes(
    copies, others
):
    rng = random.Random(26)
    (first, *rest), extras = [prose(rng, 30) for _ in range(4)], [prose(rng, 8)]
    samples = [
        make_article_with_classes([f"{first} v{n}", *rest], extras)
        for n in range(copies)
    ]
    samples += [
        make_article_with_classes([prose(rng, 30) for _ in range(3)], [])
        for _ in range(others)
    ]
    boilerplate = "<div class='r'>Listen now</div>" if others else ""
    pages = [
        page.replace("<article>", f"<article>{boilerplate}") for page, _ in samples
    ]
    assert extract_texts(*pages) == [article for _, article in samples]


def test_table_shared_by_two_of_many_articles_is_not_boilerplate():
    rng = random.Random(27)
    extras = [prose(rng, 8)]
    samples = [
        make_article_with_classes(
            [prose(rng, 30) for _ in range(3)], extras if n < 2 else []
        )
        for n in range(10)
    ]
    assert extract_texts(*[page for page, _ in samples]) == [
        article for _, article in samples
    ]


@pytest.mark.parametrize(
    "page, article",
    [
        ("plain &amp; simple &#x1F600;&nbsp;&eacute;", "plain & simple 😀 é"),
        (
            "<p>one\n\t two <b>bo</b>ld<p>next<br>line</i></div>",
            "one two bold\nnext\nline",
        ),
        (
            "<script>var t='</p>'</script><style>p{}</style><!-- no --><p>yes<span hidden>no</span>",
            "yes",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c</table><p>see <a href=x>it</a>",
            "T\na\nb\nc\nsee it",
        ),
        ("<![bogus[ x ]]><p>kept<a href='cut off", "kept"),
        ("<nav>only a menu</nav>", ""),
        (
            "<div id=header><h1>Site</h1></div><div class='post tag-ads'><div class=post-header><h1>T</div>x",
            "T\nx",
        ),
        (
            "<form><h1>Title</h1><p>all in one form</p><form>Search</form></form>",
            "Title\nall in one form",
        ),
        ("<div>" * 5000 + "deep<nav>menu</nav>", "deep"),
    ],
    ids=range(9),
)
def test_handles_malformed_and_unusual_markup(page, article):
    assert extract_texts(page) == [article]


def test_fully_extracts_very_long_page_with_varied_sibling_classes():
    rng = random.Random(23)
    blocks = [prose(rng, 8) for _ in range(30_000)]
    body = "".join(f"<p class='{block.split()[0]}'>{block}</p>" for block in blocks)
    assert extract_texts(f"<article>{body}</article>") == ["\n".join(blocks)]


@pytest.mark.parametrize("place", [0, 3, 6])
def test_removes_boilerplate_from_short_and_very_long_articles(place):
    rng, pages, articles = random.Random(24), [], []
    for page_index in range(7):
        title = prose(rng, 4)
        parts = [
            (prose(rng, 30), prose(rng, 5))
            for _ in range(200 if page_index == place else 2)
        ]
        body = "".join(
            f"<p>{paragraph}</p><ul><li>{item}</ul>" for paragraph, item in parts
        )
        pages.append(
            f"<article><h1>{title}</h1><div class='r'>Listen now</div>{body}<p class='s'>Thanks</p></article>"
        )
        articles.append("\n".join([title, *map("\n".join, parts)]))
    assert extract_texts(*pages) == articles


def test_fully_extracts_very_long_pages_sharing_thousands_of_class_names():
    rng = random.Random(25)
    class_names = prose(rng, 10_000).split()
    articles = [[prose(rng, 4) for _ in class_names] for _ in range(2)]
    bodies = [
        "".join(map("<p class='{}'>{}</p>".format, class_names, blocks))
        for blocks in articles
    ]
    assert extract_texts(*[f"<article>{body}</article>" for body in bodies]) == list(
        map("\n".join, articles)
    )


def test_splits_hosts_into_cohorts_and_preserves_edge_case_rows(either_spark):
    rows = [
        (-1, None, None),
        (-2, "no url", ""),
        (None, None, "<p>alone"),
        (None, None, "<p>alone"),
    ]
    expected = {}
    for host, layout, n_pages in (
        ("big.example", "meaningless names", 150),
        ("small.example", "no names", 5),
    ):
        for page, article in make_site_pages(layout, n_pages):
            expected[len(rows)] = article
            rows.append((len(rows), f"https://{host}/{len(rows)}", page))
    pages = with_conflicting_columns(
        table(either_spark, rows, PAGES_SCHEMA), "text", "host", "tree", "cohort"
    )
    result = extract_main_text(pages, cohort_pages=30).collect()
    assert len(result) == len(rows) and all(
        row.n_chars == len(row.text) for row in result
    )
    assert {row.page_id: row.text for row in result} == expected | {
        -1: "",
        -2: "",
        None: "alone",
    }
    assert extract_main_text(pages.limit(0)).collect() == []


def test_corpus_extraction_matches_article_element_text(spark, corpus_dir, corpus):
    rows = collect_by_id(queries.page_articles(spark, corpus_dir))
    for page in corpus["pages"]:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert rows[page["page_id"]].text == "\n".join(filter(None, blocks))
