"""HTML text extraction tests. All sites and pages are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearwise.llm import extract_main_text, induce_wrappers
from nearwise.llm.main_text import extract_article_text
from nearwise.llm.page_tree import parse_page
from nearwise.llm.wrappers import Node
from tests.llm.samples import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LEGAL_TEXT = generate_text(-1, 400)

# Only the first two layouts mark content with tags or class names; the rest require comparing pages.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><div class=ad>{advert}</div><main><article>"
    "<header><h1>{title}</h1></header>{body}<section id=comments>{comments}</section></article>"
    "<aside><p>{legal}</p></aside></main><form><label>Mail</label><button>Go</button></form><footer>{advert}</footer>",
    "named": "<body class=has-sidebar><form><div class='layout sidebar-left'><div class=sideBar sidebar>{menu}</div>"
    "<div class='post post-{n}'><h1>{title}</h1><div class=entry>{body}<div class=share>{advert}</div></div></div>"
    "</div></form>",
    "obfuscated": "<div class=x1>{menu}</div><div class=x2><p>{legal}</p></div><div class=x3><h2>{title}</h2>"
    "<div class=x4>{body}<div class=x5>Please subscribe</div></div></div><div class=x6>{comments}</div>",
    "anonymous": "<div><div>{menu}</div><div><p>{legal}</p></div>"
    "<div><h1>{title}</h1>{body}<p>Thanks for reading.</p></div></div>",
    "boxes": "<div class=k>{menu}</div><div class=m><h1>{title}</h1>{body}<div class=n><h4>Promoted</h4>{advert}</div>"
    "<div class=o>{comments}</div></div>",
    "split": "<div class=k>{legal}</div><div class=m><h1>{title}</h1>{parts}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{legal}<tr><td>{advert}</table>",
    "lines": "<div class=a>{legal}</div><div class=b><h1>{title}</h1><div class=c>{lines}</div></div>"
    "<div class=d>{advert}</div>",
}


def page(layout, n):
    title = generate_text(n, 6)
    paragraphs = [generate_text(100 * n + i, 20 + 7 * i) for i in range(1, 2 + n % 5)]
    html = LAYOUTS[layout].format(
        n=n,
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        parts="<div class=q>Keep reading</div>".join(
            f"<div class=p><p>{text}</p></div>" for text in paragraphs
        ),
        lines="<br>".join(paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{i}'>{generate_text(n + i, 3)}</a>"
            for i in range(3 + n % 4)
        )
        + "</ul>",
        advert=generate_text(-n, 12),
        legal=LEGAL_TEXT,
        comments="".join(
            f"<div class=x7><b>reader</b><p>{generate_text(7 * n + i, 15)}</p></div>"
            for i in range(n % 9)
        ),
    )
    return html, "\n".join([title, *paragraphs])


def extract_single_page(html):
    return extract_article_text(Node.of([parse_page(html)]), None)


@pytest.mark.parametrize("broadcast", [True, False])
def test_learns_template_per_host(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    samples = [
        (f"https://{layout}.example.org/{n}", *page(layout, n))
        for n in range(1, 30)
        for layout in LAYOUTS
    ]
    pages_df = spark.createDataFrame(
        [(n, url, html) for n, (url, html, _) in enumerate(samples)], PAGE_SCHEMA
    )
    actual = dict(
        extract_main_text(with_conflicting_columns(pages_df))
        .select("url", "text")
        .collect()
    )
    assert {url: actual[url] for url, _, text in samples if actual[url] != text} == {}


def test_precomputed_wrappers_fix_single_page_extraction(spark):
    rows = [
        (n, f"http://Site.example.org:80/{n}", page("obfuscated", n)[0])
        for n in range(1, 10)
    ]
    html, text = page("obfuscated", 40)
    new_page_df = spark.createDataFrame(
        [(1, "https://site.example.org?page=1", html)], PAGE_SCHEMA
    )
    assert (
        extract_main_text(
            new_page_df, induce_wrappers(spark.createDataFrame(rows, PAGE_SCHEMA))
        )
        .first()
        .text
        == text
    )
    assert extract_single_page(html) != text


def make_article_page(n, inside="", outside=""):
    title = generate_text(n, 6)
    paragraphs = [generate_text(10_000 * i + n, 40) for i in (1, 2, 3)]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"{outside}<div class=m><h1>{title}</h1>{body}{inside}</div>", "\n".join(
        [title, *paragraphs]
    )


def count_extraction_errors(spark, sites):
    """Count incorrectly extracted pages per site, given each site's pages as ``(html, expected text)``."""
    samples = [
        (site, html, text) for site, pages in sites.items() for html, text in pages
    ]
    rows = [
        (n, f"https://{site}.example.org/{n}", html)
        for n, (site, html, _) in enumerate(samples)
    ]
    actual = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    assert len(actual) == len(samples)
    return Counter(
        samples[row.page_id][0] for row in actual if row.text != samples[row.page_id][2]
    )


def test_removes_boilerplate_of_any_size(spark):
    terms = "".join(f"<p>{generate_text(-i, 20)}</p>" for i in range(1, 101))
    boxes = "".join(
        f"<div class=b{box}x><p>{generate_text(-box, 200)}</p></div>"
        for box in range(1, 81)
    )
    cells = "".join(f"<div class=c{cell}x>-</div>" for cell in range(50))
    grid = "".join(f"<div class=r{row}x>{cells}</div>" for row in range(45))
    sites = {
        "terms": [
            make_article_page(n, outside=f"<div class=k>{terms}</div>")
            for n in range(40)
        ],
        "rotating": [
            make_article_page(
                n, inside=f"<p class=k>{generate_text(-1 - n % 200, 9)}</p>"
            )
            for n in range(800)
        ],
        "boxes": [make_article_page(n, outside=boxes) for n in range(10)],
        "grid": [
            make_article_page(
                n, outside=f"{grid}<div class=k><p>{LEGAL_TEXT}</p></div>"
            )
            for n in range(10)
        ],
    }
    assert count_extraction_errors(spark, sites) == {}


def test_preserves_article_text_when_some_pages_are_duplicates(spark):
    def make_quote_page(n, quote, outside=""):
        html, text = make_article_page(
            n,
            f"<blockquote>{quote}</blockquote><p class=k>Thanks for reading.</p>",
            outside,
        )
        return html, f"{text}\n{quote}"

    plain_pages = [
        make_article_page(n, "<p class=k>Thanks for reading.</p>")
        for n in range(100, 280)
    ]
    quote_pages = [make_quote_page(n, generate_text(-n, 12)) for n in range(1, 21)]
    ad_pages = [
        make_quote_page(0, "So it goes", f"<div class=z>{generate_text(-n, 8)}</div>")
        for n in range(100)
    ]
    sites = {
        "twice": plain_pages + [make_quote_page(0, "So it goes")] * 2,
        "copies": plain_pages + quote_pages + [make_quote_page(0, "So it goes")] * 100,
        "adverts": plain_pages + quote_pages + ad_pages,
        "motto": quote_pages
        + [
            make_article_page(n, "<blockquote>Our motto</blockquote><p class=k>Bye</p>")
            for n in range(100, 200)
        ],
    }
    assert count_extraction_errors(spark, sites) == {}


def test_wrapper_excludes_labels_unique_to_one_page(spark):
    rows = [
        (n, "http://a/", make_article_page(n, outside=f"<div class=u{n}x>x</div>")[0])
        for n in range(100)
    ]
    wrapper = Node.from_json(
        induce_wrappers(spark.createDataFrame(rows, PAGE_SCHEMA)).first().wrapper
    )
    assert [node.label for node in wrapper.walk()] == ["body", "div m", "h1 ", "p "]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b&#233;&nbsp;\n c &lt;p&gt; &amp", "a & bé c <p> &"),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- <p>no -->yes",
            "yes",
        ),
        ("<P>un<b>closed<br><p>next", "unclosed\nnext"),
        (
            "<p title='a>b'>1 <span hidden>no</span><span class=ad>no</span>2</span></div> < 3",
            "1 2\n< 3",
        ),
        (
            "<article>lead<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>tail</article>",
            "lead\na\nb\nc\nd\ntail",
        ),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_parses_html_like_a_browser(html, text):
    assert extract_single_page(html) == text


HTML_FRAGMENTS = (
    "<p> </p> <div </div> <a href=' > <svg> <h1> <li> <!-- <script> &# \" x".split()
)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
@settings(deadline=None)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_single_page("".join(fragments)), str)


def test_handles_edge_case_rows_and_empty_input(spark):
    html, text = page("semantic", 3)
    paragraphs = [generate_text(n, 30) for n in range(5000)]
    rows = [
        (1, "http://a/", None),
        (2, "http://a/", ""),
        (None, None, html),
        (3, "not a url", "<p>".join(paragraphs)),
    ]
    rows += [(4, "http://copies/", html)] * 6
    actual = (
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        text,
        "",
        "",
        "\n".join(paragraphs),
        *[text] * 6,
    ]
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).count() == 0
