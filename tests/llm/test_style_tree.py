"""Tests for main-text extraction. All sites and pages are synthetic."""

import pytest

from signalmill.llm.html_pages import Page
from signalmill.llm.style_tree import extract_main_text
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, with_clashing_columns


def assert_extracts(spark, cases):
    """Check the extracted main text for each ``(page_id, url, html, expected_text)`` case."""
    rows = [
        {"page_id": page_id, "url": url, "html": html, "text": "extra"}
        for page_id, url, html, _ in cases
    ]
    pages_df = with_clashing_columns(
        create_dataframe(
            spark, rows, "page_id LONG, url STRING, html STRING, text STRING"
        )
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows(extract_main_text(pages_df.repartition(3)), expected)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9; &nosuch; 1 < 2",
            ["<p> &amp; éé &nosuch; 1 < 2"],
        ),
        (
            "<script>x = '</p>'</script><STYLE>p {}</Style><!-- <p>no --><title>t</title>yes",
            ["yes"],
        ),
        ("<p title='a > b' lang=\"it's\">c</p></div></p>d", ["c", "d"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button><svg/>e",
            ["be"],
        ),
        (
            "<ul><li>a<li><b>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (f"a &#{'9' * 5000}; <p class='never closed", ["a \ufffd"]),
    ],
    ids=[
        "inline",
        "references",
        "scripts",
        "attributes",
        "hidden",
        "implied ends",
        "broken",
    ],
)
def test_parses_page_into_text_blocks(html, blocks):
    assert [text for _, text in Page(html).blocks] == blocks


def test_detects_boilerplate_from_repetition_within_site_alone(spark):
    def build_case(host, page_id):
        header = generate_text(host, 60)
        sidebar = generate_text(f"side{page_id % 2}", 30)
        footer = generate_text("shared", 40)
        title = generate_text(page_id, 4)
        body = generate_text(f"body{page_id}", 50)
        extra_text = generate_text(f"more{page_id}", 9)
        html = (
            f"<div><p>{header}</div><div><div><h2>{title}</h2><p>{body}<p>{footer}<div>{extra_text}</div></div>"
            f"<div>{sidebar}</div></div><p class=x7>{footer}"
        )
        return (
            page_id,
            f"https://{host}/{page_id}",
            html,
            f"{title}\n{body}\n{footer}\n{extra_text}",
        )

    assert_extracts(
        spark,
        [
            build_case("one.example" if page_id < 40 else "two.example", page_id)
            for page_id in range(60)
        ],
    )


def test_detects_non_repeating_boilerplate_from_markup(spark):
    article = "<h1><a href=/>Title</a></h1><p>First, with <a href=/x>a link</a> in it.<ul><li>Point</ul><p>Last."
    boilerplate = (
        "<div class='ad-slot'>Buy</div><form><p>Sign up</form><ul><li><a href=/1>Other story</a></ul>"
        "<section id=readerComments><article><p>A remark that is much longer than the story itself.</article></section>"
    )
    template = "<header>Site</header><nav>Menu</nav><div role=dialog>Cookies</div>{}<aside>Side</aside><footer>End"
    layouts = [
        template.format(f"<div>Teaser</div><article>{article}{boilerplate}</article>"),
        template.format(
            f"<div class='has-sidebar'><main>{article}</main>{boilerplate}</div>"
        ),
        template.format(f"<div>{article}</div>{boilerplate}"),
        f"<form><nav>Menu</nav>{article}</form>",
        f"<div class=k1>{article}</div><div class=k2><div><p>A reader's remark.</div></div>",
        f"<table><tr><td>Today's offer<td>{article}</table>",
        "<section>{}</section><section><p>Last.</section>".format(
            article.removesuffix("<p>Last.")
        ),
        "<header class=post-header>{}</h1></header><div>{}</div>".format(
            *article.split("</h1>")
        ),
    ]
    text = "Title\nFirst, with a link in it.\nPoint\nLast."
    assert_extracts(
        spark,
        [(i, f"http://site{i}.example/", html, text) for i, html in enumerate(layouts)],
    )


def test_teasers_in_article_tags_do_not_replace_main_text(spark):
    body = generate_text("body", 80)
    posts = [generate_text(seed, 40) for seed in range(3)]
    story = f"<h1>Title</h1><p>{body}</p>"
    teasers = "<article><h2>Next</h2><p>Another story.</article>" * 3
    updates = "".join(f"<article><p>{post}</article>" for post in posts)
    pages = {
        f"<div>{story}</div><div>{teasers}</div>": ["Title", body],
        f"<main>{story}<section>{teasers}</section></main>": ["Title", body],
        f"<article>{story}<div>{teasers}</div></article>{teasers}": ["Title", body],
        f"<div>{story}</div><article></article>": ["Title", body],
        f"<article>{story}{updates}</article>": ["Title", body, *posts],
    }
    cases = [
        (i, f"http://site{i}.example/", html, "\n".join(blocks))
        for i, (html, blocks) in enumerate(pages.items())
    ]
    assert_extracts(spark, cases)


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    duplicate_html = "<nav>Menu</nav><div><p>Same story<ul><li>Same point</ul></div>"
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, "http://a.example/", "<nav>Only a menu</nav>", ""),
        (4, None, "Bare 😀 text", "Bare 😀 text"),
        (None, "::", f"<p>{long_text}", long_text),
        (5, "http://deep.example/", "<div>" * 5000 + "Deep", "Deep"),
        *[(6, "http://copies.example/", duplicate_html, "Same story\nSame point")] * 30,
    ]
    assert_extracts(spark, cases)
    assert_extracts(spark, [])
