"""Test main-text extraction on synthetic pages, some of them intentionally malformed."""

import pytest

from orderlake.llm.main_text import extract_main_text
from orderlake.llm.page_outline import Outline
from tests.comparison import assert_same_rows
from tests.frames import create_dataframe
from tests.llm.corpus import LONG_TEXT, generate_random_texts, with_conflicting_columns

ARTICLE_TEXT = "The river rose all night and the town woke to water in its streets."
BOILERPLATE_HTML = """
    <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookieNotice">We use cookies.</div>
    <aside>See also</aside><div class="side-bar">Popular</div><form><p>Join us</p><button>Go</button></form>
    <section class="comments"><article><p>First! {0} {0}</p></article></section><footer>&copy; Site</footer>
""".format(ARTICLE_TEXT)


def extract_root_text(html: str) -> str:
    outline = Outline(html)
    return outline.text(outline.containers[0])


@pytest.mark.parametrize(
    "html",
    [
        f"<article><h1>Flood</h1><p>{ARTICLE_TEXT}</p></article>",
        f"<main><div class='post'><h1>Flood</h1><div class='body'><p>{ARTICLE_TEXT}</p></div></div></main>",
        f"<ARTICLE><H1>Flood</H1><section><P><b>{ARTICLE_TEXT}<br></section></ARTICLE>",
        f"<form><div class='sidebar-left'><div><h1>Flood</h1>{ARTICLE_TEXT}<i hidden>{ARTICLE_TEXT * 4}</i></div></div></form>",
        f"<div class='has-sidebar'><h2 id='related'>Flood</h2><pre><span class='comment'>{ARTICLE_TEXT}</span></pre></div>",
        f"<table><tr><td><a href=a>One</a> <a href=b>Two</a><td><h2>Flood</h2><p>{ARTICLE_TEXT}</table>",
        f"<article><h1>Flood</h1><div class='ad'>Buy</div><script>a='</p>'</script><!-- <p> --><p>{ARTICLE_TEXT}</article>",
        f"<article><h1 title='a > b'>Fl<em>ood</em></h1><p>{ARTICLE_TEXT}<ul><li><a>Next</a><li><a>Last</a></ul></article>",
    ],
)
def test_extracts_article_across_layouts(html):
    assert (
        extract_root_text(
            f"<!DOCTYPE html><title>Site</title><body>{BOILERPLATE_HTML}{html}</body>"
        )
        == f"Flood\n\n{ARTICLE_TEXT}"
    )


def test_decodes_entities_and_collapses_whitespace_within_blocks():
    html = "<article><p> a\n\t b<br>c &amp;lt; &#233;&#x41; 1 < 2 <a href=x>link</a></p><p> </p><ul><li>d<li>e</ul>"
    assert extract_root_text(html) == "a b c &lt; éA 1 < 2 link\n\nd\n\ne"


def test_handles_malformed_and_deeply_nested_html():
    fragments = "< > </ <p> </p> <div </div> <li> <td> <a> </a> <!-- <script> = \" ' &# x <nav> </body> <svg/>".split()
    for html in [
        *generate_random_texts(fragments, 2_000),
        "<div>" * 50_000,
        "<a b='" * 50_000,
        "&#" + "9" * 5_000,
    ]:
        assert isinstance(extract_root_text(html), str)


def test_host_template_selects_article_over_longer_comments(spark):
    def build_page(page_id: int, article: str, comments: str) -> str:
        donation_banner = "<div class='x7'>Donate!</div>"
        return f"<div class='entry entry-{page_id}'><p>{article}</p>{donation_banner}</div><div class='talk'><p>{comments}</p></div>"

    comment_heavy_page = build_page(0, "Short.", ARTICLE_TEXT)
    other_template = (
        f"<div class='entry entry-1'>Teaser</div><main>{ARTICLE_TEXT}</main>"
    )
    cases = [
        *(
            (
                page_id,
                f"https://news.example/{page_id}",
                build_page(page_id, ARTICLE_TEXT, "Yes."),
                ARTICLE_TEXT,
            )
            for page_id in range(4)
        ),
        *[(4, "http://news.example/long", other_template, ARTICLE_TEXT)] * 2,
        (5, "HTTP://WWW.News.Example:80/brief", comment_heavy_page, "Short."),
        (6, "https://news.example/blank", build_page(6, "", ARTICLE_TEXT), ""),
        (7, "https://alone.example", comment_heavy_page, ARTICLE_TEXT),
        (8, None, comment_heavy_page, ARTICLE_TEXT),
        (9, "https://news.example/null", None, ""),
        (10, "", BOILERPLATE_HTML, ""),
        (None, "not an address", LONG_TEXT, LONG_TEXT),
    ]
    pages_df = create_dataframe(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    assert_same_rows(
        extract_main_text(with_conflicting_columns(pages_df)),
        [(*case[:2], case[3]) for case in cases],
    )
