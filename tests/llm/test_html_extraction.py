"""Test wrapper induction on synthetic sites with known article text."""

import re
from html import unescape
from random import Random

import pytest

from tests.llm.corpus import generate_prose, generate_fuzz_texts
from tests.support import collect_by_key, collect_rows
from wreckon.llm import html_extraction, queries
from wreckon.llm.dom import Page, match_trees
from wreckon.llm.main_text import extract_main_text
from wreckon.sources.tables import create_small_dataframe

COOKIE_NOTICE = (
    "We store small files on your device, and by reading on you agree to that. " * 3
)

# (page layout, paragraph template) per site. Only the first labels its parts with semantic markup.
SITE_TEMPLATES = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><div class='cookie-bar'>{notice}</div>"
        "<main><article><header><h1>{title}</h1></header>{body}<div class=ad>{advert}</div>"
        "<section id=comments><article><p>{comment}</p></article></section></article>"
        "<aside><p>{advert}</p></aside><form><label>Mail</label></form></main><footer>{advert}",
        "<p>{}</p>",
    ),
    "obscure": (
        "<div class=qa>{menu}</div><div class=qb><p>{notice}</p></div><div class=qc><div class=qd>"
        "<h1>{title}</h1><div class=qe>{body}<p>Tell your friends!</p><div class=qf>Our offer</div>"
        "</div></div><div class=qg><div class=qh><b>Ana</b><p>{comment}</p></div>"
        "<div class=qh><b>Rui</b><p>{advert}</p></div></div></div><div class=qi>{advert}</div>",
        "<p>{}",
    ),
    "bare": (
        "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}</div><div>{notice}</div>",
        "<div>{}</div>",
    ),
    "tables": (
        "<table><tr><td colspan=3>{notice}<tr><td>{menu}"
        "<td><h1>{title}</h1>{body}<td>{advert}</table>",
        "{}<br><br>",
    ),
    "sections": (
        "<div>{menu}</div><div class=x><h1>{title}</h1>{body}</div><div class=y>{notice}</div>",
        "<section><p>{}</p></section>",
    ),
}


def generate_page(site: str, rng: Random) -> tuple[str, str]:
    """Generate a page's HTML and its expected article text."""
    layout, paragraph_template = SITE_TEMPLATES[site]
    title, *paragraphs = (
        generate_prose(rng, size) for size in (1, *[4] * rng.randint(2, 12))
    )
    html = layout.format(
        menu="".join(
            f"<a href='/{word}'>{word}</a> | "
            for word in generate_prose(rng, 4).split()
            if len(word) > 5
        ),
        title=title,
        body="".join(map(paragraph_template.format, paragraphs)),
        notice=COOKIE_NOTICE,
        advert=generate_prose(rng, 1),
        comment=generate_prose(rng, 3),
    )
    return html, " ".join(" ".join([title, *paragraphs]).split())


def make_pages_df(spark, rows):
    records = (
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in enumerate(rows)
    )
    return create_small_dataframe(
        spark, records, "page_id BIGINT, url STRING, html STRING"
    )


def extract_single_page(html: str) -> str:
    return extract_main_text(Page(html), set(), {})


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a<b>b</b> <i>c</i><br>d<P>e&nbsp;\n f &amp;lt; &#x41;&amp</p>",
            "ab c d e f &lt; A&",
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p><p>y'</script><!-- <p>z --><p>a",
            "a",
        ),
        (
            "<p title='1 > 0'>1 < 2 <span hidden>no <span>no</span> no</span>yes</p>",
            "1 < 2 yes",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>3<td>4</table></article>",
            "one two 3 4",
        ),
        (
            "<article><p>See <a href=x>this long link</a></p></article>",
            "See this long link",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>one</p><p>two</p></div></form>",
            "T one two",
        ),
        (
            "<div><div class=post-header><h1>T</h1></div><div><p>one two</div></div>",
            "T one two",
        ),
        (
            "<div><p>the story</div><div><article>more</article><article>news</article>",
            "the story",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        ("just text <!-- never closed", "just text"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_follows_browser_parsing(html, text):
    assert extract_single_page(html) == text


def test_parses_and_aligns_fuzzed_markup():
    fragments = [
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "<li>",
        "<td>",
        "<tr>",
        "<article>",
        "<h1>",
        "<a>",
        "<",
        ">",
        "'",
        "=",
        "<!--",
        "<script>",
        "<svg/>",
        "<span class=ad>",
        "</span>",
        "&#",
        "9" * 5000,
        ";",
        "text ",
        "&#xD800;",
    ]
    for html in generate_fuzz_texts(26, fragments, 3000, 12):
        tree = html_extraction.build_outline(Page(html))
        assert all(left is right for left, right in match_trees(tree, tree))
        assert (
            extract_single_page(html).encode()
            == " ".join(extract_single_page(html).split()).encode()
        )


def test_tree_matching_keeps_order_and_prefers_larger_subtrees():
    def tree(label, *children):
        return label, None, list(children)

    left = tree("r", tree("a"), tree("b", tree("x"), tree("y")), tree("c"))
    right = tree(
        "r", tree("c"), tree("b"), tree("b", tree("x"), tree("z"), tree("y")), tree("a")
    )
    assert [node[0] for node, _ in match_trees(left, right)] == ["r", "b", "x", "y"]
    assert match_trees(left, tree("other")) == []


def test_learns_templates_per_host_for_all_layouts(spark):
    rng = Random(27)
    pages = [
        (site, *generate_page(site, rng)) for site in SITE_TEMPLATES for _ in range(12)
    ]
    pages += [("obscure", *generate_page("obscure", rng)) for _ in range(100)]
    pages_df = make_pages_df(
        spark,
        [(f"https://ana@{site}.Example.org:8443/x", html) for site, html, _ in pages],
    )
    extracted = collect_by_key(html_extraction.extract(pages_df), "page_id")
    for page_id, (site, _, article) in enumerate(pages):
        assert extracted[page_id]["text"] == article, site
    assert "Tell your friends!" in extract_single_page(pages[-1][1])


def test_article_in_duplicate_pages_is_not_treated_as_boilerplate(spark):
    html, article = generate_page("semantic", Random(28))
    rows = [("http://a.example/", f"{html}{i % 9}") for i in range(40)]
    rows += [(None, html), ("no address", html), ("http://b.example/", html)]
    assert {
        row["text"]
        for row in collect_rows(html_extraction.extract(make_pages_df(spark, rows)))
    } == {article}


def test_handles_edge_case_pages(spark):
    long_html = "<p>word</p>" * 50_000
    rows = [
        (None, None),
        ("http://a/", None),
        ("http://a/", ""),
        ("http://a/", long_html),
        ("http://a/", long_html + "<p>x"),
    ]
    pages_df = make_pages_df(spark, rows).selectExpr(
        "*", "'mine' AS text", "1 AS host", "2 AS slots"
    )
    extracted_df = html_extraction.extract(pages_df.union(pages_df))
    assert extracted_df.columns == ["page_id", "url", "html", "host", "slots", "text"]
    assert (
        sorted(len(row["text"]) for row in collect_rows(extracted_df))
        == [0] * 6 + [249_999] * 2 + [250_001] * 2
    )
    assert html_extraction.extract(make_pages_df(spark, [])).isEmpty()


def test_query_extracts_article_from_every_supplied_page(spark, supplied):
    extracted = collect_by_key(queries.page_texts(spark, supplied), "page_id")
    for page in collect_rows(queries.table(spark, supplied, "pages")):
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        article = " ".join(unescape(re.sub("<[^>]*>", " ", markup)).split())
        assert extracted[page["page_id"]] == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": article,
            "n_chars": len(article),
        }
