"""Test article extraction on synthetic sites with missing or misleading semantic markup."""

from random import Random
from typing import NamedTuple

import pytest

from tests.llm.corpus import generate_prose
from tests.support import collect_rows
from wreckon.llm import html_extraction
from wreckon.llm.dom import Page
from wreckon.llm.main_text import extract_main_text
from wreckon.sources.tables import create_small_dataframe

MENU = "<div><a href=/>Home</a> <a href=/news>News</a> <a href=/about>About</a></div>"
OFFERS = [generate_prose(Random(seed), 1) for seed in range(4)]


class SiteTemplate(NamedTuple):
    """HTML templates for a site's page layout, paragraphs and comment or teaser entries."""

    layout: str
    paragraph: str = "<p>{}</p>"
    entry: str = (
        "<div class=zc><div class=zd>{name}</div><p>{text}</p><a href=#>Reply</a></div>"
    )


SITE_TEMPLATES = {
    "comments-inside": SiteTemplate(
        "<article><h1>{title}</h1>{body}<div class=zb><h3>{count} views</h3>{entries}</div>"
    ),
    "signed-comments": SiteTemplate(
        "<div class=k><h1>{title}</h1>{body}<div>{entries}</div></div>",
        entry="<div><b>{name}</b> wrote:<p>{text}</p></div>",
    ),
    "listed-comments": SiteTemplate(
        "<main><h1>{title}</h1>{body}<h3>Comments</h3><ol>{entries}</ol></main>",
        entry="<li><b>{name}</b><p>{text}</p></li>",
    ),
    "counted-comments": SiteTemplate(
        "<article><h1>{title}</h1>{body}<h2>{count} Kommentare</h2>{entries}</article>",
        entry="<p>{text}</p>",
    ),
    "comments-as-articles": SiteTemplate(
        "<div class=m><h1>{title}</h1>{body}</div><section>{entries}</section>",
        entry="<article><b>{name}</b><p>{text}</p></article>",
    ),
    "teasers": SiteTemplate(
        "<div class=m><h1>{title}</h1>{body}<div class=zr><h3>Read next</h3>{entries}</div></div>",
        entry="<div><a href=x>{name}</a><p>{text}</p></div>",
    ),
    "labelled-advert": SiteTemplate(
        "<article><h1>{title}</h1>{opening}<div class=zq>Anzeige<p>{advert}</p></div>{ending}"
    ),
    "linked-advert": SiteTemplate(
        "<article><h1>{title}</h1>{opening}<div class=zq>{advert} <a href=x>Buy</a></div>{ending}"
    ),
    "rotating-advert": SiteTemplate(
        "<article><h1>{title}</h1>{opening}<div class=zq>{offer}</div>{ending}</article>"
    ),
    "interrupted": SiteTemplate(
        "<div class=w><div class=t><h1>{title}</h1>{opening}</div><div class=u>{offer}</div>"
        "<div class=t>{ending}</div></div>"
    ),
    "boxed-title": SiteTemplate(
        "<div class=a><h1>The site</h1></div>"
        "<div class=w><div class=h><h2>{title}</h2></div><div class=t>{body}</div></div>"
    ),
    "boxed-paragraphs": SiteTemplate(
        "<div class=m><h1>{title}</h1>{body}</div><div>{advert}</div>",
        paragraph="<div class=b><div class=i><p>{}</p></div></div>",
    ),
    "numbered-classes": SiteTemplate(
        "<div class=c1>{offer}</div><div class=c2><h2>{title}</h2>{body}</div>"
        "<div class=c3>{entries}</div><div class=c4>{advert}</div>"
    ),
    "all-in-a-form": SiteTemplate(
        "<form><div><h2>{title}</h2>{body}</div></form>", paragraph="{}<br>"
    ),
    "misleading-frame": SiteTemplate(
        "<div class=sidebar-left><div class=sidebar><p>{advert}</div>"
        "<div><h1>{title}</h1>{body}</div></div><div class=comments>{entries}</div>"
    ),
    "misleading-tags": SiteTemplate(
        "<article class='post tag-social comments-open'><h1>{title}</h1><div>{body}</div></article>"
        "<div id=comments>{entries}</div>"
    ),
}


def generate_page(template: SiteTemplate, rng: Random) -> dict[str, str]:
    sentence_counts = [rng.randint(2, 5) for _ in range(rng.randint(1, 8))]
    title, *paragraphs = (generate_prose(rng, count) for count in (1, *sentence_counts))
    html_paragraphs = [*map(template.paragraph.format, paragraphs)]
    entries = (
        template.entry.format(
            name=f"user{rng.randrange(999)}", text=generate_prose(rng, 2)
        )
        for _ in range(rng.randint(0, 5))
    )
    html = template.layout.format(
        title=title,
        body="".join(html_paragraphs),
        opening="".join(html_paragraphs[:1]),
        ending="".join(html_paragraphs[1:]),
        entries="".join(entries),
        advert=generate_prose(rng, 1),
        offer=rng.choice(OFFERS),
        count=rng.randrange(999),
    )
    return {
        "html": MENU + html,
        "article": " ".join(" ".join([title, *paragraphs]).split()),
    }


@pytest.fixture(scope="module")
def extracted(spark):
    rng = Random(31)
    pages = (
        {
            "site": name,
            "url": f"https://{name}.example.org/",
            **generate_page(template, rng),
        }
        for name, template in SITE_TEMPLATES.items()
        for _ in range(40)
    )
    pages_df = create_small_dataframe(
        spark, pages, "site STRING, url STRING, html STRING, article STRING"
    )
    return collect_rows(html_extraction.extract(pages_df))


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_exact_article_text_from_every_page(extracted, site):
    pages = [page for page in extracted if page["site"] == site]
    assert len(pages) == 40
    assert [page["text"] for page in pages] == [page["article"] for page in pages]


@pytest.mark.parametrize(
    "ending",
    [
        "<h2>Comments</h2><p>They start with a hash sign.</p>",
        "<section><h2>Method</h2><div><p>Stir well.</p></div></section>",
        "<ol><li><b>First</b><p>Open it.</p><li>Fruit<ul><li>Pears</ul></ol>",
        "<div class=wide><table><tr><th>Year<th>Count<tr><td>2024<td>7</table></div>",
        "<div class=code><div>a = 1</div><div>b = 2</div></div>",
        "<div class=note><p>See <a href=x>this</a> for all the details.</p></div>",
        "<figure><figcaption>A map</figcaption></figure><blockquote><p>So it goes.</blockquote>",
    ],
)
def test_rich_article_content_is_not_removed_as_boilerplate(ending):
    page = Page(
        f"<article><h1>Title</h1><p>{generate_prose(Random(32))}</p>{ending}</article>"
    )
    assert extract_main_text(page, set(), {}) == " ".join(
        block.text for block in page.blocks
    )


def test_keeps_section_body_when_heading_is_boilerplate():
    page = Page(
        "<article><h1>Soup</h1><p>For cold days.</p><section><h2>Method</h2><p>Stir.</p>"
    )
    heading = next(block for block in page.blocks if block.text == "Method")
    assert extract_main_text(page, {heading.key}, {}) == "Soup For cold days. Stir."
