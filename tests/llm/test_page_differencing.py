"""Tests for article extraction on synthetic sites. Some of the HTML is intentionally malformed."""

import html
import random
import re
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchlens.llm import queries
from launchlens.llm.html_lines import parse_page
from launchlens.llm.page_differencing import article_lines, extract_articles
from tests.llm.support import pages, prose, read_table_rows, with_clashing_columns
from tests.support import assert_same_rows, data_folder

# This markup has no tags or attributes that distinguish the template from the article.
MINIMAL_PAGE_TEMPLATE = "<p>Welcome to {site}</p><p>{legal}</p>{body}<p>Tell your friends</p><p>Made by {site}</p>"


def article(seed: int) -> list[str]:
    return prose(100, seed).split("\n")


def to_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


def make_minimal_page(site: str, lines: list[str]) -> str:
    return MINIMAL_PAGE_TEMPLATE.format(
        site=site,
        legal=prose(300, site).replace("\n", " "),
        body=to_html_paragraphs(lines),
    )


def extract_without_template(source: str) -> list[str]:
    return article_lines(parse_page(source)[1], set())


def collect_by_page_id(df) -> dict:
    return {row.page_id: row for row in df.collect()}


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", []),
        ("just  text", ["just text"]),
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;&nbsp;\n\t c</p>",
            ["a&b <p> é😀 c"],
        ),
        (
            "<p>un<b>bro</b>ken<br>two<p>three<li>four<li>five",
            ["unbroken", "two", "three", "four", "five"],
        ),
        (
            '<script>x = "</p>no"</script><style>p {}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<p>seen <span hidden>no</span><button>no</button><svg/>on</p><div style='display: none'>no",
            ["seen on"],
        ),
        (
            "<nav>no</nav><header>no</header><p>yes</p><aside>no</aside><form>no</form><footer>no",
            ["yes"],
        ),
        (
            "<div class='cookieBanner'>no</div><div class='read'>yes</div><div id=user-comments>no</div>",
            ["yes"],
        ),
        (
            "<form><div class='with-sidebar'><h1>Title</h1><p>body</p></div></form>",
            ["Title", "body"],
        ),
        (
            "<p>no</p><article><header><h1>Title</h1></header>body<article>no</article></article>",
            ["Title", "body"],
        ),
        (
            "<h1>Title</h1><article><p>body <a href=x>link</a></p><p><a href=y>no</a></article>",
            ["Title", "body link"],
        ),
        (
            "<title>Site: A story</title><h1>Site</h1><p>no</p><div><h2>A story</h2><p>body",
            ["A story", "body"],
        ),
        (
            "<div class=post><header><h1>Title</h1></header><p>body<h3>2 Comments</h3><p>no",
            ["Title", "body"],
        ),
        (
            "<p>a<li><a href=x>no</a><li><a href=y>no</a></li><p>b<p><a href=z>link</a><p>c",
            ["a", "b", "link", "c"],
        ),
        ("<p>cut off<script>no", ["cut off"]),
        ("</div></b><p>stray</i> ends</p><a href='", ["stray ends"]),
        ("<!--><p>one<!---><p>two<!-- no --!><p>three", ["one", "two", "three"]),
        (
            "<h1>Title</h1><article class='post tag-social-media has-comments'><p>body</article>",
            ["Title", "body"],
        ),
        ("<p>a</p><div class='category-menu'>no</div><p>b", ["a", "b"]),
        (
            "<title>Tale</title><form><div class=with-sidebar><h2>Tale</h2><p>body<aside>no",
            ["Tale", "body"],
        ),
        (
            "<pre>x = 1 <span class=comment># one</span></pre><p>a <span class=comment>no</span>",
            ["x = 1 # one", "a"],
        ),
        (
            "<p>a</p><div aria-label=Advertisement>no</div><ins class=ad>no</ins><p aria-label='on ads'>b",
            ["a", "b"],
        ),
        (
            "<p>a <my-date>b</my-date></p><cookie-banner>no</cookie-banner><ad-slot/><p>c",
            ["a b", "c"],
        ),
        (
            "<sidebar-layout><h1>Title</h1><p>body</p><site-footer>no</site-footer></sidebar-layout>",
            ["Title", "body"],
        ),
    ],
)
def test_extracts_single_page_using_markup_only(source, expected):
    assert extract_without_template(source) == expected


def test_decodes_character_references_of_any_length():
    zero_padded, out_of_range = f"&#{'0' * 5000}65;", f"&#{'9' * 5000};"
    title, [line] = parse_page(
        f"<title>{zero_padded}</title><p>{zero_padded}{out_of_range}"
    )
    assert (title, line.text) == ("A", "A\N{REPLACEMENT CHARACTER}")


@given(
    st.lists(
        st.sampled_from(
            "< > / = ' \" <!-- --> x &amp; p a h1 li div main article script svg form".split()
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_arbitrary_markup_yields_nonempty_normalized_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_without_template("".join(fragments))
    )


def test_removes_unmarked_template_regardless_of_range_partitioning(spark):
    rows = [
        (
            n,
            f"https://site{n % 2}.example/{n:02}",
            make_minimal_page(f"site {n % 2}", article(n)),
        )
        for n in range(24)
    ]
    single_range_df, multi_range_df = (
        extract_articles(pages(spark, rows), ranges) for ranges in (1, 24)
    )
    assert_same_rows(single_range_df, multi_range_df)
    assert {
        n: row.text.split("\n") for n, row in collect_by_page_id(multi_range_df).items()
    } == {n: article(n) for n in range(24)}
    assert extract_without_template(rows[0][2]) != article(0)


def test_partner_is_nearest_path_on_same_host(spark):
    urls = [
        "a.example/blog/1",
        "A.example/blog/2#top",
        "a.example/shop/1",
        "a.example/shop/2",
        "b.example/shop/2",
    ]
    rows = [
        (n, f"http://{url}", make_minimal_page(url.split("/")[1], article(n)))
        for n, url in enumerate(urls)
    ]
    actual = collect_by_page_id(extract_articles(pages(spark, rows)))
    assert [actual[n].partner_id for n in range(5)] == [1, 0, 3, 2, None]
    assert [actual[n].n_shared_lines for n in range(5)] == [4, 4, 4, 4, 0]


@pytest.mark.parametrize("ranges", [1, 7])
def test_removes_unmarked_template_from_long_run_of_duplicates(spark, ranges):
    story = prose(400, "story").split("\n")
    bodies = (
        [story] * 30
        + [article(1), article(2)]
        + [[*story, f"Update {n}"] for n in range(30)]
    )
    titles = ["Story"] * 30 + ["One", "Two"] + ["Story"] * 30
    sources = [
        f"<title>{title}</title>{make_minimal_page('a', body)}"
        for title, body in zip(titles, bodies)
    ]
    rows = [
        (n, f"http://site{n // 31}.example/{n:02}", source)
        for n, source in enumerate(sources)
    ]
    actual = collect_by_page_id(extract_articles(pages(spark, rows), ranges))
    assert [actual[n].text.split("\n") for n in range(62)] == bodies
    assert [actual[n].partner_id for n in range(62)] == [30] * 30 + [29, 32] + [31] * 30


@pytest.mark.parametrize("ranges", [1, 5, 40])
def test_partners_match_brute_force_for_drifting_near_duplicates(spark, ranges):
    rng, page_specs, title, start = random.Random(0), [], "A", 100
    for n in range(240):
        title = rng.choice(["A", "A", "B", ""]) if rng.random() < 0.1 else title
        start += rng.choices([0, 1, -1, 3, -3, 20], [12, 5, 5, 1, 1, 0.5])[0]
        page_specs.append(
            (f"http://site{n // 80}.example/{n:03}", title, range(start, start + 10))
        )

    def find_expected_partner(n: int) -> int | None:
        url, title, lines = page_specs[n]
        same_site_ids = range(n // 80 * 80, n // 80 * 80 + 80)
        dissimilar_ids = [
            m
            for m in same_site_ids
            if len({*lines} & {*page_specs[m][2]})
            < (7 if title and title == page_specs[m][1] else 10)
        ]
        nearest_ids = [m for m in dissimilar_ids if m < n][-1:] + [
            m for m in dissimilar_ids if m > n
        ][:1]
        return max(
            nearest_ids,
            key=lambda m: len(commonprefix([url, page_specs[m][0]])),
            default=None,
        )

    rows = [
        (
            n,
            url,
            f"<title>{title}</title>{to_html_paragraphs([f'Line {line:04}' for line in lines])}",
        )
        for n, (url, title, lines) in enumerate(page_specs)
    ]
    actual = (
        extract_articles(pages(spark, rows), ranges)
        .select("page_id", "partner_id")
        .collect()
    )
    assert sorted(actual) == [(n, find_expected_partner(n)) for n in range(240)]


def test_removes_boilerplate_that_varies_between_pages(spark):
    def make_page(n: int) -> str:
        advert, *comments = (
            prose(30, (n, part)).replace("\n", " ") for part in range(4)
        )
        return (
            f"<div class=x1><h1>The Site</h1><a href=/>Home</a></div><div class=x2>{advert}</div>"
            f"<div class=x3><h1>Story {n}</h1><div class=x4><p>{article(n)[0]}</p>"
            f"<div class=x5><p>A word from our friends</p><p>Offer {n}</p></div>"
            f"{to_html_paragraphs(article(n)[1:])}</div></div>{''.join(f'<div class=x6><p>{c}</p></div>' for c in comments)}"
        )

    actual = collect_by_page_id(
        extract_articles(
            pages(spark, [(n, f"http://a.example/{n}", make_page(n)) for n in range(3)])
        )
    )
    assert all(
        row.text.split("\n") == [f"Story {n}", *article(n)] for n, row in actual.items()
    )


def test_preserves_quotation_shared_by_two_articles(spark):
    bodies = [[article(n)[0], "Both quote this.", *article(n)[1:]] for n in range(2)]
    rows = [
        (n, f"http://a.example/{n}", make_minimal_page("a", body))
        for n, body in enumerate(bodies)
    ]
    actual = collect_by_page_id(extract_articles(pages(spark, rows)))
    assert [actual[n].text.split("\n") for n in range(2)] == bodies


def test_template_only_page_yields_empty_text(spark):
    rows = [
        (0, "http://a.example/0", make_minimal_page("a", [])),
        (1, "http://a.example/1", make_minimal_page("a", article(1))),
    ]
    assert collect_by_page_id(extract_articles(pages(spark, rows)))[0].text == ""


def test_handles_edge_case_rows(spark):
    long_article = prose(200_000).split("\n")
    duplicate_row = (3, "http://a.example/3", "<p>twice</p>")
    rows = [
        (1, None, "<p>no url</p>"),
        (2, "http://a.example/2", None),
        duplicate_row,
        duplicate_row,
        (None, "", ""),
    ]
    rows += [
        (4, "http://a.example/4", to_html_paragraphs(long_article)),
        (5, "not a url", "<div>" * 20_000 + "deep"),
    ]
    actual = extract_articles(
        with_clashing_columns(pages(spark, rows), "text", "host", "place", "range")
    ).collect()
    expected = [
        (1, "no url"),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "\n".join(long_article)),
        (5, "deep"),
        (None, ""),
    ]
    assert sorted(((row.page_id, row.text) for row in actual), key=str) == expected
    assert extract_articles(pages(spark, [])).collect() == []


def test_query_extracts_article_element_from_each_sample_page(spark):
    def extract_expected_text(source: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )

    folder = data_folder("sf0.01")
    actual = {
        n: (row.text, row.n_chars)
        for n, row in collect_by_page_id(queries.page_articles(spark, folder)).items()
    }
    expected_texts = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_table_rows(folder, "pages")
    }
    assert actual == {n: (text, len(text)) for n, text in expected_texts.items()}
