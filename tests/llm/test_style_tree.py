"""Tests for HTML parsing and boilerplate removal. All pages are synthetic."""

import random

import pytest

from hireloom.llm.html_pages import Page
from hireloom.llm.style_tree import extract_main_text
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.samples import random_text, with_clashing_columns


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n\tb&nbsp;<b>c</b>d &amp;lt; &#233;&#x1F600; &copy</p>",
            ["a b cd &lt; é😀 ©"],
        ),
        (
            "<p><b>one<br><P>two<ul><li>three<li>four</ul>five",
            ["one", "two", "three", "four", "five"],
        ),
        (
            '<title>t</title><script>x="</p><p>";</SCRIPT ><style>p{}</style><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        ("<a title=\"1 > 0\" href='x'>link</a> 1 < 2 <3 </div></p>", ["link 1 < 2 <3"]),
        (
            "<div hidden>no</div><span style='display: none'>no<span>no</span>no</span>yes<svg/>!",
            ["yes!"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><select><option>no</select>",
            ["a", "b", "c"],
        ),
        ("text<script>never closed <p>no", ["text"]),
        ("text<!-- never closed <p>no", ["text"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless references"
        ),
        ("text<a href='cut off", ["text"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for _, text in Page(html).blocks] == blocks


def test_removes_per_site_templates_using_entropy_alone(spark, as_on_large_data):
    rng = random.Random(1)
    slogans = {host: random_text(rng, 40) for host in ("a.example", "b.example")}
    rows, expected = [], []
    for page_id in range(60):
        host = "a.example" if page_id % 10 else "b.example"
        article = [
            random_text(rng, 4),
            *(random_text(rng, 25) for _ in range(rng.randint(1, 3))),
            "A line in every article.",
        ]
        body = f"<h1>{article[0]}</h1>" + "".join(
            f"<p>{paragraph}</p>" for paragraph in article[1:]
        )
        html = f"<div><p>{slogans[host]}</p></div><div><div>{body}</div><div>Tell a friend about this page</div></div>"
        html += f"<div><div>This page was made for you by our own machine {page_id % 2}</div><div>Imprint</div></div>"
        rows.append((page_id, f"https://{host}/{page_id}", html))
        expected.append((page_id, "\n".join(article[:-1])))
    rows.append(
        (99, "http://user@C.example:80/", f"<div><p>{slogans['a.example']}</p></div>")
    )
    result = extract_main_text(make_pages_df(spark, rows))
    assert collect_sorted_rows(result, "page_id", "text") == [
        *expected,
        (99, slogans["a.example"]),
    ]


def test_removes_boilerplate_within_articles_and_keeps_duplicate_articles(spark):
    rng = random.Random(2)
    boilerplate = "<p>Our view only.</p><ul><li><a href=a>Shop</a><li>Tea</ul><table><tr><td>Open<td>Daily</table>"
    shared_paragraphs = [random_text(rng, 30) for _ in range(3)]
    cases = []
    for i in range(20):
        unique_paragraphs = [random_text(rng, 30) for _ in range(rng.randint(1, 4))]
        cases += [
            (
                "news",
                unique_paragraphs,
                f"<ul><li>Tea<li>{i} cups</ul>{boilerplate}",
                ["Tea", f"{i} cups"],
            ),
            ("near-copies", [*shared_paragraphs, random_text(rng, 10)], "", []),
            (
                "mostly-copies",
                ["A short story."] if i > 3 else unique_paragraphs,
                boilerplate,
                [],
            ),
        ]
    rows = [
        (
            page_id,
            f"http://{host}.example/",
            f"<article><p>{'<p>'.join(article)}</p>{trailing_html}</article>",
        )
        for page_id, (host, article, trailing_html, _) in enumerate(cases)
    ]
    expected = [
        "\n".join(article + retained_blocks) for _, article, _, retained_blocks in cases
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == list(enumerate(expected))


def test_falls_back_to_markup_when_entropy_is_inconclusive(spark):
    page_template = (
        "<header>Site</header><nav><a href=/>Home</a></nav><div id=cookieNotice>We use cookies</div>{}"
        "<aside><article>Teaser</article></aside><section class='user-comments'><article>First!</article></section>"
        "<form>Your name</form><footer>Imprint</footer>"
    )
    article_html = "<header><h1>Title</h1></header><p>A story, with <a href=x>a link</a>.</p><div class=ad-1>Buy</div><p>End."
    article_text = "Title\nA story, with a link.\nEnd."
    links = "<ul><li><a href=a>One place</a><li><a href=b>Another place</a></ul>"
    cases = [
        (
            "alone",
            page_template.format(
                f"<article>{article_html}</article><div>Elsewhere</div>"
            ),
            article_text,
        ),
        *[
            (
                "copies",
                page_template.format(f"<main>{article_html}</main>"),
                article_text,
            )
        ]
        * 3,
        (
            "links",
            f"{links}<div><p>Plain prose that is long enough.</p></div>",
            "Plain prose that is long enough.",
        ),
        (
            "frame",
            "<form><div class='has-sidebar'><h1>Title</h1><p>Story</p></div></form>",
            "Title\nStory",
        ),
        ("nothing", page_template.format(""), ""),
    ]
    rows = [
        (page_id, f"http://{host}.example/", html)
        for page_id, (host, html, _) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == list(enumerate(c[2] for c in cases))


def test_handles_edge_case_rows_and_empty_input(spark):
    paragraphs = [f"paragraph {i}" for i in range(30_000)]
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        *[(2, "no url", "<article>same</article>", "same")] * 2,
        (3, "http://long.example", "<p>".join(paragraphs), "\n".join(paragraphs)),
        (4, "http://deep.example", "<div>" * 5000 + "deep", "deep"),
    ]
    pages_df = with_clashing_columns(make_pages_df(spark, [case[:3] for case in cases]))
    assert collect_sorted_rows(extract_main_text(pages_df)) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
