"""Test HTML main-text extraction with synthetic pages, hosts and user comments."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dewline.llm.host_repeats import HostRepeats
from dewline.llm.html_blocks import Block, parse_blocks
from dewline.llm.html_extraction import BoilerplateConfig, extract_main_text
from tests.llm.corpus import generate_text
from tests.rows import create_df, collect_sorted

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
GREETING = "Welcome to the friendliest site around"
FAREWELL = "Come back soon for more of our stories"


def make_non_semantic_page(page_no, *paragraphs):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=a><p>{GREETING}</p></div><div class=b>{article}</div>"
        f"<div class=c>Page {page_no} of many. {FAREWELL}</div>"
    )


def extract_texts(spark, urls_and_pages, config=BoilerplateConfig()):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(urls_and_pages)]
    )
    return [
        text
        for _, text in collect_sorted(
            extract_main_text(pages_df, config), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n <b>b</b>c &amp;amp; &#233;&lt;p&gt;</p>", ["a bc &amp; é<p>"]),
        ("<P><b>one<br>two<p>three</b></i></div>four", ["one", "two", "three", "four"]),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x -->a<title>t</title>',
            ["a"],
        ),
        ("<p title='a>b'>1 < 2 <img alt=\"x>y\">ok", ["1 < 2 ok"]),
        ("kept<!-- never closed <p>lost", ["kept"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        (f"a&#{'1' * 5000};b", ["a\ufffdb"]),
    ],
    ids=range(7),
)
def test_parse_blocks_extracts_visible_text(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_repeat_counts_match_naive_substring_counts():
    rng = random.Random(2)
    texts = [rng.choices("abc", k=rng.randint(1, 12)) for _ in range(30)]
    streams = ["<" + "".join(words) + "<" for words in texts]
    expected = []
    for stream in streams:
        ngrams = [stream[i : i + 4] for i in range(len(stream))]
        pages = [
            sum(ngram in other for other in streams) if len(ngram) == 4 else 1
            for ngram in ngrams
        ]
        word_page_counts = sorted(
            max(pages[max(i - 3, 0) : i + 1]) for i in range(1, len(stream) - 1)
        )
        expected.append(word_page_counts[(len(word_page_counts) - 1) // 2])
    pages = [[Block(" ".join(words), "p.", 0, True, False)] for words in texts]
    repeats = HostRepeats(pages, np.arange(30), np.ones(30, bool), min_tokens=4)
    assert repeats.block_pages().tolist() == expected
    assert repeats.block_recurs().tolist() == [count > 1 for count in expected]


@pytest.mark.usefixtures("any_scale")
def test_detects_template_by_repetition_in_every_shard_of_hot_host(spark):
    hosts = ("https://www.big.example", "http://BIG.example:80")
    pages = [
        (f"{hosts[n % 2]}/{n}", make_non_semantic_page(n, generate_text(30, n)))
        for n in range(60)
    ]
    other_host_page = ("https://other.example/", make_non_semantic_page(0, "Alone"))
    *texts, other_host_text = extract_texts(
        spark, [*pages, other_host_page], BoilerplateConfig(shard_pages=15)
    )
    assert texts == [generate_text(30, n) for n in range(60)]
    assert other_host_text == f"{GREETING} Alone Page 0 of many. {FAREWELL}"


def test_detects_two_page_repeats_across_shards_ignoring_duplicate_pages(spark):
    def make_page(page_no):
        teasers = f"<div class=d>{generate_text(8, 1000 + page_no // 2)}</div><div>{generate_text(8, -page_no - 99)}"
        return (
            "//big.example",
            make_non_semantic_page(page_no, generate_text(30, page_no)) + teasers,
        )

    page_numbers = [*range(40), *range(10)]
    texts = extract_texts(
        spark, map(make_page, page_numbers), BoilerplateConfig(shard_pages=3)
    )
    assert texts == [
        f"{generate_text(30, page_no)} {generate_text(8, -page_no - 99)}"
        for page_no in page_numbers
    ]


def test_host_with_only_duplicate_pages_keeps_article_across_shards(spark):
    article = f"<article><p>{generate_text(30, 1)}<p>The end</article>"
    pages = [(f"//parked.example/?session={n}", article) for n in range(2001)]
    pages += [
        (f"//shop.example/{n}", f"<nav>Session {n}</nav>{article}") for n in range(2001)
    ]
    pages += [(None, article)] * 2001 + [("//blank.example", "")] * 2001
    assert Counter(extract_texts(spark, pages)) == {
        f"{generate_text(30, 1)} The end": 6003,
        "": 2001,
    }


@pytest.mark.parametrize("shard_pages", [500, 7, 2])
def test_template_threshold_counts_distinct_pages_at_any_shard_size(spark, shard_pages):
    boilerplate = "Please tell all your friends about this article"
    pages = []
    expected = []
    for host, boilerplate_count in (("//at.example", 90), ("//under.example", 89)):
        for n in [*range(100), *[0, 99] * 10]:
            paragraphs = [generate_text(20, n), boilerplate][
                : 1 + (n < boilerplate_count)
            ]
            pages.append((host, f"<article><p>{'<p>'.join(paragraphs)}"))
            expected.append(
                " ".join(paragraphs[:1] if boilerplate_count == 90 else paragraphs)
            )
    assert (
        extract_texts(spark, pages, BoilerplateConfig(shard_pages=shard_pages))
        == expected
    )


def test_pages_are_parsed_and_shuffled_once(spark, capsys):
    extracted_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, [(1, "//a.example", "<p>text")])
    )
    extracted_df.collect()
    extracted_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("MapInArrow") == 1


def test_keeps_shared_article_text_unless_repeated_on_all_pages(spark):
    quote = generate_text(12, 99)
    boilerplate = "Please tell all your friends about this article"
    articles = [[generate_text(20, n), quote][: 1 + (n < 4)] for n in range(8)]
    articles.append(articles[0])
    pages = [
        ("//a.example", make_non_semantic_page(n, *paragraphs, boilerplate))
        for n, paragraphs in enumerate(articles)
    ]
    pages += [
        ("//b.example", f"<article><p>{'<p>'.join(paragraphs)}<p>{boilerplate}")
        for paragraphs in articles
    ]
    assert (
        extract_texts(spark, pages)
        == [" ".join(paragraphs) for paragraphs in articles] * 2
    )


def test_removes_boilerplate_by_markup_from_single_page(spark):
    html = """<body class="with-sidebar"><form id=page><header>Site</header><nav>Menu</nav>
        <div id="cookie-notice">Accept</div><main><article><header><h1>The headline</h1></header>
        <p>The story, which is the longest part of this page, has <a href=x>a link</a>.
        <div class="ad-slot">Buy</div><p hidden>Secret</p><h2 id=related-work>One</h2><li>Two</li>
        <form><label>Mail</label></form><section class=comments><article>First!</article></section>
        </article>Stray</main><aside><article>Teaser</article></aside><footer>Legal</footer>"""
    article_text = "The story, which is the longest part of this page, has a link."
    assert extract_texts(spark, [("https://one.example", html)]) == [
        f"The headline {article_text} One Two"
    ]


def test_handles_null_invalid_duplicate_and_oversized_rows(spark):
    long_text = generate_text(100_000, 1)
    rows = [
        (None, "//a.example", "<p>no id"),
        (1, "//a.example", None),
        (2, "//b.example", ""),
    ]
    rows += [
        (3, None, f"<div>{GREETING}</div>x"),
        (4, "no url", f"<div>{GREETING}</div>y"),
    ]
    rows += [(5, "//c.example", f"<p>{GREETING}")] * 6 + [
        (6, "//a.example", f"<p>{long_text}")
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, rows).withColumns(
        {"host": lit(1), "text": lit(2)}
    )
    assert [
        text
        for _, text in collect_sorted(extract_main_text(pages_df), "page_id", "text")
    ] == [
        *("no id", "", "", f"{GREETING} x", f"{GREETING} y"),
        *[GREETING] * 6,
        long_text,
    ]
    assert extract_main_text(pages_df.filter("false")).collect() == []
