"""Tests for article extraction from HTML pages. All sites, articles and comments are synthetic."""

import html
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from forecourt.llm import jobs, style_tree
from forecourt.llm.html_blocks import read_page
from forecourt.llm.style_tree import extract_main_text
from forecourt.sources.tables import create_small_df
from tests.llm.corpus import generate_text
from tests.support import read_rows


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


def make_unmarked_page(page_id):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    return (
        f"<div>{generate_text('slogan', 30)}</div>"
        f"<div><h2>Ingredients</h2><p>{generate_text(page_id)}</p></div>"
        f"<div><div>{generate_text('terms', 150)}</div><div>Printed on day {page_id}</div></div>"
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>One <b>bo</b>ld\n\t word<br>more<p>Two", ["One bold word more", "Two"]),
        (
            "A &amp; B &lt;p&gt; &#233;&#x1F600;&nbsp;&copy &nope;",
            ["A & B <p> é😀 © &nope;"],
        ),
        ('<script>a = "</p><p>x"</script><STYLE>p {}</STYLE><!-- <p>x -->y', ["y"]),
        ('<title>T</title><p title="a > b" id=c>1 < 2 <3</P><hr>4', ["1 < 2 <3", "4"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div>e", list("abcde")),
        (f"&#{'9' * 5000};&#xD800;", ["\ufffd\ufffd"]),
        ("kept<script>never closed", ["kept"]),
        ('kept<a href="never closed', ["kept"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=lambda value: str(value)[:20],
)
def test_read_page_parses_valid_and_malformed_html(source, blocks):
    assert [block.text for block in read_page(source)[1]] == blocks


@pytest.mark.usefixtures("either_size")
def test_learns_template_from_pages_on_same_host(spark):
    urls = [
        "https://one.example/a",
        "http://user@ONE.example:80?b",
        "//one.example#c",
    ] * 3
    pages = [(url, make_unmarked_page(page_id)) for page_id, url in enumerate(urls)]
    *same_host_texts, single_page_text, no_host_text = extract_texts(
        spark,
        [
            *pages,
            ("https://two.example/", make_unmarked_page(0)),
            (None, make_unmarked_page(0)),
        ],
    )
    assert same_host_texts == [
        f"Ingredients\n\n{generate_text(page_id)}" for page_id in range(len(urls))
    ]
    assert (
        single_page_text == no_host_text
        and generate_text("slogan", 30) in single_page_text
        and generate_text(0) in single_page_text
    )


def test_removes_boilerplate_that_varies_across_pages(spark):
    def make_page(page_id):
        def filler(name):
            return generate_text(f"{name}{page_id}", 80)

        return f"""<body class="has-sidebar"><header><h2>{filler("header")}</h2></header>
            <div id="cookieNotice">{filler("notice")}</div><div class="ad-slot">{filler("ad")}</div>
            <main><article><header><h1>Title {page_id}</h1></header>
            <p>{generate_text(page_id)} <a href="/more">A link</a>.<div hidden>{filler("hidden")}</div>
            <ul><li>First {page_id}<li>Second</ul><form>{filler("form")}</form></article>
            <section class="comments"><article>{filler("comment")}</article></section></main>
            <div><a href="/next">{filler("link")}</a></div><aside>{filler("aside")}</aside>
            <footer>{filler("footer")}</footer>"""

    actual = extract_texts(
        spark, [(f"https://s{n // 3}.example/", make_page(n)) for n in range(4)]
    )
    expected = [
        f"Title {n}\n\n{generate_text(n)} A link.\n\nFirst {n}\n\nSecond"
        for n in range(4)
    ]
    assert actual == expected


def test_removes_unlabeled_reader_comments(spark):
    layouts = [
        "<main><article>{story}</article><div><div>{first}</div><div>{second}</div></div></main>",
        "<article>{story}<article>{first}</article><article>{second}</article></article>",
        "<article>{story}</article><article>{first}</article><article>{second}</article>",
        '<div class="qa">{story}</div><div class="zk"><div>{first}</div><div>{second}</div></div>',
    ]

    def make_page(page_id, layout):
        first, second = (
            f"<b>Reader</b><p>{generate_text(f'{n}-{page_id}', 20)}</p>" for n in (1, 2)
        )
        article = f"<h1>Title {page_id}</h1><p>{generate_text(page_id, 90)}</p>"
        source = layout.format(story=article, first=first, second=second)
        return f"https://s{layouts.index(layout)}.example/", source

    actual = extract_texts(
        spark, [make_page(*indexed_layout) for indexed_layout in enumerate(layouts * 2)]
    )
    assert actual == [
        f"Title {n}\n\n{generate_text(n, 90)}" for n in range(2 * len(layouts))
    ]


def test_preserves_article_split_across_elements(spark):
    layouts = [
        "<main><h1>{}</h1><article><p>{}</article><article><p>{}</article></main>",
        '<div class="qa"><h1>{}</h1><p>{}</div><div class="ad">Buy</div><div class="qa">{}</div>',
        '<div class="qa"><h1>{}</h1><h2>{}</h2></div><div class="zk"><p>{}</div>',
        '<article><h1>{}</h1><p>{}<h2 id="related-work">{}</h2></article>',
        '<h1>{}</h1><div class="text has-sidebar tag-social"><p>{}<p>{}</div>',
    ]
    blocks = "Title", generate_text(0, 90), "The end"
    actual = extract_texts(
        spark, [(None, layout.format(*blocks)) for layout in layouts]
    )
    assert actual == ["\n\n".join(blocks)] * len(layouts)


def test_preserves_article_table_cells_repeated_across_pages(spark):
    layout = (
        '<article><h1>{}</h1><table><tr class="odd"><td>{}<td class="value">{}</table>'
    )
    articles = [
        (f"Title {page_id}", "Summary", generate_text(page_id)) for page_id in range(4)
    ]
    actual = extract_texts(
        spark, [("//one.example", layout.format(*blocks)) for blocks in articles]
    )
    assert actual == ["\n\n".join(blocks) for blocks in articles]


def test_preserves_articles_with_duplicates_or_misleading_wrapper(spark):
    duplicates = [
        f"<nav>Menu {n}</nav><div><p>{generate_text(0)}</div><!-- {n // 2} -->"
        for n in range(30)
    ]
    wrapped = f"<form><nav>Menu</nav><div><h1>Title</h1>{generate_text(1)}</div></form>"
    sources = [
        *duplicates,
        wrapped,
        "<nav>Only a menu</nav><footer>And a footer</footer>",
    ]
    actual = extract_texts(
        spark, [("https://one.example/", source) for source in sources]
    )
    assert actual == [*[generate_text(0)] * 30, f"Title\n\n{generate_text(1)}", ""]


def reference_ratings(sources):
    """Compute each page's ratings from a single in-memory style tree keyed by label path."""
    styles = defaultdict(list)
    text_counts = defaultdict(Counter)
    pages = []
    for elements, blocks in map(read_page, sources):
        paths = [()]
        for index, element in enumerate(elements[1:], 1):
            preceding_keys = [
                (previous.parent, previous.label) for previous in elements[:index]
            ]
            segment = element.label, preceding_keys.count(
                (element.parent, element.label)
            )
            paths.append((*paths[element.parent], segment))
        leaves = list(
            dict.fromkeys((paths[block.element], block.text) for block in blocks)
        )
        for path, element in zip(paths, elements):
            styles[path].append(tuple(element.style))
        for path, text in leaves:
            text_counts[path][text] += 1
        pages.append((paths, leaves))

    def rate_leaf(path, text):
        count = text_counts[path][text]
        n = len(styles[path])
        return 1 - count / n, 1 - math.log(count, n)

    def rate_element(path):
        if (n := len(styles[path])) == 1:
            return 1, 1
        sizes = {text: count * len(text) for text, count in text_counts[path].items()}
        content_score = sum(
            size * rate_leaf(path, text)[1] for text, size in sizes.items()
        )
        probabilities = [count / n for count in Counter(styles[path]).values()]
        style_entropy = -sum(p * math.log(p, n) for p in probabilities)
        return style_entropy, content_score / sum(sizes.values()) if sizes else 1

    def rate_block(leaf):
        return rate_leaf(*leaf) if text_counts[leaf[0]][leaf[1]] >= 5 else (1, 1)

    return [
        [*map(rate_element, paths), *map(rate_block, leaves)] for paths, leaves in pages
    ]


def test_ratings_match_reference_and_control_pruning_within_article(spark, monkeypatch):
    def make_page(n):
        notice = generate_text("notice", 20)
        box = f"<div>{generate_text(f'box{n == 0}', 30)}</div>"
        blockquote = f"<blockquote>{generate_text('quoted')}</blockquote>" * (
            n % 3 == 0
        )
        return f"<article><h1>Title {n}</h1><p>{generate_text(n)}</p>{blockquote}<p>{notice}</p>{box}</article>"

    rate_pages = style_tree._rate_pages
    captured = []
    sources = list(map(make_page, range(30)))
    monkeypatch.setattr(
        style_tree,
        "_rate_pages",
        lambda *args: captured.append(rate_pages(*args)) or captured[0],
    )
    texts = extract_texts(spark, [("//one.example", source) for source in sources])
    quotes = [f"\n\n{generate_text('quoted')}" * (n % 3 == 0) for n in range(30)]
    assert texts == [f"Title {n}\n\n{generate_text(n)}{quotes[n]}" for n in range(30)]

    expected_ratings = [
        bytes(round(255 * x) for pair in ratings for x in pair)
        for ratings in reference_ratings(sources)
    ]
    assert sorted(bytes(row.ratings) for row in captured[0].collect()) == sorted(
        expected_ratings
    )
    assert [
        style_tree._prune_page(*pair, 0.3) for pair in zip(sources, expected_ratings)
    ] == texts
    random_ratings = (
        random.Random(n).randbytes(len(ratings))
        for n, ratings in enumerate(expected_ratings)
    )
    randomly_pruned = [
        style_tree._prune_page(*pair, 0.3) for pair in zip(sources, random_ratings)
    ]
    assert sum(pruned == text for pruned, text in zip(randomly_pruned, texts)) < 5


def test_extracts_article_from_standalone_pages_with_misleading_markup(spark):
    comment = f"<div><b>Reader</b><p>{generate_text('comment', 200)}</p></div>"
    layouts = [
        '<article><h1>{}</h1><p>{}<section id="related-work"><p>{}</section></article>',
        '<article><h1>{}</h1><section id="social-history">{}</section><p class="share-price">{}',
        '<h1>{}</h1><div class="cookie-recipe"><p>{}<p>{}</div>',
        '<div class="sidebar-wrap"><article><h2>{}</h2><p>{}<p>{}</article></div>',
        '<div class="content-sidebar-wrap"><article><h1>{}</h1><p>{}<p>{}</article></div>{more}',
        "<form><nav>Menu</nav><h2>{}</h2><p>{}<p>{}</form>",
        '<div class="post"><header><h1>{}</h1></header><p>{}<p>{}</div>',
        '<article><h1>{}</h1><p>{}<p class="source"><a href="/">{}</a></article>',
        '<article><h1>{}</h1><p>{}<span class="ad">Buy <span>it</span> now</span><p>{}<i hidden>x',
        "<cookie-banner><p>We use cookies</p></cookie-banner><h1>{}</h1><p>{}<p>{}",
        '<div class="qa"><h1>{}</h1><p>{}<p>{}</div><div class="zk">{more}{more}</div>',
        '<div><h1>{}</h1><p>{}<p>{}</div><div id="comments"><h2>Replies</h2>{more}</div>',
        "<header><h1>Site</h1></header><p>{}<p>{}<p>{}<aside><h2>About</h2>{more}</aside>",
        "<div>" * 1000
        + "<nav>Menu</nav><article><h1>{}</h1><p>{}<p>{}</article><footer>End",
    ]
    blocks = "Title", generate_text(0, 90), "The end"
    actual = extract_texts(
        spark, [(None, layout.format(*blocks, more=comment)) for layout in layouts]
    )
    assert actual == ["\n\n".join(blocks)] * len(layouts)


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "medium_dir"])
def test_extracts_articles_from_sample_pages(spark, request, folder):
    def build_expected_row(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    folder = request.getfixturevalue(folder)
    expected = sorted(map(build_expected_row, read_rows(folder, "pages")))
    assert sorted(jobs.page_texts(spark, folder).collect()) == expected

    def strip_semantic_markup(page):
        tag_pattern = '(</?)(article|nav|footer|div class="ad")'
        return page["url"], re.sub(tag_pattern, r"\1div", page["html"])

    pages = read_rows(folder, "pages")
    texts = extract_texts(spark, map(strip_semantic_markup, pages))
    assert sum(
        text == build_expected_row(page)[2] for text, page in zip(texts, pages)
    ) >= 0.9 * len(pages)


def test_returns_one_row_per_edge_case_page(spark, odd_corpus):
    expected = [(page_id, generate_text(page_id)) for page_id in (0, 0, 1, 2, 3, 4)]
    expected += [
        (None, ""),
        (6, "Hostless"),
        (7, ""),
        (8, "<<"),
        (9, generate_text(103, 60_000)),
    ]
    actual = extract_main_text(
        spark.read.parquet(f"{odd_corpus}/pages.parquet")
    ).collect()
    assert Counter((row.page_id, row.text) for row in actual) == Counter(expected)
    assert {(row.page, row.row, row.ratings) for row in actual} == {("extra",) * 3}
