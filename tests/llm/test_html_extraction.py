"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import random
import re

import pytest

from hazeline.llm import queries
from hazeline.llm.html_extraction import (
    MAX_BROADCAST_NODES,
    extract_main_text,
    build_style_trees,
)
from hazeline.llm.page_tree import Page
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpora import generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_texts(rows, **options):
    result = extract_main_text(
        with_conflicting_columns(make_df(PAGES_SCHEMA, *rows)), **options
    )
    return [text for _, text in collect_sorted_tuples(result, "page_id", "text")]


def get_article_text(page):
    return " ".join(
        html.unescape(
            re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
        ).split()
    )


def make_site_without_semantic_markup(host, first_id, n_pages):
    """Yield (page row, expected article text) pairs for pages with no semantic tags or class names."""
    rng = random.Random(first_id)
    tagline = generate_prose(rng, 30)
    footer = generate_prose(rng, 120)
    teasers = [generate_prose(rng, 20) for _ in range(2)]
    for page_id in range(first_id, first_id + n_pages):
        title = generate_prose(rng, 5)
        paragraphs = [generate_prose(rng, 40) for _ in range(rng.randint(1, 4))] + [
            "A line that all share."
        ]
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        page = (
            f"<div><div>{tagline}</div><div>No. {page_id}</div></div><ul><li><a href=/x>{generate_prose(rng, 9)}</a></ul>"
            f"<div id=a{page_id}><h1>{title}</h1>{body}<div class=b>Tell a friend</div></div>"
            f"<div>{rng.choice(teasers)}</div><div>{footer}</div>"
        )
        url = f"https://{rng.choice([host, host.upper()])}:80/{page_id}"
        yield (page_id, url, page), " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    "max_broadcast_nodes",
    [MAX_BROADCAST_NODES, 0],
    ids=["broadcast trees", "joined trees"],
)
def test_style_trees_remove_site_boilerplate_without_markup_hints(max_broadcast_nodes):
    rows, articles = zip(
        *make_site_without_semantic_markup("a.example", 0, 40),
        *make_site_without_semantic_markup("b.example", 100, 12),
    )
    edge_case_rows = [
        (200, None, "<p>no site"),
        (200, None, "<p>no site"),
        (201, "https://a.example/", None),
    ]
    actual = extract_texts(
        [*rows, *edge_case_rows],
        use_markup=False,
        max_broadcast_nodes=max_broadcast_nodes,
    )
    assert actual == [*articles, "no site", "no site", ""]


def test_node_importances_match_documented_entropies():
    bodies = [
        f"<div>same</div><div>own {n}{'<p></p>' * n}</div><div>half {n % 2}</div>"
        for n in range(4)
    ]
    trees = build_style_trees(
        make_df(
            PAGES_SCHEMA,
            *((n, "http://a.example", body) for n, body in enumerate(bodies)),
        )
    )
    importances = {
        node: scores
        for node, *scores in collect_sorted_tuples(
            trees, "node", "presentation", "content"
        )
    }
    assert [importances[node.id] for node in Page(bodies[0], "a.example").nodes] == [
        [0, 0],
        [0, 0],
        [1, 1],
        [0, 0.5],
    ]


def test_sample_extraction_is_exact_and_tree_only_mode_keeps_all_article_text(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    pages = queries.read_table(spark, data_dir, "pages")
    expected = []
    for page_id, url, page in collect_sorted_tuples(pages):
        text = get_article_text(page)
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.page_articles(spark, data_dir)) == expected
    tree_only_rows = collect_sorted_tuples(
        extract_main_text(pages, use_markup=False), "page_id", "url", "text"
    )
    # The sample's ads and footers rarely repeat within a host, so style trees alone can't detect them as boilerplate.
    assert all(
        expected_row[2] in actual_row[2]
        for actual_row, expected_row in zip(tree_only_rows, expected, strict=True)
    )


def test_extracts_sample_articles_without_semantic_tags_or_classes(spark, data_root):
    rows = collect_sorted_tuples(
        queries.read_table(spark, str(data_root / "sf0.01"), "pages")
    )
    layout_tag_pattern = re.compile(
        r"<(/?)(?:article|aside|div|footer|header|nav)\b.*?>"
    )
    plain_rows = [
        (page_id, url, layout_tag_pattern.sub(r"<\1div>", page))
        for page_id, url, page in rows
    ]
    text_pairs = [
        (actual, get_article_text(page))
        for actual, (_, _, page) in zip(extract_texts(plain_rows), rows, strict=True)
    ]
    assert all(expected in actual for actual, expected in text_pairs)
    # On a host with a few short articles, a footer that never repeats is indistinguishable from an article paragraph.
    assert sum(actual == expected for actual, expected in text_pairs) > 0.9 * len(rows)


def test_handles_single_pages_duplicates_and_malformed_html():
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain &amp;amp; simple &#x41;&#66; &eacute; 1 < 2 &bogus; &#"
        + "9" * 5000
        + ";": ("plain &amp; simple AB é 1 < 2 &bogus; �"),
        "<P>in<B>li</b>ne<br>break\n\t<p title='a > b'>next</div></p></p>": "inline break next",
        "<title>t</title><script>a = '</p><p>x'</script><style>p{}</style><!-- <p>y -->text<script>cut": "text",
        "<header>Site</header><div class='cookie-notice'>Accept</div><main><article><header><h1>Title</h1></header>"
        "<p>One <a href=x>link</a>.<span class=ad>Buy <span>it</span> now</span><ul><li>a<li>b</ul>"
        "<table><tr><td>c<td>d</table><form><input>Send</form></article>"
        "<section id=comments><article><p>First!</article></section></main><aside>More</aside>"
        "<div>Unmarked</div><footer>Legal</footer>": "Title One link. a b c d",
        "<form><div class='has-sidebar'><h1>Wrapped</h1><p>in a form<p hidden>unseen</div></form>": "Wrapped in a form",
        "<div class=x>Before</div><div class=y><h1>Title</h1>The longer part</div><div class=y>goes on</div>"
        "<div class=z>A reader</div>": "Title The longer part goes on",
        "<div>Ad</div><div><h1>Title</h1>The first and longer part</div><div>goes on</div>": (
            "Title The first and longer part goes on"
        ),
        "<main><article><h1>Own</h1></article><div><article>A reader's long reply</article></div></main>": "Own",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p>long text" * 50_000: " ".join(["long text"] * 50_000),
        "open" + '<a href="' * 50_000: "open",
    }
    rows = [
        (n, [None, "not a url", f"http://site{n}.example"][n % 3], page)
        for n, page in enumerate(cases)
    ]
    duplicates = [
        (50, "http://copies.example", "<nav>menu</nav><div><p>The same article.</div>")
    ] * 3
    assert extract_texts(rows + duplicates) == [
        *cases.values(),
        *["The same article."] * 3,
    ]


def test_empty_input_returns_no_rows():
    assert extract_texts([]) == []
