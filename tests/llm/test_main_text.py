import html
import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymap.llm import jobs
from tallymap.llm.main_text import composite_density, extract_main_text, main_text
from tests.expectations import assert_same_rows, rows
from tests.llm.samples import generate_text, stored, with_clashing_columns

# All test pages are synthetic.
ONE, TWO, THREE = (generate_text(n, 60) for n in range(3))
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
TEXT = f"{ONE} {TWO} {THREE}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader</b><p>{generate_text(-n, 90)}</p></div>" for n in range(1, 9)
)
MALFORMED_HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <tr> <nav> <h1> <br/> <svg> <![ <!-- <? < > & &#0; é"
PAGES = {
    "unlabelled divisions": (
        f"<div>{LINKS}</div><div>{BODY}</div><div>All rights <a>reserved</a></div>",
        TEXT,
    ),
    "unlabelled notice": (
        f"<div>{generate_text(9, 15)}</div><div><div>{BODY}</div><div>{LINKS}</div></div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{ONE}<br>{TWO}<br><br>{THREE}</table>",
        TEXT,
    ),
    "longer comments": (
        f'<div>{BODY}</div><div id="readerComments">{COMMENTS}</div>',
        TEXT,
    ),
    "short article": (
        f"<div><div><h1>Title</h1><p>{ONE}</p></div><div>{TWO} <a>More</a></div><div>{THREE} <a>OK</a></div></div>",
        f"Title {ONE}",
    ),
    "unlabelled thread": (
        f"<div>{BODY}<div>{f'<div><a>reader</a><p>{generate_text(9, 20)}</p></div>' * 3}</div></div>",
        TEXT,
    ),
    "title beside the body": (
        f"{LINKS}<div><h1>Title</h1><div>{BODY}</div></div>",
        f"Title {TEXT}",
    ),
    "sections": (
        f"{LINKS}<div><section>{BODY}</section><section><p>End.</p></section></div>",
        f"{TEXT} End.",
    ),
    "furniture inside": (
        f"<header>Site</header><article><header><h1>Title</h1></header><div><p>{ONE}</p><aside>{THREE}</aside>"
        f'<div class="ad-slot">Buy</div><p>{TWO}</p>{LINKS}<form>Join<input></form><p hidden>x</p></div></article>',
        f"Title {ONE} {TWO}",
    ),
    "wrapped in a form": (
        f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
        f"Title {TEXT}",
    ),
    "a state in the class": (
        f'<div class="post comments-open">{BODY}</div><div>All rights reserved</div>',
        TEXT,
    ),
    "wrapper named after the sidebar": (
        f'<a href="#a">Skip</a><div class="content-sidebar-wrap"><main><article>{BODY}</article></main>'
        f'<div class="sidebar">{ONE}</div></div>',
        TEXT,
    ),
    "body in widgets": (
        f'<article><h1>Title</h1><div class="page-widget-container">{BODY}</div><div class="share">Tell others</div>'
        '<div class="page-widget-container"><p>End.</p></div></article>',
        f"Title {TEXT} End.",
    ),
    "topics that sound like furniture": (
        f'<article><p>{ONE}</p><section id="related-work"><h2>Work</h2><p>{TWO}</p></section>'
        f'<div class="ad-billboard">Buy</div><section id="social-history"><p>{THREE}</p></section></article>',
        f"{ONE} Work {TWO} {THREE}",
    ),
    "form and lesser title": (
        f"<form><div>{LINKS}</div><div><h2>Title</h2>{BODY}</div></form>",
        f"Title {TEXT}",
    ),
    "unlabelled comments": (f"<div>{BODY}</div><div>{COMMENTS}</div>", TEXT),
    "comments without a wrapper": (f"<div>{BODY}{COMMENTS}</div>", TEXT),
    "teaser": (
        f"<div>{BODY}</div><article><p>{generate_text(9, 60)}</p></article>",
        TEXT,
    ),
    "loose lead": (
        f"<article>Lead <div>{BODY}</div><p>End.</p></article>",
        f"Lead {TEXT} End.",
    ),
    "only an advert": (
        f'<div class="ad">{generate_text(9, 15)}</div><article></article>',
        "",
    ),
    "tie": (
        "".join(
            f'<div id="{name}"><p>{name[0] * 300}</p></div>'
            for name in ("sidebar", "widget")
        ),
        "s" * 300,
    ),
    "describing class": (
        f'<div class="page has-sidebar">{BODY}</div><div class="sidebar">{ONE}</div>',
        TEXT,
    ),
    "short blocks and links": (
        "<article><p>a<b>b</b> <a href=x>c</a></p><ul><li>d<li>e</ul><p><a>f</a></p></article>",
        "ab c d e f",
    ),
    "references and space": (
        "<p>\n a&amp;b&nbsp;&lt;i&gt;\t&#233;&#x1F642; &amp;amp; </p>",
        "a&b <i> é🙂 &amp;",
    ),
    "scripts": (
        '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
        "yes",
    ),
    "plain text": ("no markup, 1 < 2", "no markup, 1 < 2"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{ONE}</footer>", ""),
    "deep": ("<div>" * 20_000 + BODY, TEXT),
    "long": (f"<nav>{LINKS}</nav><div>{BODY * 1000}</div>", " ".join([TEXT] * 1000)),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_layout(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_density_distinguishes_article_from_short_lines(monkeypatch):
    page = f"<div>{'<p>Open daily</p>' * 12}</div><div>{BODY}</div>"
    assert main_text(page) == TEXT
    monkeypatch.setattr("tallymap.llm.main_text.composite_density", lambda *counts: 1.0)
    assert main_text(page) != TEXT


def generate_html_tree(rng, depth):
    """``(tag, children)`` of unlabelled divisions, paragraphs and long lists of links."""
    kind = rng.random()
    if depth and kind < 0.45:
        return "div", [
            generate_html_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))
        ]
    if kind < 0.8:
        return "p", [
            generate_text(rng.random(), rng.randint(20, 90)),
            *[("a", ["more"])] * rng.randint(0, 2),
        ]
    return "ul", [
        ("li", [("a", [generate_text(rng.random(), 6)])])
        for _ in range(rng.randint(4, 9))
    ]


def reference_main_text(body):
    def get_children(node):
        return [child for child in node[1] if not isinstance(child, str)]

    def get_counts(node):
        """Count the characters, tags, link characters and link tags below the node."""
        child_counts = [
            (n, tags + 1, links, a + (c[0] == "a"))
            for c in get_children(node)
            for n, tags, links, a in [get_counts(c)]
        ]
        direct_chars = sum(len(child) for child in node[1] if isinstance(child, str))
        chars, tags, link_chars, link_tags = map(
            sum, zip((direct_chars, 0, 0, 0), *child_counts)
        )
        return chars, tags, chars if node[0] == "a" else link_chars, link_tags

    def get_density(node):
        return composite_density(*get_counts(node), link_ratio)

    def get_div_paths(path):
        return [
            path,
            *(
                extended
                for child in get_children(path[-1])
                if child[0] == "div"
                for extended in get_div_paths([*path, child])
            ),
        ]

    def extract_text(node):
        if isinstance(node, str):
            return node
        chars, _, link_chars, _ = get_counts(node)
        is_boilerplate = (
            node[0] in ("div", "ul")
            and node is not main_node
            and 4 * link_chars > 3 * chars
            and get_density(node) < threshold
        )
        return (
            ""
            if is_boilerplate
            else "".join(map(extract_text, node[1])).join(
                ["" if node[0] == "a" else " "] * 2
            )
        )

    def extract_article(node, parent):
        link_tag_ratios = [
            get_counts(n)[3] / max(get_counts(n)[1], 1) for n in (node, main_node)
        ]
        direct_density = composite_density(
            sum(len(c) for c in node[1] if isinstance(c, str)), 0, 0, 0, link_ratio
        )
        is_large = 2 * sum(map(get_density, get_children(node)), direct_density) >= sum(
            map(get_density, get_children(main_node))
        )
        is_content = (
            is_large
            and link_tag_ratios[0] <= link_tag_ratios[1] + 0.15
            or parent is path[-2]
            and node[0] != "div"
        )
        if (
            node is main_node
            or get_density(node) >= threshold
            and is_content
            and all(node is not ancestor for ancestor in path)
        ):
            return extract_text(node)
        return (
            " ".join(extract_article(child, node) for child in get_children(node))
            if get_density(node) >= threshold
            else ""
        )

    link_ratio = max(get_counts(body)[2] / get_counts(body)[0], 0.05)
    path = max(
        get_div_paths([None, body]),
        key=lambda path: sum(map(get_density, get_children(path[-1]))),
    )
    main_node = path[-1]
    threshold = min(map(get_density, path[1:]))
    return " ".join(extract_article(body, None).split())


def test_matches_recursive_reference_on_random_pages():
    def render_html(node):
        return (
            node
            if isinstance(node, str)
            else f"<{node[0]}>{''.join(map(render_html, node[1]))}</{node[0]}>"
        )

    for rng in map(random.Random, range(150)):
        body = "body", [generate_html_tree(rng, 3) for _ in range(4)]
        assert main_text(render_html(body)) == reference_main_text(body)


def test_density_decreases_with_tags_and_links():
    baseline = composite_density(400, 4, 0, 0, 0.1)
    assert baseline == pytest.approx(
        100 * math.log(1600) / math.log(math.log(40 + math.e))
    )
    assert (
        baseline
        > composite_density(400, 40, 0, 0, 0.1)
        > composite_density(400, 40, 300, 20, 0.1)
        > 0
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS.split())))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_job_extracts_each_article(spark, data_dir):
    expected = []
    for page in stored(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(rows(jobs.extract_articles(spark, data_dir)), expected)


def test_edge_case_rows(spark):
    table = pa.table(
        {
            "page_id": [1, None, 3, 3],
            "html": [None, "", "<p>a", "<p>a"],
            "text": ["earlier"] * 4,
        }
    )
    result_df = extract_main_text(with_clashing_columns(spark, table))
    assert_same_rows(
        rows(result_df.select("page_id", "text")),
        [(1, ""), (None, ""), (3, "a"), (3, "a")],
    )
    assert rows(extract_main_text(with_clashing_columns(spark, table[:0]))) == []
