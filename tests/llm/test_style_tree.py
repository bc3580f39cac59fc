import random
import re
import string
from collections import defaultdict
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumpulse.llm import plans
from forumpulse.llm.dom import Page
from forumpulse.llm.pruning import NodeImportance, main_text
from forumpulse.llm.style_tree import extract_main_text
from tests.llm.corpus import read_sample_rows, make_dataframe, to_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = [
    " ",
    *"< > </ / = \" ' <!-- --> & p div li a nav article svg script class ad x".split(),
]


def extract_single_page_text(html: str) -> str:
    """Extract the main text of a page, treating it as the only page on its site."""
    return main_text(Page(html), defaultdict(NodeImportance), 0.5, True)


def generate_sentence(*seed: object, words: int = 12) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(words)
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just\n text &amp;lt; &#233;&nbsp;1 < 2", "just text &lt; é 1 < 2"),
        ("<P>a<B>b</B><br>c<p>d<ul><li>e<li>f</ul>g<hr>h", "ab c\nd\ne\nf\ng\nh"),
        (
            "<title>t</title><script>x='</p><p>'</script ><style>p{}</style><p title='>'>a<!-- <p>b -->c<!-- d",
            "ac",
        ),
        (
            "<header>h</header><nav>n</nav><div class='top adSlot'>x</div><p>a</p><aside>s</aside><footer>f",
            "a",
        ),
        (
            "<p>out</p><article><header><h1>T</h1></header><p>a<form>f</form><div id=comments><article>c",
            "T\na",
        ),
        (
            "<form><div class=has-sidebar><main><p>a <button>b</button><span hidden><span>x</span>y</span>c",
            "a c",
        ),
        (
            "<main><article>the long story</article><article>teaser</article></main>",
            "the long story",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td><a href=x>c</a></table></div></article>z",
            "a\nb\nc",
        ),
        ("<nav>menu</nav><article></article><footer>f</footer>", ""),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="endless reference"),
        pytest.param("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep", id="deep"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_single_page_text("".join(fragments)).splitlines()
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(plans.page_texts(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize("trust_markup", [False, True])
def test_style_tree_removes_boilerplate_without_semantic_markup(
    spark, nothing_is_small, trust_markup
):
    legal_notice = generate_sentence("legal", words=200)
    sign_off = "Thanks for reading"
    pages, expected = [], {}
    for page_id in range(12):
        blocks = [generate_sentence(page_id, i) for i in range(2 + page_id % 3)] + [
            sign_off
        ]
        article = f"<h1>{blocks[0]}</h1><div>Tell a friend</div>" + "".join(
            f"<p>{block}" for block in blocks[1:]
        )
        links = "".join(
            f"<li><a href=x>{generate_sentence(page_id, 'link', i)}</a>"
            for i in range(3)
        )
        html = f"<div>Visitor {page_id}</div><div><div>{article}</div><div><ul>{links}</ul></div></div><div><p>{legal_notice}</div>"
        pages.append(
            (
                page_id,
                f"http{'s' * (page_id % 2)}://{'Aa'[page_id % 2]}.example:80/{page_id}",
                html,
            )
        )
        expected[page_id] = "\n".join(blocks)
    # Boilerplate is detected per host, so the same text at the same DOM position on another host is content.
    pages.append(
        (50, "http://b.example/", f"<div></div><div></div><div><p>{legal_notice}</div>")
    )
    result_df = extract_main_text(
        make_dataframe(spark, pages, PAGE_SCHEMA), trust_markup=trust_markup
    )
    assert dict(result_df["page_id", "text"].collect()) == {
        **expected,
        50: legal_notice,
    }


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{}</h1><p>{}</p><div itemprop=articleBody>{}</div><div itemprop=articleBody>{}</div></article>",
        "<main><h1>{}</h1><p>{}</p><article>{}</article><section>{}</section><article>teaser</article></main>",
        "<div><h2>{}</h2>{}<section><p>{}</section></div><section><p>{}</section>",
    ],
)
def test_keeps_important_blocks_adjacent_to_body(layout):
    blocks = [
        generate_sentence("title"),
        generate_sentence("lead"),
        generate_sentence("body", words=300),
        generate_sentence("end"),
    ]
    assert extract_single_page_text(layout.format(*blocks)) == "\n".join(blocks)


def test_removes_boilerplate_adjacent_to_body():
    lead = generate_sentence("lead")
    body = generate_sentence("body", words=300)
    page = Page(
        f"Welcome<h3>Welcome</h3><p>{lead}<div><p>{body}</div><div>Welcome</div>"
    )
    boilerplate_importance = {
        block.element.node: NodeImportance(1, 0, 0)
        for block in page.blocks
        if block.text == "Welcome"
    }
    assert (
        main_text(page, defaultdict(NodeImportance, boilerplate_importance), 0.5, True)
        == f"{lead}\n{body}"
    )


def test_handles_edge_case_pages(spark):
    duplicate_html = "<div><h1>Same</h1><p>on every page 🙂</div><nav>menu</nav>"
    long_text = generate_sentence("long", words=50_000)
    rows = [
        (1, None, None, ""),
        (None, "", "", ""),
        (2, "no url", f"<p>{long_text}", long_text),
        (None, None, "<p>x", "x"),
    ]
    rows += [
        (page_id, "http://copies.example/", duplicate_html, "Same\non every page 🙂")
        for page_id in (3, 3, 4, 5)
    ]
    pages_df = make_dataframe(spark, rows, f"{PAGE_SCHEMA}, text string").selectExpr(
        "*", "1 AS page", "2 AS site", "3 AS nodes"
    )
    assert to_sorted_tuples(extract_main_text(pages_df)) == to_sorted_tuples(
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
