"""Main text of small pages, all of them made up for these tests."""

import pytest

from costindex.llm.html_text import extract_main_text, main_text

RUNNING = "It is the main text of the page and it was not marked as such by the site. " * 3


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        # names count as a whole
        ('<article><p>Rates.</p><p class="share-prices">Shares fell.</p></article>', ["Rates.", "Shares fell."]),
        ('<article><section id="social-policy"><p>Rents.</p></section></article>', ["Rents."]),
        ('<article><p>Rates.</p><div class="shareButtons">Post it</div><p id="ad-slot-3">Buy</p></article>', ["Rates."]),
        # parts of a sentence that aren't text go, and the sentence stays one block
        ('<article><p>One <span class="ad">Buy</span> two <i hidden>x</i>three<script>f()</script>.</p></article>', ["One two three."]),
        ('<article><p>One <span class="ad">Buy<p>Two</article>', ["One", "Two"]),
        # inside an article, stop words tell a linked sentence from a bar of links
        (
            "<article><p>Rents rose.</p><div><a>Money</a> <a>Markets</a> <a>Housing</a></div>"
            "<div><a>This is</a> <a>the story</a> <a>of the year</a></div></article>",
            ["Rents rose.", "This is the story of the year"],
        ),
        # linked headlines follow the text next to them
        ("<article><h1><a href=x>Title</a></h1><p>Rents rose.</p></article>", ["Title", "Rents rose."]),
        # teasers marked as articles don't hide the running text
        (f"<article><a>Teaser</a></article><div><p>{RUNNING}</p></div>", [RUNNING.strip()]),
        ('<form><div class="content has-sidebar"><article><p>Rents rose.</p></article></div></form>', ["Rents rose."]),
        (None, []),
        ("", []),
        ("<nav><a>Home</a></nav>", []),
        ("</p></div>&amp;", ["&"]),
    ],
)
def test_main_text(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


def test_long_pages_keep_every_block():
    blocks = [f"Paragraph {k} é 😀" for k in range(20_000)]
    html = "<article>" + "".join(f"<p><b>{b}" for b in blocks) + "</article>"
    assert main_text(html) == "\n\n".join(blocks)


def test_tables_with_nulls_repeated_rows_and_clashing_names(spark):
    rows = [(1, "<p>A &lt; 😀</p>", "old"), (1, "<p>A &lt; 😀</p>", "old"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages).select("page_id", "text", "n_chars").collect()
    assert sorted(map(tuple, found), key=str) == [(1, "A < 😀", 5), (1, "A < 😀", 5), (None, "", 0)]
    assert extract_main_text(pages.limit(0)).collect() == []
