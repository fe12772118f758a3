"""Made-up pages with menus, adverts, comments and broken markup around an article."""

import itertools
import random
import time

import pytest

from riverbend.llm.main_text import FlowNetwork, extract_main_text, main_text, page_texts
from riverbend.llm.markup import attributes, tokens

LONG = "The old bridge was closed for repairs in spring, and the ferry took over until the first frost came."
ARTICLE = f"<h1>A bridge</h1><p>{LONG}</p><p>Then it reopened.</p>"
TEXT = f"A bridge\n{LONG}\nThen it reopened."


@pytest.mark.parametrize("page,text", [
    ("", ""),
    ("just text", "just text"),
    ("<p>short", "short"),
    ("<body><nav><a href=/>Home</a></nav><p>Hello.</p><footer>Imprint</footer>", "Hello."),
    (f"<header>Site</header><article>{ARTICLE}</article><aside>See also</aside>", TEXT),
    (f"<article><header><h1>A bridge</h1></header><p>{LONG}</p><p>Then it reopened.</p></article>", TEXT),
    (f"<article><h1>A bridge</h1><p>{LONG}</p><div class='ad'>{LONG} Buy!</div><p>Then it reopened.</p></article>", TEXT),
    (f"<div id=siteHeader>Logo</div><div class='main-content'>{ARTICLE}</div><div class=sidebar><p>{LONG}</p></div>", TEXT),
    (f"<main>{ARTICLE}<section id=comments><article class=comment><p>{LONG}</p></article></section></main>", TEXT),
    (f"<div>{ARTICLE}</div><div class='cookie-notice'><p>We use cookies. {LONG}</p><button>OK</button></div>", TEXT),
    (f"<form id=page><div class=content>{ARTICLE}</div></form>", TEXT),
    (f"<div>{ARTICLE}</div><form><label>Name</label><input name=n><select><option>A<option>B</select></form>", TEXT),
    (f"<div><a href=a>One</a> <a href=b>Two</a></div><div><a href=c>Three</a></div><div>{ARTICLE}</div>"
     "<p>&copy; 2024 Somebody</p>", TEXT),
    (f"<script>var a='<p>no</p>';</script><style>p{{}}</style><!-- <p>no</p> -->{ARTICLE}<script>x", TEXT),
    ("<p>a&amp;b &eacute;&#8364;&nbsp;c\n\t d<br>e<b>f</b>g &am</p>", "a&b é€ c d efg &am"),
    ("<ul><li>one<li>two</ul><table><tr><td>x<td>y</table>", "one\ntwo\nx\ny"),
    ("<p title='a > b'>kept</p><p title=\"open>also kept</p>", "kept\nalso kept"),
    ("<p>1 < 2 and 3 > 2</p>", "1 < 2 and 3 > 2"),
    ("<p hidden>secret</p><p>shown</p><div style='display: none'><p>gone</p></div>", "shown"),
    (f"<article>{ARTICLE}<p>See <a href=x>the list of all bridges</a></p></article>", TEXT + "\nSee the list of all bridges"),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_cut_is_the_cheapest_division():
    rng = random.Random(5)
    for _ in range(150):
        n = rng.randrange(1, 7)
        weights = [rng.randrange(-6, 7) for _ in range(n)]
        ties = [(a, b, rng.randrange(1, 5)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.6]

        def price(kept):
            wrong = sum(abs(w) for w, k in zip(weights, kept) if w > 0 and not k or w < 0 and k)
            return wrong + sum(c for a, b, c in ties if kept[a] != kept[b])

        network = FlowNetwork(weights)
        for a, b, capacity in ties:
            network.connect(a, b, capacity, capacity)
        divisions = list(itertools.product([False, True], repeat=n))
        least = min(map(price, divisions))
        found = network.source_side()
        assert price(found) == least
        assert sum(found) == max(sum(d) for d in divisions if price(d) == least)


@pytest.mark.parametrize("part", ["<", '<a "', "<a ", "<!--", "<svg>", "<div>x", "</a ", "<p a=\"'>", "<ul><li><a>y",
                                  "<div><nav>menu</nav><p>text</p></div>"])
def test_time_grows_with_length_only(part):
    start = time.monotonic()
    main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 30


def test_tokens_and_attributes():
    assert list(tokens("<P Class='a b' ID=x>t&lt;</p><TITLE><b></title>")) == [
        ("start", "p", " Class='a b' ID=x"), ("text", "t<", ""), ("end", "p", ""), ("start", "title", ""),
        ("raw", "<b>", ""), ("end", "title", "")]
    assert attributes(" Class='a b' ID=x hidden id=y") == {"class": "a b", "id": "x", "hidden": ""}


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, None, "a"), (2, "", None), (None, f"<article>{ARTICLE}</article>", "b"), (3, "<p>x", "c"), (3, "<p>x", "c")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "text"]
    assert sorted(result.collect(), key=str) == sorted([(1, ""), (2, ""), (None, TEXT), (3, "x"), (3, "x")], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_every_page_of_the_table(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    result = page_texts(spark, odd)
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    assert result.count() == pages.count()
    assert result.filter("text is null or n_chars <> length(text)").count() == 0
