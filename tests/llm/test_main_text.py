"""Main texts of small pages, made up for the tests."""

from __future__ import annotations

import time

import pytest

from deliverylens.llm.main_text import extract_main_text, main_text

TEXT = "It rained for days, and the river, which had been low all summer, came up over the road."
MORE = "By the weekend, the water had gone, but the mud, the smell, and the flies stayed on."
ARTICLE = f"{TEXT}\n{MORE}"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (f"<body><nav><a href='/'>Home</a></nav><article><p>{TEXT}</p><p>{MORE}</p></article><footer>(c)</footer></body>", ARTICLE),
        (f"<div id=menu><a>One</a><a>Two</a></div><div class=text><p>{TEXT}</p><p>{MORE}</p></div><div class=comments><p>{TEXT}</p></div>", ARTICLE),
        (f"<article><section><p>{TEXT}</p></section><section><p>{MORE}</p></section></article>", ARTICLE),
        (f"<main><h1>Rain</h1><p>{TEXT}</p><aside>See also</aside><p>{MORE}</p><form><p>Sign up</p></form></main>", f"Rain\n{ARTICLE}"),
        (f"<article><header><h1>Rain</h1><p>By Ann</p></header><p>{TEXT}</p></article>", f"Rain\n{TEXT}"),
        (f"<div class='page with-sidebar'><div class=sidebar><p>{MORE}</p></div><article><p>{TEXT}</p></article></div>", TEXT),
        ("<article><p>Tom &amp; <b>Jerry</b>&nbsp;&#8212;\n  a <i>film</i><br>of 1940</article>", "Tom & Jerry — a film of 1940"),
        (f"<article><p><b>{TEXT}<br><p>{MORE}", ARTICLE),
        ("<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>", "one\ntwo\na\nb"),
        ("<article><script>if (a < b) '</p>'</script><style>p{}</style><!-- no --><p>yes</p></article>", "yes"),
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_page(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (f"<article><p>{TEXT}</p><section id=search-trees><h2 id=related-work>Work</h2><p>{MORE}</p></section></article>", f"{TEXT}\nWork\n{MORE}"),
        (f"<article><p class=notice>{TEXT}</p><h2 id=comments>Mud</h2><p>{MORE}</p></article>", f"{TEXT}\nMud\n{MORE}"),
        (f"<article><div class='elementor-widget-container'><p>{TEXT}</p><p>{MORE}</p></div></article>", ARTICLE),
        (f"<div class='page no-sidebar'><div class=post><p>{TEXT}</p><p>{MORE}</p></div></div>", ARTICLE),
        (f"<div class='page widget'><div class=post><p>{TEXT}</p><p>{MORE}</p></div><div class=sidebar>Buy</div></div>", ARTICLE),
        (f"<article><div class=widget><p>{TEXT}</p><p>{MORE}</p></div><div class=cookie-banner>Buy</div></article>", ARTICLE),
        (f"<div class=post><p>{TEXT}</p></div><div class=comments>{f'<p>{MORE}</p>' * 9}</div>", TEXT),
        (f"<div class=sidebar>{f'<p>{MORE}</p>' * 9}</div><article><p>{TEXT}</p></article>", TEXT),
    ],
)
def test_names_of_asides(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (f"<form><input><nav>Home</nav><article><p>{TEXT}</p><p>{MORE}</p></article><button>Go</button></form>", ARTICLE),
        (f"<form><label>Find</label><input><div><p>{TEXT}</p><p>{MORE}</p></div><select><option>One</select></form>", ARTICLE),
        (f"<form><fieldset><div><p>{TEXT}</p><p>{MORE}</p></div></fieldset><fieldset>Sign up</fieldset></form>", ARTICLE),
        (f"<main><form><div><p>{TEXT}</p><p>{MORE}</p></div></form></main>", ARTICLE),
        (f"<div><p>{TEXT}</p><form><p>Sign up</p></form><p>{MORE}</p></div>", ARTICLE),
    ],
)
def test_forms(html, expected):
    assert main_text(html) == expected


LONG = "\n".join([" ".join([TEXT] * 5)] * 10)
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LONG.split("\n"))
MENU = "<ul>\n        <li>\n            <a href='/'>Home</a>\n        </li>\n    </ul>"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (f"<div><div>{PARAGRAPHS}</div><div><p>{MORE}</p></div></div>", f"{LONG}\n{MORE}"),
        (f"<div><div>{PARAGRAPHS}</div>So <i>it</i> <a href='/'>was</a>.<div><p>{MORE}</p></div></div>", f"{LONG}\nSo it was.\n{MORE}"),
        (f"<div><div><h2>Rain</h2><div>{PARAGRAPHS}</div></div><div><h2>Mud</h2><div><p>{MORE}</p></div></div></div>", f"Rain\n{LONG}\nMud\n{MORE}"),
        (f"<div>{MENU}<a>One</a> | <a>Two</a><div>{PARAGRAPHS}</div><div class=sidebar>{MORE}</div></div><div>{MENU}</div>", LONG),
    ],
)
def test_text_beside_the_longest(html, expected):
    assert main_text(html) == expected


def test_text_hidden_from_screen_readers_only_stays():
    assert main_text(f"<p>E = <span aria-hidden='true'>mc2</span> holds. {TEXT}</p>") == f"E = mc2 holds. {TEXT}"


def test_stray_end_tags_take_time_in_proportion():
    def seconds(size: int) -> float:
        page = f"<p>{TEXT}</p>" + "<font>" * size + "</p></b>" * size
        start = time.process_time()
        main_text(page)
        return time.process_time() - start

    seconds(2000)
    assert seconds(40_000) < 8 * seconds(10_000) + 0.1


def test_deep_and_long_pages():
    assert main_text("<div>" * 5000 + TEXT) == TEXT
    assert main_text("<article>" + f"<p>{TEXT}</p>" * 5000) == "\n".join([TEXT] * 5000)


def test_rows(spark):
    pages = [(1, "u", f"<p>{TEXT}</p>", "x"), (1, "u", f"<p>{TEXT}</p>", "x"), (None, None, None, None)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, [(1, "u", TEXT)] * 2 + [(None, None, "")]))
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
