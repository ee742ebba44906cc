"""Main text of pages made up for the test, from sites with and without telling markup."""

import tracemalloc

from shiftlens.llm.site_style_tree import _main_text, with_main_text


def texts(spark, pages):
    schema = "page_id long, url string, html string, text int"
    return {row.page_id: row.text for row in with_main_text(spark.createDataFrame(pages, schema)).collect()}


def test_article_without_furniture(spark):
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>"
        "<div class='ad box'>Buy</div><article><header><h1>Head&nbsp;line</h1></header><p>One <b>bo</b>ld\n\t&amp; more<br>line"
        "<p>Two &lt;x&gt;<script>var a='</p>'</script><aside>Side</aside><form>Mail</form><!-- <p>no</p> --><ul><li>Item</li></ul>"
        "<section id='comments'><p>First!</p></section></article><footer>&copy; Us</footer></body>"
    )
    expected = "Head line\nOne bold & more line\nTwo <x>\nItem"
    cut = html[: html.index("<aside>") + 4]
    rows = [(1, "http://a.example/x", html, 5), (2, None, html, None), (3, "", None, 1), (4, "x", "", 1), (5, "//b/c", cut, 1)]
    rows += [(6, "http://a.example/y", "just text", 1), (7, "http://a.example/", "<nav>only</nav>", 1)]
    assert texts(spark, rows) == {1: expected, 2: expected, 3: "", 4: "", 5: "Head line\nOne bold & more line\nTwo <x>", 6: "just text", 7: ""}
    assert texts(spark, [row for row in rows if row[0] > 9]) == {}


def test_branches_alike_on_most_pages_go(spark):
    page = "<body><div class=t>Shop and save {}</div><div class=x><p>Story {} goes here</p><div class=y>Follow us</div></div></body>"
    rows = [(i, "https://u@News.example:80/1", page.format(i // 20, i), 0) for i in range(40)]
    rows += [(100 + i, "https://copies.example/", page.format(0, 0), 0) for i in range(40)]
    found = texts(spark, rows)
    assert {i: found[i] for i in range(40)} == {i: f"Story {i} goes here" for i in range(40)}
    # Forty copies of one page say nothing about what the site repeats.
    assert {found[100 + i] for i in range(40)} == {"Shop and save 0\nStory 0 goes here\nFollow us"}


def test_two_pages_are_enough_and_articles_lose_repeated_branches(spark):
    page = "<main><h1>Story {0}</h1><p>Same first line</p><div class=q>Read {0}</div><div class=y>Follow us</div></main><div>Jobs</div>"
    found = texts(spark, [(i, "https://small.example/", page.format(i), 0) for i in range(2)] + [(9, "https://one.example/", page.format(9), 0)])
    assert found == {**{i: f"Story {i}\nSame first line\nRead {i}" for i in range(2)}, 9: "Story 9\nSame first line\nRead 9\nFollow us"}


def test_memory_grows_with_the_depth_of_a_page_not_its_square():
    html = "<div class=layer>" * 50_000 + "<p>Inside</p>"
    tracemalloc.start()
    assert _main_text(html, []) == "Inside"
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
