"""Main text from markup, and from differences between neighbouring pages. All pages are made up for the tests."""

import random
import time

from tripmart.llm import pages as P

SCHEMA = "page_id long, url string, html string"


def _texts(spark, rows, **how):
    return {r.page_id: r.text for r in P.main_texts(spark.createDataFrame(rows, SCHEMA), **how).collect()}


def test_article_without_its_surroundings(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>var t="</p><article>x";</script></head><body>
    <nav><ul><li>Menu</li></ul></nav><!-- <p>gone</p> --><div class="ad">Buy</div><div>outside</div>
    <article class="post"><header>Site</header><h1>A &amp; B</h1><p><b>One</b>two &lt;x&gt;<br>three\n  four&nbsp;five<p>six
    <div class="user comments"><p>First!</p></div><form>Name</form><p data-x="a>b">seven</p></article><aside>Side</aside><footer>&copy; me</footer>"""
    rows = [(1, "http://a/b", page), (2, None, None), (3, "http://a/c", ""), (4, "", "plain &amp; simple"), (5, "http://a/b", "<p>a<p>b</p>")]
    assert _texts(spark, rows) == {1: "A & B\n\nOnetwo <x> three four five\n\nsix\n\nseven", 2: "", 3: "", 4: "plain & simple", 5: "a\n\nb"}


def test_shared_lines_go_where_markup_does_not_settle_them(spark):
    def page(i, body):
        return f"<div>Welcome to our site</div><p>Read more news</p>{body}<p>Contact and imprint</p>"

    rows = [(i, f"http://h.example/{'ab'[i % 2]}/{i}", page(i, f"<p>story {i}</p><p>its end {i}</p>")) for i in range(40)]
    rows += [(90, "http://alone.example/x", page(90, "<p>only one</p>")), (91, "http://h.example/a/2", page(2, "<p>story 2</p><p>its end 2</p>"))]
    texts = _texts(spark, rows)
    assert all(texts[i] == f"story {i}\n\nits end {i}" for i in range(40))
    assert texts[90] == "Welcome to our site\n\nRead more news\n\nonly one\n\nContact and imprint"
    assert texts[91] == texts[2]
    assert _texts(spark, rows, trust_markup=False)[5] == texts[5]


def test_pages_with_an_article_are_compared_too(spark):
    page = "<p>Menu</p><p>Visitor {0}</p><article><p>story {0}</p><p>To be continued</p></article><p>Imprint</p>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(20)] + [(30, "http://alone.example/", page.format(30))]
    found = {r.page_id: (r.text, r.n_shared) for r in P.main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (f"story {i}\n\nTo be continued", 0 if i == 30 else 3) for i, *_ in rows}
    assert _texts(spark, rows, trust_markup=False)[5] == "Visitor 5\n\nstory 5"


def test_all_copies_of_a_page_get_the_same_text(spark):
    def page(story):
        return f"<div>Welcome to our site</div><p>{story}</p><p>Contact and imprint</p>"

    rows = [(i, f"http://h.example/news?page={i}", page("long story")) for i in range(60)]
    rows += [(i, f"http://h.example/{'az'[i % 2]}/{i}", page("long story")) for i in range(60, 64)]
    rows += [(70, "http://h.example/about", page("about us")), (71, "http://h.example/zoo", page("the zoo"))]
    rows += [(i, f"http://copies.example/{i}", page("nothing else here")) for i in range(80, 83)]
    texts = _texts(spark, rows)
    assert {texts[i] for i in range(64)} == {"long story"}
    assert (texts[70], texts[71]) == ("about us", "the zoo")
    assert {texts[i] for i in range(80, 83)} == {"Welcome to our site\n\nnothing else here\n\nContact and imprint"}


def test_neighbours_of_a_range_are_never_copies_of_its_ends():
    rnd = random.Random(3)
    for _ in range(300):
        pages = [P.Page("h", str(i), n, [n]) for i, n in enumerate(rnd.choices(range(3), [8, 1, 1], k=12))]
        cuts = [0, *sorted(rnd.sample(range(1, 12), 5)), 12]
        ranges = [pages[a:b] for a, b in zip(cuts, cuts[1:])]

        def unlike(some, page):
            return next((p for p in some if not p.copies(page)), None)

        ends = [P.Ends(r[0], unlike(r, r[0]), unlike(r[::-1], r[-1]), r[-1]) for r in ranges]
        expected = [(unlike(pages[:a][::-1], pages[a]), unlike(pages[b:], pages[b - 1])) for a, b in zip(cuts, cuts[1:])]
        assert P.pages_beside(ends) == expected


def test_common_subsequence_is_as_long_as_the_plain_one():
    rnd = random.Random(7)
    for _ in range(300):
        a, b = ([rnd.randrange(6) for _ in range(rnd.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = P.shared_positions(a, b)
        assert len(found) == best[-1][-1] and found == sorted(set(found))
        rest = iter(b)
        assert all(any(a[i] == y for y in rest) for i in found)


def test_empty_table(spark):
    assert P.main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def _article(page):
    return [line.text for line in P.page_lines(page) if line.article]


def test_containers_named_after_their_layout_keep_the_article():
    assert _article('<div class="site has-sidebar"><p>menu</p><article><p>story</p></article><p>more</p></div>') == ["story"]
    assert _article('<form id="page"><div class="header-wide"><main>story<div class="sidebar">side</div>end</main></div></form>') == ["story", "end"]
    assert _article('<aside><article>teaser</article></aside><article>story</article>') == ["story"]


def test_comments_and_adverts_are_no_article():
    page = '<article>story<p class="ad">buy</p>goes on<figure class="ad"><p>buy</p></figure></article><article class="comment">First!</article>'
    assert _article(page + '<div class="comments"><article>Me too</article></div>') == ["story", "goes on"]


def test_broken_pages_of_a_megabyte_are_read_in_seconds():
    started = time.monotonic()
    for piece in ("<a ", '<a "', "<!x ", "<p><b title='x "):
        P.page_lines(piece * (1_000_000 // len(piece)))
    assert _article("<article>" + "<div>" * 80_000 + "</section>" * 50_000 + "story") == ["story"]
    assert time.monotonic() - started < 60
