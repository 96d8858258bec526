"""Render site-shaped pages from known values and check extraction returns them.

The page markup below is made up for the tests, in the layout of each site.
"""

import pyarrow as pa
import pytest

from builders import feeds, pages
from cinecat.functions import html as H
from cinecat.operators import extract, links

MAOYAN = """<html><head><script>var t = "</p><h1>no</h1>";</script></head><body>
<div class="movie-brief-container"><h1> 甲 </h1><div class="ename">Alpha</div><ul>
<li><a>科幻</a><a>动作</a></li>
<li><span>国家/地区:</span> 中国 / 美国</li>
<li><span>时长:</span> 125分钟</li>
<li>2019-02-05</li></ul></div>
<div class="index-left"><span class="star-num">9.1</span></div><span class="dra">Plot &amp; more.</span>
<div><div class="celebrity-group"><a class="celebrity-name">D1</a></div>
<div class="celebrity-group"><a class="celebrity-name">A1</a></div></div>"""

MTIME = """<h1>乙</h1><div class="type_a"><a>动作</a></div><span class="pubdate">2020-01-01</span>
<div class="point"><span>8.0</span></div><p class="director"><a>D2</a></p>
<p class="actor"><a>A2</a></p><p class="description">Plot.</p>
<ul class="info"><li><span>国家/地区:</span> 法国</li><li><span>片长:</span> 98 分钟</li></ul>"""

DYTT = """<h1>丁</h1><div id="Zoom"><p>◎译　　名　Delta<br />◎年　　代　2019<BR>◎产　　地　中国/美国<br>
◎类　　别　科幻//剧情<br>◎简　　介<br><br>One.<br>Two.</p></div>"""

M1905 = """<h1>己</h1><div class="type"><a>剧情</a></div><span class="time">2018</span>
<p class="actor"><a>A3</a></p><p class="director"><a>D3</a></p><p class="des">Plot.</p>"""

TWELVE_ACTORS = "".join(f"<a>A{i}</a>" if i != 2 else "<a> </a>" for i in range(1, 13))


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (1, "https://films.my.test/films/1", MAOYAN),
        (2, "http://movie.mt.test/2/", MTIME),
        (3, "https://www.dy.test/html/gndy/dyzz/20240101/3.html", DYTT),
        (4, "http://www.m1905.test/mdb/film/4/", M1905),
        (5, "http://www.m1905.test/mdb/film/5/", f"<h1><b>X</b></h1><p class='actor'>{TWELVE_ACTORS}</p>"),
        (6, "https://www.dy.test/html/gndy/dyzz/20240101/6.html", "<h1>无</h1><p>no block</p>"),
        (7, "https://films.my.test/films/7", "<div class='movie-brief-container'><h1>Y</h1></div>"
            "<div><div class='celebrity-group'><a class='celebrity-name'>P</a></div></div>"),
        (8, "https://films.my.test/films/8", "<p>error page</p>", 404),
        (9, "https://films.my.test/films/9", None),
        (1, "https://films.my.test/films/1", MAOYAN),
        (10, "https://films.my.test/cinemas/10", MAOYAN),
    ]
    return {r.page_id: r for r in extract.extract_records(pages(spark, rows)).collect()}


def test_page_selection(extracted):
    assert sorted(extracted) == [1, 2, 3, 4, 5, 6, 7]


def test_maoyan(extracted):
    r = extracted[1]
    assert (r.title, r.english_title, r.genres, r.countries, r.duration) == ("甲", "Alpha", ["科幻", "动作"], ["中国", "美国"], "125分钟")
    assert (r.release_date, r.rating, r.directors, r.actors, r.summary) == ("2019-02-05", "9.1", ["D1"], ["A1"], "Plot & more.")
    assert (r.source, r.year) == ("maoyan", None)


def test_mtime(extracted):
    r = extracted[2]
    assert (r.title, r.genres, r.countries, r.duration, r.rating) == ("乙", ["动作"], ["法国"], "98分钟", "8.0")
    assert (r.english_title, r.year, r.source) == (None, None, "mtime")


def test_dytt(extracted):
    r = extracted[3]
    assert (r.title, r.english_title, r.year, r.countries, r.genres) == ("丁", "Delta", "2019", ["中国", "美国"], ["科幻", "剧情"])
    assert r.summary == "One.<br>Two."
    assert (r.rating, r.actors, r.source) == (None, None, "dytt")


def test_1905(extracted):
    r = extracted[4]
    assert (r.title, r.genres, r.release_date, r.actors, r.directors, r.summary) == ("己", ["剧情"], "2018", ["A3"], ["D3"], "Plot.")
    assert (r.rating, r.countries, r.duration) == (None, None, None)


def test_direct_text_only_and_first_ten_actors(extracted):
    r = extracted[5]
    assert r.title == ""
    assert r.actors == ["A1"] + [f"A{i}" for i in range(3, 11)]


def test_dytt_without_block(extracted):
    r = extracted[6]
    assert (r.title, r.english_title, r.year, r.genres, r.countries, r.summary) == ("无", None, None, None, None, None)


def test_single_group_gives_same_people(extracted):
    r = extracted[7]
    assert r.directors == ["P"] and r.actors == ["P"]


def test_outer_html_normalizes_br_and_keeps_entities():
    root = H.parse('<div id="Zoom">a<br/>b<BR>c &amp; d<br /></div>')
    (zoom,) = H.select(root, H.Selector("#Zoom"))
    assert H.outer_html(zoom) == '<div id="Zoom">a<br>b<br>c &amp; d<br></div>'


def test_implied_end_tags():
    root = H.parse("<ul class='nav'><li><a href='/a'>1</a><li><a href='/b'>2</a></ul><p>x<p>y")
    assert H.direct_texts(H.select(root, H.Selector("li:last-child a"))) == ["2"]
    assert H.direct_texts(H.select(root, H.Selector("p"))) == ["x", "y"]


FEEDS = [
    ("maoyan_hot", "maoyan", "https://films.my.test/films?showType=1&offset={n}", 0, 30, 2, [".movie-item a", ".channel-detail a"], "/films/"),
    ("mtime_hot", "mtime", "http://movie.mt.test/hot/?page={n}", 1, 1, 2, [".movie_list li a", ".pic a"], None),
    ("1905", "1905", "http://www.m1905.test/list-p-catid-220-1-{n}.html", 1, 1, 2, [".pic-list li a"], None),
]

MAOYAN_LIST = """<div class="movie-item"><a href="/films/1">1</a></div><div class="movie-item"><a href="/films/1">1</a></div>
<div class="movie-item"><a href="https://films.my.test/films/2">2</a></div><div class="movie-item"><a href="/cinemas/3">3</a></div>
<div class="movie-item"><a href="">e</a></div><div class="channel-detail"><a href="/films/4">4</a><a>no href</a></div>"""


@pytest.fixture(scope="module")
def list_pages(spark):
    return pages(
        spark,
        [
            (10, "https://films.my.test/films?showType=1&offset=0", MAOYAN_LIST),
            (11, "http://movie.mt.test/hot/?page=1", '<ul class="movie_list"><li><a href="/m/1/">x</a></li></ul><div class="pic"><a href="javascript:void(0)">j</a></div>'),
            (12, "http://www.m1905.test/list-p-catid-220-1-1.html", '<ul class="pic-list"><li><a href="/m/1/">x</a></li></ul>'),
            (13, "https://films.my.test/films?showType=1&offset=30", '<div class="movie-item"><a href="/films/5">5</a></div>', 503),
            (14, "https://films.my.test/films?showType=1&offset=60", '<div class="movie-item"><a href="/films/6">6</a></div>'),
            (10, "https://films.my.test/films?showType=1&offset=0", MAOYAN_LIST),
        ],
    )


def test_seed_pages(spark):
    got = [(r.feed, r.page, r.url) for r in links.seed_pages(feeds(spark, FEEDS)).orderBy("feed", "page").collect()]
    assert ("maoyan_hot", 2, "https://films.my.test/films?showType=1&offset=30") in got
    assert len(got) == 6


def test_extract_links_rules(spark, list_pages):
    got = sorted((r.page_id, r.pos, r.href, r.url) for r in links.extract_links(list_pages, feeds(spark, FEEDS)).collect())
    assert got == [
        (10, 0, "/films/1", "https://films.my.test/films/1"),
        (10, 1, "/films/1", "https://films.my.test/films/1"),
        (10, 5, "/films/4", "https://films.my.test/films/4"),
        (11, 0, "/m/1/", "http://movie.mt.test/m/1/"),
        (11, 1, "javascript:void(0)", "javascript:void(0)"),
        (12, 0, "/m/1/", "http://www.m1905.test/m/1/"),
    ]


def test_new_links_first_occurrence(spark, list_pages):
    got = sorted(tuple(r) for r in links.new_links(list_pages, feeds(spark, FEEDS)).collect())
    assert got == [
        ("http://movie.mt.test/m/1/", "mtime", 11, 0),
        ("http://www.m1905.test/m/1/", "1905", 12, 0),
        ("https://films.my.test/films/1", "maoyan", 10, 0),
        ("https://films.my.test/films/4", "maoyan", 10, 5),
        ("javascript:void(0)", "mtime", 11, 1),
    ]


def test_route_pages(spark, list_pages):
    detail = pages(spark, [(20, "https://films.my.test/films/1", MAOYAN), (21, "https://films.my.test/films/99", MAOYAN)])
    allp = list_pages.unionByName(detail)
    got = {r.page_id: (r.kind, r.feed, r.source) for r in links.route_pages(allp, feeds(spark, FEEDS)).collect()}
    assert got[10] == ("list", "maoyan_hot", "maoyan")
    assert got[20] == ("detail", None, "maoyan")
    assert got[21] == ("other", None, None)
    assert len(got) == 7


def test_resolve_links_follows_reference_resolution(spark):
    rows = [("http://a.test/b/c/d;p?q", "../g"), ("http://a.test/b/c/d;p?q", "//g"), ("http://a.test/b/", "?y"),
            ("http://a.test/b/", "javascript:void(0)"), ("http://a.test/b/", None)]
    df = spark.createDataFrame(rows, "page_url string, href string")
    got = [r.url for r in links.resolve_links(df).orderBy("page_url", "href").collect()]
    assert sorted(got, key=str) == sorted(["http://a.test/b/g", "http://g", "http://a.test/b/?y", "javascript:void(0)", None], key=str)


def test_a_page_whose_extraction_raises_is_reported_and_others_stay(monkeypatch):
    import pyarrow as pa

    from cinecat.functions import html
    from cinecat.operators import extract

    parse = html.parse

    def fragile(text):
        if "broken" in text:
            raise ValueError("no such markup")
        return parse(text)

    monkeypatch.setattr(html, "parse", fragile)
    batch = pa.RecordBatch.from_pydict({
        "page_id": [1, 2, 3], "url": ["a", "b", "c"], "source": ["maoyan"] * 3, "html": ["<p>x</p>", "<p>broken</p>", "<p>y</p>"]})
    (out,) = extract.raw_extract(iter([batch]))
    assert out.column("page_id").to_pylist() == [1, 2, 3]
    assert out.column("error").to_pylist() == [None, "ValueError: no such markup", None]


def test_results_of_large_pages_leave_the_worker_a_few_at_a_time():
    page = "<ul>" + "<li><a href='/f/1'>x</a></li>" * 10_000 + "</ul>"
    many = 12
    batch = pa.RecordBatch.from_pydict({
        "page_id": list(range(many)), "url": ["http://x.test/"] * many, "html": [page] * many, "link_selectors": [["li a"]] * many,
        "source": ["mtime"] * many, "feed": ["f"] * many, "link_prefix": pa.nulls(many, pa.string()), "fetched_us": [0] * many})
    sizes = [out.num_rows for out in extract.raw_links(iter([batch]))]
    assert sum(sizes) == many * 10_000 and max(sizes) <= 40_000
    films = [out.column("page_id").to_pylist() for out in extract.raw_extract(iter([batch]))]
    assert sum(films, []) == list(range(many)) and len(films) == len(sizes)
