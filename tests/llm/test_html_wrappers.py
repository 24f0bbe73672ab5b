"""Wrappers and main texts. The pages are made up for the tests."""

import html

from stillwater.llm import html_wrappers as h


def page(blocks, root="article", menu=3, broken=False, extra=""):
    body = "".join(f"<p>{html.escape(b)}" + ("" if broken else "</p>") for b in blocks)
    links = "".join(f"<li><a href='/{i}'>menu {i}</a></li>" for i in range(menu))
    return (
        f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
        f"<nav><ul>{links}</ul></nav><!-- <p>no</p> --><div class='ad top'>buy</div>{extra}"
        f"<{root}>{body}</{root.split(' ')[0]}><footer>&copy; me</footer></body></html>"
    )


def test_alignment():
    two, four = h.skeleton(page(["a", "b"])), h.skeleton(page(["a", "b", "c", "d"], menu=9))
    assert two == four and any(isinstance(s, tuple) for s, _ in two)
    merged = h.align(two, h.skeleton(page(["a", "b"], extra="<section>x</section>")))
    assert [s for s, required in merged if not required] == ["section", "#", "/section"]
    assert h.align(merged, two) == merged
    assert h.article_of(merged) == "article"


def test_main_text_of_every_page(spark):
    blocks = ["One & two <b>", "x  y\n z", "é &amp;   end"]
    want = "One & two <b>\n\nx y z\n\né &amp; end"
    plain = "div class='story body'"
    rows = [
        (1, "http://a.example/1", page(blocks)),
        (2, "http://a.example/2", page(blocks, broken=True)),
        (3, "https://B.example:80/x?y", page(blocks, plain)),
        (4, "https://b.example/x", page(blocks * 3, plain, extra="<div id=sidebar><p>s</p><p>s</p></div>")),
        (5, None, None),
        (5, "http://a.example/", ""),
        (6, "http://a.example/6", page(["cut off"]).split("</article>")[0] + "<a href='"),
        (7, "http://a.example/7", page(["long text"] * 20000)),
        (8, "http://a.example/8", "<article><h1>T</h1>a<br>b<aside>no</aside><div class=comments>no</div>c</article>"),
        (9, "http://a.example/9", "no markup at all"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as text")
    found = {}
    for r in h.main_texts(pages).collect():
        found.setdefault(r.page_id, []).append(r.text)
        assert r.n_chars == len(r.text)
    assert found[1] == found[2] == found[3] == [want]
    assert found[4] == ["\n\n".join([want] * 3)]
    assert found[5] == ["", ""] and found[6] == ["cut off"] and found[7] == ["\n\n".join(["long text"] * 20000)]
    assert found[8] == ["T\n\na b\n\nc"] and found[9] == ["no markup at all"]
    assert h.main_texts(pages.limit(0)).count() == 0


def test_articles_with_other_labels_are_read_alone(spark):
    kinds = ["article class='post news'", "article class='post sport'", "article id=letters", "main class=wide"]
    latest = "<div class=latest><p>latest story</p></div>"
    rows = [(i, f"http://c.example/{i}", page([f"text {i}", "end"], kinds[i % 4], extra=latest)) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in h.main_texts(pages).collect()} == {i: f"text {i}\n\nend" for i in range(12)}


def test_what_a_hosts_pages_share_is_not_their_text(spark):
    box = "<div class=teaser><h3>More like this</h3><p>Read every morning</p></div>"
    kept = "<section class='related-work'><p>earlier studies {0}</p></section><div class='social-history'>smoker {0}</div>"
    gone = (
        "<div class='alert'>notice {0}</div><p class='advert'>buy {0}</p><button>Share {0}</button>"
        "<div id='disqus_thread'><p>I disagree {0}</p></div><div class='share-buttons'>to {0}</div>"
    )
    rows = []
    for i in range(12):
        optional = box if i % 2 else ""
        text = f"<article><p>text {i}</p>{optional}{kept.format(i)}{gone.format(i)}<p>end {i % 3}</p></article>"
        rows.append((i, f"http://d.example/{i}", text))
    # copies of one article and a few pages on their own show no template
    rows += [(100 + i, f"http://e.example/{i}", "<article><h1>same</h1><p>again</p></article>") for i in range(9)]
    rows += [(200 + i, f"http://f.example/{i}", f"<article><h1>same</h1><p>{i}</p></article>") for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text.split("\n\n") for r in h.main_texts(pages).collect()}
    for i in range(12):
        assert got[i] == [f"text {i}", f"earlier studies {i}", f"smoker {i}", f"end {i % 3}"]
        assert got[100 + i % 9] == ["same", "again"] and got[200 + i % 3] == ["same", str(i % 3)]


def test_template_texts_match_a_comparison_of_all_pages(spark):
    slots = ["p", "h2", "p class=lead", "div class=x"]
    rows = []
    for i in range(40):
        parts = [(s, (i * 7 + n) % (1 + n * 2)) for n, s in enumerate(slots) if (i >> n) % 3]
        rows.append((f"host{i % 3}", "<article>" + "".join(f"<{s}>t{t}</{s.split()[0]}>" for s, t in parts) + "</article>", "article"))
    pages = spark.createDataFrame(rows, "host string, html string, article string")
    want = {}
    for host in {r[0] for r in rows}:
        different = {tuple(h.article_blocks(page)) for other, page, _ in rows if other == host}
        for slot, text in {block for page in different for block in page}:
            having = [page for page in different if any(s == slot for s, _ in page)]
            if len(having) >= 2 and all((slot, text) in page for page in having):
                want.setdefault(host, set()).add(h.slot_text(slot, text))
    assert want and {r.host: set(r.template) for r in h.template_texts(pages, least=2).collect()} == want


def test_many_different_pages_of_a_host_merge_in_steps(spark):
    boxes = ["".join(f"<section class={c}>x</section>" for n, c in enumerate("abcdef") if i >> n & 1) for i in range(60)]
    rows = [(i, "http://g.example/", page(["a"], extra=box)) for i, box in enumerate(boxes)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    (found,) = h.wrappers(pages, together=4).collect()
    assert h.article_of([(h._tuples(s), r) for s, r in h.json.loads(found.wrapper)]) == "article"
