"""Main texts of pages built from known articles."""

import re
from html import unescape

from tallyfeed.llm import page_templates as P


def page(body, extra=""):
    return (
        "<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header>Site name</header>"
        "<nav><ul><li><a href='/'>Home</a></li></ul></nav><script>var t='</p>';</script>"
        f"<div class=\"ad\">Buy now</div>{body}<div id=comments><p>First!</p></div>{extra}<footer>&copy; us</footer></body></html>"
    )


def test_layouts_and_odd_rows(spark):
    article = "<article><h1>Title &amp; more</h1><p>One\n  two<b>three</b><br>four<p>Same line</p></article>"
    plain = "<div class='post'><p>Prose without any article element, long enough to matter.</p><p>More &lt;b&gt;.</p></div>"
    rows = [(i, "http://a.example/x", page(article)) for i in range(3)]
    rows += [(10 + i, "https://b.example/y?z", page(plain, "<form>Search</form>")) for i in range(3)]
    rows += [(20, None, None), (21, "no url", ""), (22, "http://c.example", "just text < 3"), (23, "http://a.example/", page(plain))]
    rows += [(24, "http://d.example", page("<article>" + "<p>w w</p>" * 20_000 + "</article>")), (24, "http://d.example", page(""))]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {(r.page_id, r.n_chars): r.text for r in P.main_text(pages).collect()}
    texts = {k[0]: t for k, t in found.items() if k[0] < 24}
    assert all(len(t) == n for (_, n), t in found.items()) and len(found) == len(rows)
    assert texts[0] == texts[2] == "Title & more\nOne twothree four\nSame line"
    assert texts[10] == texts[23] == "Prose without any article element, long enough to matter.\nMore <b>."
    assert (texts[20], texts[21], texts[22]) == ("", "", "just text < 3")
    assert {t for (i, _), t in found.items() if i == 24} == {"", "\n".join(["w w"] * 20_000)}
    assert P.main_text(pages.limit(0)).count() == 0


def test_whole_table_holds_each_article(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = P.run_main_text(spark, sf001).collect()
    assert len(found) == len(pages)
    for r in found:
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        parts = re.split("</?(?:p|h1)>", article)
        lines = [" ".join(unescape(re.sub("<[^>]*>", " " if "<br>" in x else "", x)).split()) for x in parts]
        assert r.text == "\n".join(filter(None, lines))


def texts_of(spark, htmls, url="http://host.example/{}"):
    rows = [(i, url.format(i), html) for i, html in enumerate(htmls)]
    found = P.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_text_that_a_host_repeats_is_no_main_text(spark):
    story = "<p>Story {0} begins.</p><p>Yes.</p>{1}<p>Story {0} ends here.</p>"
    stories = [story.format(i, "<p>Yes.</p>" * (i % 3)) for i in range(6)]
    want = ["\n".join(re.findall("<p>(.*?)</p>", x)) for x in stories]
    inside = [f"<article>{x}<p>Read all of our stories</p></article>" for x in stories]
    assert texts_of(spark, inside) == want
    beside = [f"<body><div class=x1>We write for you</div><div>{x}</div></body>" for x in stories]
    assert texts_of(spark, beside) == want
    assert texts_of(spark, inside[:1] * 5) == [want[0] + "\nRead all of our stories"] * 5


def test_articles_with_names_of_their_own_and_rare_layouts(spark):
    tagline = "<div class=tagline>News for everyone since 1990</div>"
    posts = [f'{tagline}<article id="post-{i}">Post {i} has this text</article>' for i in range(20)]
    assert texts_of(spark, posts) == [f"Post {i} has this text" for i in range(20)]
    posts = [f'{tagline}<div id="post-{i}">Post {i} has this text</div>' for i in range(20)]
    rare = [f"{tagline}<section class=review><p>Review {i} has this</p><p>How we test</p></section>" for i in range(10)]
    want = [f"Post {i} has this text" for i in range(20)] + [f"Review {i} has this" for i in range(10)]
    assert texts_of(spark, posts + rare) == want


def test_names_of_outer_elements_do_not_hide_the_text():
    def text(html):
        return [x[1] for x in P.main_blocks(*P.blocks(html))]

    story, talk = "<div><p>A story that is long enough</p></div>", "<div id=comments>" + "<p>So true!</p>" * 9 + "</div>"
    for outer in ("body class=has-sidebar", "body class='comments-open'", "form", "div class=has-sidebar"):
        closing = f"</{outer.split()[0]}>"
        assert text(f"<{outer}>{story}<div class=ad>Buy</div>{closing}") == ["A story that is long enough"]
        assert text(f"<{outer}><article>Short</article>{closing}{talk}") == ["Short"]
    assert text(f"<body>{story}{talk}") == ["A story that is long enough"]
    assert text("<article>Story</article><div class=related><article>Other</article></div>") == ["Story"]


def test_short_sections_beside_a_long_story_stay(spark):
    parts = "<div class=h>Headline {0}</div><section>Lead {0}</section><div class=s>{1}</div><div>We write for you</div>"
    found = texts_of(spark, [parts.format(i, f"Story {i} " * 200) for i in range(5)])
    assert found == [f"Headline {i}\nLead {i}\n" + (f"Story {i} " * 200).strip() for i in range(5)]


def test_text_after_an_icon_stays():
    for icon in ("<svg/>", "<svg class='i' viewBox=\"0 0 1 > 1\" />", "<svg><title>no</title><path d='M0'/></svg>"):
        for more in ("", "<svg><path/></svg>"):
            html = f"<article><p>One {icon}two</p><p>three</p>{more}</article>"
            assert [x[1] for x in P.blocks(html)[1]] == ["One two", "three"]
