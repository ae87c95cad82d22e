"""Articles of generated pages come back whole, without what surrounds them."""

import html
import random
import re

from sonara.llm import html_text


def made_up_page(rng, i):
    """A page of an invented site, with menus, notices, comments and broken markup around the article."""
    def words(n):
        return " ".join(rng.choice(["alpha", "beta&", "<gamma>", "délta", "it's"]) + str(rng.randint(0, 99)) for _ in range(n))

    title, paragraphs = words(6), [words(rng.randint(5, 60)) for _ in range(rng.randint(1, 8))]
    body = "".join(f"<p>{html.escape(p)}" + rng.choice(["</p>", "", "\n</p>\n"]) for p in paragraphs)
    extra = rng.choice(["", "<div class='cookie-notice'>We use cookies<p>Accept</div>", "<form><input>Search me</form>"])
    page = (f"<!DOCTYPE html><head><title>{i}</title><script>if (a<b) '</p>'</script></head><body><header>Site</header>"
            f"<nav><ul><li><a href='/'>{html.escape(words(3))}</a></ul></nav>{extra}<div id=content><h1>{html.escape(title)}</h1>{body}"
            f"<p>All rights with the example site</p></div><aside>{html.escape(words(40))}</aside>"
            f"<div class=\"user-comments\"><p>{html.escape(words(30))}</div><footer>&copy; {i}</footer></body>")
    return page, " ".join([title, *paragraphs])


def test_articles(spark):
    rng = random.Random(10)
    made = [made_up_page(rng, i) for i in range(60)]
    rows = [(i, f"https://Example.org/{i}", page, "x") for i, (page, _) in enumerate(made)]
    rows += [(100, None, None, "x"), (101, "", "", "x"), (102, "not a url", "plain &amp; simple<br>text", "x"),
             (103, "http://one.example/a", "<article><p>Only <b>o</b>ne</article><footer>f</footer>", "x"),
             (104, "http://one.example/b", "<div><" * 20_000 + "end", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in html_text.extract_text(pages.repartition(4)).collect()}
    assert len(got) == len(rows)
    for i, (_, article) in enumerate(made):
        assert got[i].text == article and got[i].n_chars == len(article)
    assert [got[i].text for i in (100, 101, 102, 103)] == ["", "", "plain & simple text", "Only one"]
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_given_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    got = dict(html_text.extract_text(pages).select("page_id", "text").collect())
    for page_id, page in pages.select("page_id", "html").collect():
        article = re.search(r"<article>(.*)</article>", page, re.S)[1]
        article = re.sub(r"</?b>", "", article)
        assert got[page_id] == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())


def texts_of(spark, pages):
    rows = [(i, f"https://site.example/{i}", page) for i, page in enumerate(pages)]
    return dict(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
                .select("page_id", "text").collect())


def test_nothing_outside_a_large_inner_part_is_lost(spark):
    # Invented pages: one has most of its text in a list, the others have none.
    pages = [f"<body><div class=text><h1>Title {i}</h1><p>{f'word{i} ' * 40}</div></body>" for i in range(20)]
    pages.append(f"<body><div class=text><h1>Title</h1><p>Before<ul><li>{'item ' * 60}</ul><p>After</div></body>")
    got = texts_of(spark, pages)
    assert got[20] == f"Title Before {'item ' * 60}After"
    assert got[3] == f"Title 3 {'word3 ' * 40}".strip()


def test_templates_of_several_layouts(spark):
    # Invented site with two layouts, each with a notice of its own, empty pages, and copies of one article.
    def page(i, layout):
        return (f"<body class='no-sidebar post-{i}'><p>Welcome here<div id={layout} class=has-sidebar><h1>Title {i}</h1>"
                f"<p>{f'word{i} ' * 9}<p>Printed by {layout}</div></body>")
    copy = "<body><p>Welcome here<table class=rare><tr><td>Same article text<td>in every copy</table></body>"
    got = texts_of(spark, [page(i, "news" if i % 2 else "blog") for i in range(60)] + [None, ""] + [copy] * 15)
    assert [got[i] for i in range(60)] == [f"Title {i} {f'word{i} ' * 9}".strip() for i in range(60)]
    assert got[60] == got[61] == "" and got[70] == "Same article text in every copy"


def test_names_are_hints():
    def text(page):
        return html_text.main_text(page, set())
    assert text("<nav>Menu</nav><p>Top<div class='page sidebar-left'><h1>T</h1><p>Long text<div class=sidebar>s</div></div>") == "Top T Long text"
    assert text("<article><div class=entry-header><h1>T</h1></div><p>a</article><div class=ad>Buy</div>") == "T a"


def test_article_parts_that_sound_like_asides():
    for name in ("related-work", "share-price", "comment-period", "search-for-life"):
        page = f"<article><h1>T</h1><p>a<section class={name}><h2>Part</h2><p>b</section><div class=share-buttons>Share</div></article>"
        assert html_text.main_text(page, set()) == "T a Part b"
    for name in ("related", "related-articles", "user-comments", "cookie-notice", "site-footer", "adSlot", "search-form"):
        assert html_text.main_text(f"<article><h1>T</h1><p>a<div class={name}>b</div></article>", set()) == "T a"


def test_a_form_around_the_page():
    body = f"<p>{'text ' * 50}<form action=/s>Search</form><nav>Menu</nav>"
    for page in (f"<body><form id=page>{body}</form>", f"<body><div>{body}</div>"):
        assert html_text.main_text(page, set()) == ("text " * 50).strip()


def test_headings_that_recur_in_articles(spark):
    # Invented recipes: the same section headings on every page, and a heading of the template at the end.
    pages = [f"<body><div class=text><h1>Dish {i}</h1><p>About {i}<h2>Ingredients</h2><p>{f'thing{i} ' * 20}<h2>Method</h2>"
             f"<p>{f'step{i} ' * 20}<h2>Our books</h2><p>Buy them all</div></body>" for i in range(30)]
    got = texts_of(spark, pages)
    assert all(got[i] == f"Dish {i} About {i} Ingredients {f'thing{i} ' * 20}Method {f'step{i} ' * 20}".strip() for i in got)


def test_template_does_not_grow_with_the_pages(spark):
    # Invented pages, each with its own number in the article's id.
    rows = [("site.example", i, "", f"<body class='postid-{i}'><article id='post-{i}'><p>{'text ' * i}<p>Share this</article>")
            for i in range(1, 300)]
    pages = spark.createDataFrame(rows, "host string, page_id long, url string, html string")
    assert [r.token for r in html_text.host_templates(pages).collect()] == [html_text.text_id("Share this")]
