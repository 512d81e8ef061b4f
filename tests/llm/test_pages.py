from __future__ import annotations

from html.parser import HTMLParser

from schedina.llm.pages import extract_text, main_text

LONG = "The cat sat on the mat and it was the best of all the days in the year for a cat."


def test_article_without_its_surroundings():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>"
        f"<nav><a href='/'>Home</a></nav><div class='ad'>{LONG}</div>"
        f"<article><header><h1>Head &amp; line</h1></header><p><b>{LONG}<br>more\n <i>words</i><p>Short.</p>"
        f"<script>var a='</p>'</script><aside>{LONG}</aside><p></p><form><input>Send</form></article>"
        f"<section id='comments'><p>{LONG}</p></section><footer>&copy; {LONG}</footer>"
    )
    assert main_text(page) == f"Head & line\n\n{LONG} more words\n\nShort."


def test_without_article_element_short_blocks_follow_their_neighbours():
    links = "<ul><li><a href='a'>One</a></li><li><a href='b'>Two</a></li></ul>"
    assert main_text(f"{links}<p>{LONG}</p><p>Short.</p><p>{LONG}</p>{links}<p>Imprint</p>{links}") == f"{LONG}\n\nShort.\n\n{LONG}"


def test_unclosed_advert_does_not_swallow_the_article():
    assert main_text(f"<div class='ad'>Buy now<article><p>{LONG}</p>") == LONG


def test_layout_names_do_not_hide_the_page():
    body = f"<h1>Head</h1><p>{LONG}</p>"
    text = f"Head\n\n{LONG}"
    assert main_text(f"<body><main class='content with-sidebar'><article>{body}</article></main>") == text
    assert main_text(f"<body><main class='content with-sidebar'>{body}</main>") == text
    assert main_text(f"<body><article class='post comments-open'>{body}</article>") == text
    assert main_text(f"<div class='sidebar-wrap'><article class='post comments-open'>{body}</article></div>") == text
    assert main_text(f"<html class='no-cookie'><body class='has-sidebar'><p>{LONG}</p></body></html>") == LONG


def test_articles_that_are_comments_stay_out():
    comment = f"<article class='comment-body'><p>{LONG}</p></article>"
    assert main_text(f"<article><p>{LONG} One.</p>{comment}<p>Two.</p></article>") == f"{LONG} One.\n\nTwo."
    page = f"<main><article class='post'><p>{LONG} One.</p></article><div id='comments'>{comment}<p>{LONG}</p></div></main>"
    assert main_text(page) == f"{LONG} One."


def test_articles_keep_linked_blocks():
    references = "<ol><li><a href='a'>First source</a></li><li><a href='b'>Second source</a></li></ol>"
    article = f"<article><h1><a href='/'>Head</a></h1><p>{LONG}</p>{references}</article>"
    assert main_text(f"<main>{references}{article}{references}</main>") == f"Head\n\n{LONG}\n\nFirst source\n\nSecond source"


def test_names_of_sections_and_headings_do_not_hide_them():
    inside = (
        f"<h2 id='social-impact'>Impact</h2><section id='related-work'><p>{LONG} One.</p></section><p class='ad-hoc'>{LONG} Two.</p>"
        f"<h3 id='comments'>Remarks</h3><p>{LONG} Three.</p>"
    )
    text = f"Impact\n\n{LONG} One.\n\n{LONG} Two.\n\nRemarks\n\n{LONG} Three."
    assert main_text(f"<article><section id='notice'>{inside}</section></article>") == text
    outside = "".join(
        f"<{tag} class='{name}'><p>{LONG}</p></{tag}>"
        for tag, name in [("div", "cookie-banner-wrapper"), ("section", "comments-area"), ("div", "post_share_buttons"), ("ul", "x ad-slot-1")]
    )
    assert main_text(f"<article>{inside}{outside}<section id='comments'><p>{LONG}</p></section></article>") == text
    assert main_text(f"<body><div>{inside}</div>{outside}") == text


def test_pages_in_other_languages_without_an_article_element():
    italian = (
        "Il gatto era sul tappeto e il cane era in giardino, ma il sole non era ancora alto e la casa era in ombra.",
        "La mattina il cane va in giardino e il gatto resta in casa, come ha fatto ieri e come fa di solito.",
    )
    chinese = "\u732b\u5750\u5728\u57ab\u5b50\u4e0a\uff0c\u72d7\u5728\u82b1\u56ed\u91cc\u3002" * 8
    menu = "<ul><li><a href='a'>Uno</a></li><li><a href='b'>Due</a></li></ul>"
    assert main_text(f"{menu}<p>{italian[0]}</p><p>{italian[1]}</p>{menu}") == "\n\n".join(italian)
    assert main_text(f"{menu}<p>{chinese}</p>{menu}") == chinese


class ArticleText(HTMLParser):
    """Text of the article element, for pages whose articles hold nothing else."""

    def __init__(self, page: str):
        super().__init__()
        self.inside, self.text = False, ""
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.inside = self.inside or tag == "article"
        self.text += " " if tag in ("p", "br", "h1") else ""

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "article"

    def handle_data(self, data):
        self.text += data if self.inside else ""


def test_sample_pages_give_the_text_of_their_article_elements(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    for page in pages.collect():
        assert got[page.page_id].split() == ArticleText(page.html or "").text.split()


def test_rows_stay_and_odd_pages_are_empty(spark):
    rows = [(1, "u", None, 0), (1, "u", None, 0), (None, None, "", 0), (2, "u", "<nav>a</nav", 0), (3, None, "<" * 9000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_text(pages).collect()
    assert sorted((r.page_id or 0) for r in got) == [0, 1, 1, 2, 3]
    assert all(r.text == "" for r in got if r.page_id != 3)
    assert extract_text(pages.limit(0)).count() == 0
