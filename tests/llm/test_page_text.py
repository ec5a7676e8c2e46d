import pytest

from cardwatch.llm import page_text

STORY = "A long story about page {0}, told in some {0} words that no other page has."
NOTICE = "Write to the editors if you like our stories."


def texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in page_text.extract_text(table).collect()}


@pytest.mark.parametrize("page", [
    "<div class='content with-sidebar'><article><p>{0}</p></article></div><div class='sidebar'>Other</div>",
    "<form id='login'><div class='no-sidebar'><p>{0}</p></div></form><div>Skip</div>",
    "<article><div class='text no-sidebar'><p>{0}</p></div></article><div id=comments><p>Well said.</div>",
])
def test_wrappers_of_the_article_stay(page):
    blocks = [block.text for block in page_text.text_blocks(f"<body>{page.format(STORY)}</body>")]
    assert STORY in blocks and "Other" not in blocks and "Well said." not in blocks


def test_title_in_a_header_of_the_article_stays():
    page = f"<article><header class='entry-header'><h1>Title</h1></header><p>{STORY}</p><div class='share'>Share</div></article>"
    assert page_text.main_text(page, None) == f"Title\n{STORY}"


def test_odd_page_and_shared_text(spark):
    page = "<body><div>Teaser {0} of another story</div><article><p>" + STORY + "</p><p>" + NOTICE + "</p></article></body>"
    odd = "<body><article><p>One</p></article><div>Between</div><article><p>Two</p></article></body>"
    got = texts(spark, [page.format(i) for i in range(8)] + [odd])
    assert got == {**{i: STORY.format(i) for i in range(8)}, 8: "One\nTwo"}


@pytest.mark.parametrize("page", [
    "<script>for(i=0;i<n;i++){{f(i)}}</script><p>{0}</p>",
    "<head><title>T</title><meta charset=utf-8><style>a<b{{}}</style><body><p>{0}</p>",
    "<head><script src=x></script><p>{0}</p>",
    "<p>{0}</p><script>never closed <p>x</p>",
    "<svg><path d='M0'/></svg><noscript><p>No script</p></noscript><p>{0}</p><select><option>a</select>",
])
def test_scripts_and_missing_tags(page):
    assert page_text.main_text(page.format(STORY), None) == STORY


@pytest.mark.parametrize("n_pages", [1, 3, 8, 20])
def test_shared_headings_and_sentences_stay(spark, n_pages):
    """Whatever the number of pages, an article keeps what lies within it."""
    page = ("<body><nav>Menu</nav><article><h2>Introduction</h2><p>{0} begins.</p><p>As said before.</p><h2>Conclusion</h2>"
            "<p>{0} ends.</p></article></body>")
    got = texts(spark, [page.format(f"Story {i}") for i in range(n_pages)])
    assert got == {i: f"Introduction\nStory {i} begins.\nAs said before.\nConclusion\nStory {i} ends." for i in range(n_pages)}


def test_clashing_columns_long_pages_and_empty_tables(spark):
    long = " ".join(f"word{i}" for i in range(200_000))
    table = spark.createDataFrame([("http://a.example/", f"<p>{long}</p>", 1, "s", "h", "r", "old")],
                                  "url string, html string, slots int, shared string, host string, row string, text string")
    row = page_text.extract_text(table).first()
    assert (row.text, row.slots, row.shared, row.host, row["row"]) == (long, 1, "s", "h", "r")
    assert page_text.extract_text(table.limit(0)).count() == 0
