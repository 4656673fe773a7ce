from __future__ import annotations

from keelson.llm.main_text import best_stretch, extract, main_text, train

MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy now</div><article><h1>Title &amp; more</h1>
<p><b>First<br>paragraph with   several words.<p>Second &eacute; one.</p><aside>Read also</aside><form>Name</form></article>
<div class="comments"><p>I disagree with this.</p></div><footer>&copy; site</footer></body></html>"""
UNMARKED = MARKED.replace("article>", "div>")
TEXT = "Title & more\n\nFirst paragraph with several words.\n\nSecond é one."


def test_best_stretch_equals_all_stretches():
    for scores in ([], [-1.0], [1, -2, 3, 4, -1, 2, -9, 8], [2, -1, 2, -5, 3], [0.5] * 4):
        start, end = best_stretch(scores)
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[start:end]) == max(sums, default=0)


def test_main_text_with_and_without_marked_pages(spark):
    rows = [(1, "u", MARKED), (2, None, UNMARKED), (3, "u", None), (4, "u", ""), (5, "u", "<p"), (None, "u", "just words"), (1, "u", MARKED)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((str(r.page_id), r.text, r.n_chars) for r in extract(pages, train(pages)).collect())
    n = len(TEXT)
    assert found == [("1", TEXT, n), ("1", TEXT, n), ("2", TEXT, n), ("3", "", 0), ("4", "", 0), ("5", "", 0), ("None", "just words", 10)]
    assert extract(pages.where("false"), train(pages.where("false"))).count() == 0


def test_very_long_page():
    assert len(main_text("<p>" + "word " * 400_000, {}).split()) == 400_000


def test_marks_that_do_not_hold_the_main_text(spark):
    weight = train(spark.createDataFrame([(MARKED,)], "html string"))
    story = "<h1>Title</h1>" + "".join(f"<p>Paragraph {n} has quite a few words to read.</p>" for n in range(9))
    text = main_text(f"<body><div>{story}</div></body>", weight)
    assert text.startswith("Title\n\nParagraph 0") and text.endswith("read.") and text.count("\n\n") == 9
    for other in (
        "<!-- <article> -->", "<script>x = '<article>'</script>", "<aside><article>Read also</article></aside>",
        '<article class="card"><h2>Another story</h2></article>',
    ):
        assert main_text(f"<body>{other}<div>{story}</div></body>", weight).endswith(text), other
        assert text in main_text(f"<body><div>{story}</div>{other}</body>", weight), other


def test_furniture_inside_an_article():
    page = (
        '<article><p>One.</p><div class="ad-content">Buy</div><div class="social-impact"><p>Two.</p></div><div class="social-links">Share</div>'
        '<p>Three <math><mi>x</mi></math>.</p><section class="post-comments"><div class="comment-body">I disagree</div></section></article>'
    )
    assert main_text(page, {}) == "One.\n\nTwo.\n\nThree x."
