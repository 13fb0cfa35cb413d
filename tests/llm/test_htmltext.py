"""Main text of pages made up for the test."""

from pyspark.sql import functions as F

from tablemove.llm.htmltext import extracted, main_text

PROSE = "This is the story of a river and of all the people who have lived on its banks for as long as there has been a town."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var a = "</p><p>{PROSE}";</script></head><body>
      <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">{PROSE}</div>
      <article><header><h1>The&nbsp;river</h1></header><p><b>{PROSE}<br>More   &amp;amp; more<p>Short.</p><div class="ad"><p>{PROSE}</p></div>
      <p title="a > b">{PROSE}</p><form><p>{PROSE}</p></form><section id="comments"><p>{PROSE}</p></section></article>
      <aside>{PROSE}</aside><footer>{PROSE}</footer></body></html>"""
    assert main_text(page).split("\n") == ["The river", f"{PROSE} More &amp; more", "Short.", PROSE]


def test_page_without_an_article_element():
    links = "".join(f'<li><a href="/{i}">A page that is about the thing with number {i} and more</a></li>' for i in range(4))
    page = f"<body><ul>{links}</ul><h1>Title</h1><p>{PROSE}</p><p>So it goes.</p><p>{PROSE}</p><ul>{links}</ul><div>Imprint</div></body>"
    assert main_text(page).split("\n") == ["Title", PROSE, "So it goes.", PROSE]


def test_languages_without_a_stop_word_list():
    finnish = "Joki virtaa kaupungin halki, ja sen rannoilla asuvat ihmiset kertovat vanhoja tarinoita lapsilleen joka ilta. " * 2
    greek = "Το ποτάμι περνά μέσα από την πόλη και οι άνθρωποι στις όχθες του λένε παλιές ιστορίες στα παιδιά τους κάθε βράδυ. " * 2
    links = "".join(f'<li><a href="/{i}">Sivu numero {i}</a></li>' for i in range(4))
    for text in (finnish.strip(), greek.strip()):
        page = f"<body><nav>{text}</nav><ul>{links}</ul><h1>Joki</h1><p>{text}</p><p>{text[:40]}</p><p>{text}</p><p>{text}</p><ul>{links}</ul></body>"
        assert main_text(page).split("\n") == ["Joki", text, text[:40].strip(), text, text]
    assert main_text(f"<p>{PROSE}</p><p>{greek}</p><p>{PROSE}</p>").split("\n") == [PROSE, greek.strip(), PROSE]


def test_page_with_short_blocks_only():
    page = "<body><nav>Home</nav><ul><li><a href='/'>Start</a></ul><h1>Opening hours</h1><p>Monday to Friday, 9 to 5.</p><footer>Imprint</footer></body>"
    assert main_text(page).split("\n") == ["Opening hours", "Monday to Friday, 9 to 5."]


def test_articles_keep_single_links_but_no_menus():
    menu = "<ul><li><a href='/1'>One thing</a><li><a href='/2'>Another thing</a></ul>"
    page = f"<article><div class='ad'>{PROSE}</div><h1>River</h1><p>By Ann</p><p>{PROSE}</p><p><a href='/map'>{PROSE}</a></p><p>{PROSE}</p>{menu}</article>"
    assert main_text(page).split("\n") == ["River", "By Ann", PROSE, PROSE, PROSE]


def test_classes_that_only_set_up_the_page():
    for outer, inner in (("content-sidebar-wrap", "post comments-open"), ("no-sidebar", "post"), ("site has_sidebar", "tag-search"), ("container", "x")):
        page = f"""<div class="{outer}"><article class='{inner}'><p>{PROSE}</p><div class="post_comments"><p>{PROSE}</p></div></article>
          <div id=sidebar-1><p>{PROSE}</p></div><div class="left-sidebar wide"><p>{PROSE}</p></div></div>"""
        assert main_text(page) == PROSE
    assert main_text(f"<div class='menu'><main class='menu'><p>{PROSE}</p></main><p>{PROSE}</p></div>") == PROSE


def test_odd_pages(spark):
    assert main_text("<") == main_text("<p") == main_text("<!-- a") == main_text("<script>a") == ""
    assert len(main_text("<article>" + f"<p>{PROSE}" * 5000)) == 5000 * (len(PROSE) + 1) - 1
    pages = spark.createDataFrame([(1, None), (2, ""), (3, f"<main>{PROSE}")], "page_id long, html string")
    assert [r[0] for r in pages.orderBy("page_id").select(F.coalesce(extracted(F.col("html")), F.lit(""))).collect()] == ["", "", PROSE]
    assert pages.limit(0).select(extracted(F.col("html"))).collect() == []
