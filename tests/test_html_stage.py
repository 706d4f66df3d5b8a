"""The single-pass HTML reading: lenient tree rules and the fields it collects."""

import random
import re

import pyarrow as pa
import pytest

from akinita.functions import html_stage
from akinita.functions.html_stage import scan_ad_page, scan_index_page

BASE_AD = """<h1>Δυάρι 50 τ.μ.</h1>
<table>
  <tr><td class="title">Κωδ. Αγγελίας</td><td class="value">1001</td></tr>
  <tr><td class="title">Τύπος</td><td class="value">Ενοικίαση</td></tr>
  <tr><td class="title">Τιμή</td><td class="value"><b>500</b> &euro;</td></tr>
  <tr><td class="title">Εμβαδόν</td><td class="value">50</td></tr>
  <tr><td class="title">Τιμή / τ.μ.</td><td class="value">10 €</td></tr>
</table>
<dl class="attribute"><dt>Όροφος:</dt><dd>2ος</dd></dl>
<div class="classi-text mrg-top-md"><p>Περιγραφή</p><p> (Φωτεινό) </p></div>
<a class="btn btn-secondary" href="https://maps.example.net/place/35.33,25.13">Χάρτης</a>
"""


def test_base_ad_fields():
    r = scan_ad_page(BASE_AD)
    assert r["table_cells"][5] == "500 €"
    assert r["cells"][:6] == ["Κωδ. Αγγελίας", "1001", "Τύπος", "Ενοικίαση", "Τιμή", "500"]
    assert r["cells"][8] == "Τιμή / τ.μ"
    assert r["list_cells"] == ["Όροφος:", "2ος"]
    assert r["odd"] is False
    assert r["attrs"]["Όροφος:"] == "2ος"
    assert r["title"] == "Δυάρι 50 τ.μ."
    assert r["description_raw"] == " (Φωτεινό) "
    assert r["map_href"] == "https://maps.example.net/place/35.33,25.13"


def test_unclosed_p_nests_and_second_p_counts():
    html = '<div class="classi-text mrg-top-md"><p>one<p>two<p>three</div>'
    r = scan_ad_page(html)
    assert r["description_raw"] == "twothree"


def test_first_block_only_and_missing_second_p():
    html = ('<div class="classi-text mrg-top-md"><p>only</p></div>'
            '<div class="classi-text mrg-top-md"><p>a</p><p>b</p></div>')
    assert scan_ad_page(html)["description_raw"] is None


def test_text_keeps_script_drops_comments_decodes_entities():
    html = "<p>a &amp; b<!-- hidden --><script>var t=\"</p>\";</script>&#8364;</p>"
    r = scan_ad_page(html, keep_text=True)
    assert r["text"] == 'a & bvar t="</p>";€'


def test_repeated_label_last_wins_and_odd_count():
    html = ('<td class="title">A</td><td class="value">1</td>'
            '<td class="title">A</td><td class="value">2</td>')
    assert scan_ad_page(html)["attrs"] == {"A": "2"}
    odd = scan_ad_page(html + '<td class="value">x</td>')
    assert odd["odd"] is True and odd["attrs"] is None


def test_unclosed_dt_contains_dd():
    r = scan_ad_page('<dl class="attribute"><dt>A<dd>B</dl>')
    assert r["list_cells"] == ["AB", "B"]


def test_missing_h1_and_map_link_without_href():
    r = scan_ad_page('<a class="btn btn-secondary">x</a><a class="btn btn-secondary" href="y">')
    assert r["title"] is None
    assert r["map_href"] is None


def test_cell_text_joins_nested_tags_untrimmed():
    r = scan_ad_page('<td class="value title"> <b>1</b>\n<i>2</i> </td>')
    assert r["table_cells"] == [" 1\n2 "]
    assert r["cells"] == ["1\n2"]


def test_index_cards_links_and_positions():
    html = ('<article class="classi-list-item featured"><div class="classi-list-item-body">'
            '<a class="image-content" href="/ad/1"></a></div></article>'
            '<article class="classi-list-item"><div class="classi-list-item-body">'
            '<a href="/ad/9">no image link</a></div></article>'
            '<article class="x classi-list-item-new"><div class="classi-list-item-body">'
            '<a class="image-content" href="/ad/2?ref=promo&amp;x=1"></a></div></article>'
            '<article class="other"><a class="image-content" href="/ad/3"></a></article>')
    assert scan_index_page(html) == ["/ad/1", None, "/ad/2?ref=promo&x=1"]


def test_index_unclosed_article_keeps_every_card():
    html = ('<article class="classi-list-item"><div class="classi-list-item-body">'
            '<a class="image-content" href="/ad/1"></a></div>'
            '<article class="classi-list-item"><div class="classi-list-item-body">'
            '<a class="image-content" href="/ad/2"></a>')
    assert scan_index_page(html) == ["/ad/1", "/ad/2"]


def test_empty_index_page():
    assert scan_index_page("<html><body><div class='classi-list'></div></body></html>") == []


def test_unknown_declaration_and_unfinished_tail_lose_nothing():
    page = ("<![foo]><h1>Flat</h1><table><tr><td class='title'>A</td><td class='value'>1</td>"
            "</tr></table>AT&T")
    found = scan_ad_page(page, keep_text=True)
    assert found["title"] == "Flat"
    assert found["attrs"] == {"A": "1"}
    assert found["text"] == "FlatA1AT&T"


def test_plain_pages_read_like_the_parser(monkeypatch):
    """Made-up pages, most of them broken, give the same whether or not their tags are cut by the
    regular expression."""
    pick = random.Random(3)
    parts = ["<p>", "</p>", "<br/>", "<dl class=\"attribute\">", "</dl>", "<dt>", "<dd>", "a &amp", ";", "<",
             "<script>", "x=\"</p>\"", "</script>", "<title>", "</title>", "<!-- x -->", "<!--", "-->", "é\n",
             "<a class=\"btn btn-secondary\" href=\"?a=1&amp;b=2\">", "</a>", "<h1>", "</h1>", "<P>",
             "<td class=\"value\">", "<td class='title'>", "</td>", "<input disabled />", "<![CDATA["]
    pages = ["".join(pick.choices(parts, k=pick.randrange(1, 12))) for _ in range(3000)]
    fast = [scan_ad_page(page, keep_text=True) for page in pages]
    monkeypatch.setattr(html_stage, "PLAIN_MARKUP", re.compile("(a)(a)(a)(a)(a)(a)(?!)"))
    assert fast == [scan_ad_page(page, keep_text=True) for page in pages]


def test_pages_are_held_in_small_pieces():
    html = ["x" * 1000, None, "y" * 5000, "z", "z", None] * 50
    batch = pa.RecordBatch.from_pydict({"seq": list(range(300)), "html": html})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(html_stage, "PIECE_BYTES", 10_000)
        for scan in (lambda b: html_stage._ad_batches(b, "html", ["seq"], False),
                     lambda b: html_stage._index_batches(b, "html", ["seq"])):
            out = list(scan([batch, batch.slice(0, 0)]))
            assert max(b.num_rows for b in out) < 20
            assert [x for b in out for x in b.column("seq").to_pylist()] == list(range(300))
