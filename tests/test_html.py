from bidscope.sources.html_tree import by_tag, by_tag_class, parse_html
from bidscope.sources.pages import _board_rows, _detail, _general_offers

# Board and detail pages below are made up for the tests.
BOARD = """<html><head><script>var x = "<tr><td data-table='number'>9</td></tr>";</script></head>
<body><table class="bbsTop"><tbody><tr><td data-table="number">공지</td></tr></tbody></table>
<table class="bbsList x"><thead><tr><th>번호</th></tr></thead><tbody>
<tr><td data-table="number">7</td><td data-table="subject"><a href="#" data-id="101"> 체화물품
 공매 </a></td><td data-table="write">부산세관</td><td data-table="date">2026.03.05</td></tr>
<tr><td data-table="number">8</td><td data-table="subject">링크 없음 &amp; 제목</td><td data-table="write">x</td><td data-table="date">미정</td></tr>
<tr><td data-table="number">9</td><td data-table="subject"><a href="/v.do?mi=1&amp;seq=%32%33">재공고</a></td><td data-table="write">y</td></tr>
<tr><td data-table="number">10</td><td data-table="subject"><a href="/v.do?seq=5">  </a></td><td data-table="write">y</td><td data-table="date"></td></tr>
</tbody></table></body></html>"""


def test_board_rows_skip_decoy_and_incomplete_rows():
    rows = list(_board_rows(BOARD))
    assert [r[0] for r in rows] == [0, 1, 3]
    first = rows[0]
    assert " ".join(first[3].split()) == "체화물품 공매" and first[5] == "101" and first[8] == "2026.03.05"
    assert rows[1][4] is False and rows[1][2] == "링크 없음 & 제목"
    assert rows[2][3] == ""


DETAIL = """<div class="top"><h3>상단</h3></div><div class="bbsView"><h4>체화물품 재공고</h4> 작성일 2026-03-05
조회수 1,204 와인 외 2건 첨부파일 <a href="/files/1">목록.xlsx</a> <a href="/view/1">바로보기</a>
<a>빈 링크</a><style>.a{}</style></div>"""


def test_detail_parts():
    has_view, body, title, links = _detail(DETAIL)
    assert has_view and title == "체화물품 재공고"
    assert "조회수 1,204 와인 외 2건 첨부파일" in body and ".a{}" not in body
    assert [(l["pos"], l["text"], l["href"]) for l in links] == [
        (0, "목록.xlsx", "/files/1"), (1, "바로보기", "/view/1"), (2, "빈 링크", None)]


def test_unclosed_tags_and_limit():
    html = "<ul>" + "".join(
        f'<li class="prod_item"><p class="prod_name"><a href="u{i}">t{i}</a></p>'
        f'<input id="min_price_{i}" value="{100 + i}">' for i in range(7)) + "</ul>"
    offers = list(_general_offers(html, 5))
    assert [o[0] for o in offers] == [0, 1, 2, 3, 4]
    assert offers[0][1] == "t0" and offers[0][3] == "100"


def test_tree_queries():
    root = parse_html("<div class='a b'><p>x<br>y</p></div>")
    assert root.find(by_tag_class(None, "b")).text() == "x y"
    assert root.find(by_tag("br")) is not None
