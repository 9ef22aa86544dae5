"""Main text of small pages written for the test."""

from __future__ import annotations

import pytest

from tripwise.llm import html_text

PROSE = "The mill by the river was built in the year of the flood, and it has been the heart of the town."
RUSSIAN = "Мельница у реки была построена в год большого наводнения, и с тех пор она стала сердцем города."
CASES = [
    (None, ""), ("", ""), ("<p", ""), ("just a < b", ""),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>{PROSE}</div>"
     f"<article><h1>Mill&amp;Town</h1><p><b>{PROSE}<br>Short\n  one<p>x <a href=/>link</a>ed<script>var t='</p>';</script></article>"
     f"<footer>&copy; {PROSE}</footer></body></html>", f"Mill&Town {PROSE} Short one x linked"),
    ("<article><h1>ZX!! QW!!</h1><p>ZX!!</p><div class='comments'>nice</div><form>mail</form></article>", "ZX!! QW!! ZX!!"),
    (f"<div id=menu><a>A</a></div><div><h2>Mill</h2><p>{PROSE}</p><p>End.</p></div><div class='cookie-notice'>{PROSE}</div>"
     f"<aside>{PROSE}</aside>", f"Mill {PROSE} End."),
    (f"<main><p>{PROSE}</p><p>cut off &am", f"{PROSE} cut off &am"),
    (f"<main><ul><li>More</li><li><a>Mills</a></li><li><a>Rivers</a></li></ul><h2>Mill</h2><p>{PROSE} <a>See</a></p></main>",
     f"Mill {PROSE} See"),
    ("<article><h1>Mill</h1><p>Short.</p><p><a>Next page</a></p></article>", "Mill Short."),
    (f'<div class="content has-sidebar"><article><p>{PROSE}</p></article></div><div class="sidebar-left">{PROSE}</div>', PROSE),
    (f'<form id="aspnetForm"><div class=menu>{PROSE}</div><article><p>{PROSE}</p></article></form>', PROSE),
    (f'<form id="aspnetForm"><p>{PROSE}</p><p>{PROSE}</p></form><form>{PROSE[:60]}</form>', f"{PROSE} {PROSE}"),
    (f'<article class="post comments-open"><p>{PROSE}</p><section id="related-work"><p>{PROSE}</p></section></article>'
     f'<ol class="comment-list"><li><article class="comment">{PROSE}</article></ol>', f"{PROSE} {PROSE}"),
    (f'<div class="login"><main><p>{PROSE}</p></main></div>', PROSE),
    (f"<article><p><img alt=\"a > b\" src=x>{PROSE}<img title='>' src=y></p></article>", PROSE),
    (f"<div><h1>Мельница</h1><p>{RUSSIAN}</p></div><div><a href=/>{RUSSIAN}</a></div><div class=footer>{RUSSIAN}</div>",
     f"Мельница {RUSSIAN}"),
    (f"<!-- {PROSE} --><article><p>a<!-- b -->c</p></article>", "ac"),
]


@pytest.mark.parametrize("page,text", CASES)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_every_row_gives_a_row(spark):
    rows = [(i, None, page, 5) for i, (page, _) in enumerate(CASES)] + [(4, "u", CASES[4][0], 5), (None, "u", "x" * 10 ** 6, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = html_text.extract_pages(pages).collect()
    want = [(i, None, text, len(text)) for i, (_, text) in enumerate(CASES)] + [(4, "u", CASES[4][1], len(CASES[4][1])), (None, "u", "", 0)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert html_text.extract_pages(pages.limit(0)).count() == 0
