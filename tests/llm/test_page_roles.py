"""Parts of a page that class names, headers and nested articles mark. The pages are made up for the test."""

import pytest

from lendlens.llm import extraction

TEXT = "This is the text of an article that says what it has to say in a few words that are easy to read."
LONG = f"<p>{TEXT} {TEXT} {TEXT}</p>" * 2
ALL = " ".join([TEXT] * 6)


@pytest.mark.parametrize("page, want", [
    (f'<div class="layout has-sidebar"><h1>Title</h1>{LONG}</div>', f"Title {ALL}"),
    (f'<div class="sidebar-layout"><h1>Title</h1>{LONG}</div><div class="menu"><a href="/">Home</a></div>',
     f"Title {ALL}"),
    (f'<header><h1>Site</h1></header><article><header class="entry-header"><h1>Title</h1></header><p>{TEXT}</p>'
     "</article>", f"Title {TEXT}"),
    (f'<main><p>{TEXT}</p></main><aside class="related"><article><h3>Other</h3><p>{TEXT}</p></article></aside>', TEXT),
    (f'<form id="page"><article><p>{TEXT}</p></article></form>', TEXT),
    (f'<div>{LONG}</div><div class="site-footer"><p>{TEXT}</p></div><div class="ads"><p>{TEXT}</p></div>', ALL),
    (f'<div>{LONG}</div><div class="comments">{LONG}{LONG}</div>', ALL),
    (f'<article><p>{TEXT}</p><div class="related"><p>{TEXT}</p></div></article>', TEXT),
])
def test_parts_of_a_page(page, want):
    assert extraction.main_text(page) == want


def test_very_long_page():
    assert extraction.main_text(f"<article>{LONG * 5000}</article>") == " ".join([ALL] * 5000)
