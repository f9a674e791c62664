"""Main text of made-up pages in layouts that differ from site to site."""

import time

import pytest

from sluice.llm.html_blocks import main_text, trained_tree

LONG = "The river rose in the night and took the old bridge with it, as everyone in the village had long said it would one day do, and nobody was hurt. " * 3
LONG = LONG.strip()


@pytest.mark.parametrize("page, text", [
    (f"<article><p>{LONG}</p></article><nav><a href=/>Home</a></nav><footer><a href=/p>Privacy policy</a><a href=/>Shop</a></footer>", LONG),
    (f"<div><p>{LONG}</p></div><footer><p>{LONG}</p></footer>", LONG),
    (f"<body><form action=/><div><h1>The bridge</h1><p>{LONG}</p></div></form></body>", f"The bridge\n{LONG}"),
    (f"<form><div>Search the whole site</div><input></form><div><h1>The bridge</h1><p>{LONG}</p></div>", f"The bridge\n{LONG}"),
    (f"<article><h1><a href=/b>The bridge</a></h1><p>{LONG}</p><h2><a href=#n>What next</a></h2><p>{LONG}</p></article>", f"The bridge\n{LONG}\nWhat next\n{LONG}"),
    (f"<article><p>{LONG}</p><p>It is 3 <b>less</b> than a<b and more.</p></article>", f"{LONG}\nIt is 3 less than a<b and more."),
])
def test_layouts(page, text):
    assert main_text(page, trained_tree()) == text


@pytest.mark.parametrize("part", ["x<y ", "<script ", "</ ", '<a ">x"', "<!", "<div></ul>", "<a '\"", "&amp <b", "<form><div>"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)), trained_tree())
    assert time.process_time() - start < 10
