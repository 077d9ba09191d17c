"""What decides whether a block belongs to a page's main text, on made-up pages."""

import time

import pytest

from hoptally.llm import html_text

ARTICLE = "<p>" + "Plain words of an article that goes on for a while. " * 12 + "</p><p>Short.</p>"


@pytest.mark.parametrize(
    "element",
    [
        'article class="post comments-open"',
        'main class="with-comments"',
        'div class="content has-sidebar"',
        'div class="entry social-ready"',
        'div class="story promo"',
    ],
)
def test_one_word_does_not_condemn_an_article(element):
    page = f"<body><nav><a href=/>Home</a></nav><{element}>{ARTICLE}</{element.split()[0]}><footer>Someone</footer></body>"
    assert html_text.main_text(page).endswith("for a while.\nShort.")


def test_much_text_outweighs_a_name():
    assert html_text.main_text(f'<div class="widget">{ARTICLE * 4}</div>').count("Short.") == 4
    assert html_text.main_text(f'<div class="widget"><p>Buy this now.</p></div>{ARTICLE}').startswith("Plain")


def test_the_cut_keeps_a_doubtful_block_with_its_neighbours():
    long = "<div>" + "Plain words in a page without any names. " * 6 + "</div>"
    page = html_text._Blocks()
    page.feed(f"{long}<div>Ok.</div>{long}<div><a href=/>More</a></div>")
    page.close()
    assert [verdict > 0 for _, verdict, _ in page.blocks] == [True, False, True, False]
    text = html_text.main_text(f"{long}<div>Ok.</div>{long}<div><a href=/>More</a></div>")
    assert "\nOk.\n" in text and "More" not in text


def test_comments_stay_out_however_long():
    assert html_text.main_text(f"{ARTICLE}<section id=comments><article>{ARTICLE * 9}</article></section>").count("Short.") == 1


def test_very_long_pages_take_seconds():
    page = "<p>Some plain text.</p><p><a>link</a></p><div class=sidebar><p>x</p></div>" * 30_000
    start = time.monotonic()
    assert html_text.main_text(page).count("Some plain text.") == 30_000
    assert time.monotonic() - start < 60
