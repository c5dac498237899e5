import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.llm.languages import declared_language, visible_text

HIDDEN = re.compile(rb"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]{1,9};")
DECLARED = re.compile(rb"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""")
pieces = ["<script", "</script", "<STYLE", "</style ", "<!--", "--", ">", "<", "&amp;", "&", ";", "text", " ", "<html", " lang=", '"de"', "fr", "\n", "é"]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(pieces), max_size=25).map("".join))
def test_equals_one_pattern(page):
    html = page.encode()
    assert visible_text(html) == HIDDEN.sub(b" ", html)
    found = DECLARED.search(html)
    assert declared_language(html) == (found and found[1].lower().decode())


def test_broken_pages_take_one_pass():
    start = time.perf_counter()
    for piece in (b"<script ", b"<script >", b"<!-- ", b"<", b"<html ", b"<style></script>", b"&am"):
        html = piece * (1_000_000 // len(piece))
        visible_text(html), declared_language(html)
    assert time.perf_counter() - start < 15
