"""Pages whose optional tags are left out. All pages here are made up."""

from __future__ import annotations

from strongroom.llm.html_text import leaf_blocks


def test_the_head_ends_where_the_text_begins():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><script>x</script>\n"
    for page in (f"{head}<h1>A</h1><p>Text", f"{head}</head><body><h1>A</h1><p>Text</body>", f"{head}<body><h1>A</h1><p>Text"):
        assert [text for text, _, _ in leaf_blocks(page)] == ["A", "Text"]
    assert [text for text, _, _ in leaf_blocks(f"{head}Bare <b>text</b><p>More")] == ["Bare text", "More"]
