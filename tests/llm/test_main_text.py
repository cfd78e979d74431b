"""Main text extraction: exact marginals, labelled layouts and odd pages.  All pages are made up for the tests."""

from itertools import product

import numpy as np
import pytest

from postlens.llm.dom import FEATURES, block_features, parse_page
from postlens.llm.labelled_layouts import LayoutWriter
from postlens.llm.main_text import Forest, extract_main_text, joint_marginals, labelled_page, main_text_model


@pytest.fixture(scope="module")
def model():
    return main_text_model()


def test_marginals_equal_the_sum_over_all_labelings():
    pages = [parse_page(s) for s in ("<div class=a>x<p>one two.<p>b</div><ul><li>c<li>d</ul>", "", "<p>alone")]
    weights = np.random.default_rng(3).normal(0, 1, (2, FEATURES))
    found = joint_marginals(Forest.of(pages), weights)
    expected = []
    for page in pages:
        features, total = block_features(page), 0.0
        joint = np.zeros((2, len(page.tags)))
        for labels in product((0, 1), repeat=len(page.tags)):
            above = [labels[up] if up >= 0 else 0 for up in page.parents]
            mass = np.exp(sum(weights[a, list(f)].sum() for x, a, f in zip(labels, above, features) if x))
            total += mass
            for block, x in enumerate(labels):
                joint[above[block], block] += x * mass
        expected.append(joint / total)
    np.testing.assert_allclose(found, np.concatenate(expected, axis=1), rtol=1e-9)


def test_new_layouts_are_labelled_right(model):
    writer, wrong, blocks = LayoutWriter(seed=77), 0, 0
    for _ in range(200):
        page, labels = labelled_page(writer.page())
        main = joint_marginals(Forest.of([page]), model).sum(axis=0) >= 0.5
        shown = {block for block, text, _ in page.pieces if text.strip()}
        wrong += sum(main[b] != labels[b] for b in shown)
        blocks += len(shown)
    assert wrong < 0.02 * blocks


PAGES = {
    None: "",
    "": "",
    "<nav><a href=/>Home</a></nav>": "",
    """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav class=menu><ul><li><a href=/a>Start</a><li><a href=/b>News</a></ul></nav><div class="cookie-banner">We use cookies.</div>
    <article><h1>Caf&eacute;  &amp; bar</h1><p>A <b>bold</b>\n  step.<p>Second<br>line &lt;p&gt;.<!-- <p>gone</p> --><script>x</script>
    <section class="comments"><h3>Comments</h3><div class="comment"><p>I disagree with all this.</p></div></section></article>
    <aside class=sidebar><p>Related posts</p></aside><form class=search>Search <input></form><footer>&copy; us</footer>""": "Café & bar A bold step. Second line <p>.",
}


def test_pages_of_every_kind(spark, model):
    long = " ".join(f"word{i}." for i in range(50_000))
    pages = PAGES | {f"<nav><a>x</a></nav><article><p>{long}</p></article>": long, "<div>" * 3000 + "</p>" * 3000: ""}
    rows = [(i, source, "kept") for i, source in enumerate([*pages, None])]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model)
    assert got.columns == ["page_id", "html", "text"]
    assert [r["text"] for r in got.orderBy("page_id").collect()] == [*pages.values(), ""]


def test_no_pages(spark, model):
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string"), model).collect() == []
