"""Tests for HTML parsing, exact inference and extraction from held-out pages. All pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm import dom
from skytally.llm.dom_features import PageFeatures, extract_features
from skytally.llm.html_extraction import extract_main_text, train
from skytally.llm.tree_model import TreeModel
from tests.llm.corpus import random_text, table
from tests.support.compare import values

MARKUP_TOKENS = "<p> </p> <div> </div> <li> <h1> <svg> <a> x & < <![ <!--".split()
LABELLED_PAGES_SCHEMA = "html STRING, main_text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, text STRING"


def labelled_page(seed: int) -> tuple[str, str]:
    rng = Random(seed)
    lines = [random_text(rng, rng.choice([1, 8, 60])) for _ in range(rng.randint(2, 7))]
    boilerplate = [
        f'<nav><a href="/">{random_text(rng, 2)}</a></nav>',
        f'<div class="ad">{random_text(rng, 20)}</div>',
        f"<aside><p>{random_text(rng, 50)}</p></aside>",
        f"<footer>{random_text(rng, 9)}</footer>",
        f'<div id="comments"><article><p>{random_text(rng, 90)}</p></article></div>',
        f"<form><label>{random_text(rng, 3)}</label><input></form>",
    ]
    rng.shuffle(boilerplate)
    start_tag, end_tag = rng.choice(
        [("<article>", "</article>"), ('<div class="post">', "</div>")]
    )
    article = f"<h1>{lines[0]}</h1>{boilerplate.pop()}" + "".join(
        f"<p>{line}" for line in lines[1:]
    )
    return "".join(
        [*boilerplate[:2], start_tag, article, end_tag, *boilerplate[2:]]
    ), "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_page, range(300)),
        (None, "no page"),
        ("<p>no label", None),
        ("", ""),
    ]
    return train(table(spark, LABELLED_PAGES_SCHEMA, rows), max_pages=250)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;\n b&nbsp;&#x1D518; <b>c</b>d<br>e<p>f", ["a & b 𝔘 cd", "e", "f"]),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<ul><li>a<li>b</ul>c<table><tr><td>d<td>e<tr><td>f</table>", list("abcdef")),
        ("<p>a <span hidden><span>x</span>y</span>b<button>z</button></p>", ["a b"]),
        ('<div style="display: none"><p>x</div></span>a &lt;p&gt;<![if x]>', ["a <p>"]),
    ],
)
def test_parses_text_blocks(html, blocks):
    assert [node.text for node in dom.parse(html) if node.text] == blocks


@given(st.lists(st.sampled_from(MARKUP_TOKENS)))
def test_arbitrary_markup_produces_valid_tree(tokens):
    tree = extract_features("".join(tokens))
    assert all(parent < node for node, parent in enumerate(tree.parents))
    assert all(text or node in tree.parents for node, text in enumerate(tree.texts))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = [-1, 0, 0, 1, 1, 3]
    feature_index = {str(node): node + 1 for node in range(6)}
    model = TreeModel(feature_index, rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    expected = np.zeros((6, 3))
    for states in product(range(3), repeat=6):
        score = sum(model.weights[node + 1, state] for node, state in enumerate(states))
        score += sum(
            model.transitions[states[parents[n]], states[n]] for n in range(1, 6)
        )
        expected[range(6), states] += np.exp(score)
    tree = PageFeatures(parents, [[name] for name in feature_index])
    first, empty, second = model.marginals([tree, PageFeatures(), tree])
    assert first == pytest.approx(expected / expected[0].sum()) == second
    assert len(empty) == 0


def test_exact_match_accuracy_on_held_out_pages(spark, model):
    pages = {seed: labelled_page(seed) for seed in range(1000, 1200)}
    rows = [
        (seed, "https://example.org", html, "clashing")
        for seed, (html, _) in pages.items()
    ]
    actual = values(
        extract_main_text(table(spark, PAGES_SCHEMA, rows), model), "page_id", "text"
    )
    assert len(actual) == 200
    assert sum(text == pages[seed][1] for seed, text in actual) >= 198


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    long_html = (
        "<article><h1>Title</h1>" + "<p>line after line</p>" * 60_000 + "</article>"
    )
    nested_html = "<div>" * 5000 + "<article><h1>Deep</h1><p>down here</p></article>"
    rows = [
        (1, None, None),
        (2, None, ""),
        (3, None, long_html),
        *[(None, None, nested_html)] * 2,
    ]
    actual = values(extract_main_text(table(spark, PAGES_SCHEMA, rows), model), "text")
    assert actual[:3] == ["", "", "Title" + "\nline after line" * 60_000]
    assert actual[3:] == ["Deep\ndown here"] * 2


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert extract_main_text(table(spark, PAGES_SCHEMA, []), model).collect() == []
    untrained_model = train(table(spark, LABELLED_PAGES_SCHEMA, []))
    page = table(spark, PAGES_SCHEMA, [(1, None, labelled_page(1)[0])])
    assert values(extract_main_text(page, untrained_model), "text") == [""]
