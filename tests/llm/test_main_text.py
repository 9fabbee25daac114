"""Tests for HTML block parsing, RNN gradients and main text extraction on unseen layouts."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listweave.llm.html_blocks import read_blocks
from listweave.llm.main_text import (
    label_blocks_from_markup,
    extract_main_text,
    main_texts,
)
from listweave.llm.page_layouts import generate_synthetic_page
from listweave.llm.recurrent import ForwardPass, init_weights
from listweave.llm.tables import read_corpus_table
from tests.llm.helpers import collect_ordered, generate_text, read_sample_rows, table

TITLE = "Harbour council approves the new ferry"
PARAGRAPHS = [
    " ".join(generate_text(n_words, n_words).split()) + "."
    for n_words in (60, 35, 4, 80)
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
)
REMARK = generate_text(40, 1) + "."
BLURB = generate_text(25, 2) + "."
TAGS = "p div li td tr h1 h2 a b body svg script nav hr".split()
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{}/>", "<{} hidden>x")
]
LAYOUTS = {
    "tags": f"""<header><h1>The Daily</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}</article>
        <section id=comments><h2>Comments</h2><article><p>{REMARK}</p></article></section></main>
        <aside><h3>About</h3><p>{BLURB}</p></aside><footer><p>{BLURB}</p></footer>""",
    "class names": f"""<div class=cookie-bar>{BLURB}</div><div id=topMenu><ul>{LINKS}</ul></div>
        <div class=wrap><div class=post><h1>{TITLE}</h1><div class=entry-content>{BODY}
        <div class="ad-slot">{BLURB}</div></div></div>
        <div class=comment-list><div class=comment><p>{REMARK}</p><p>{REMARK}</p></div></div>
        <div class=sidebar><p>{BLURB}</p></div></div><div class=site-footer>{BLURB}</div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>Most read</h3><ul>{LINKS}</ul></div></div><div>© The Daily</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><div><h1>{TITLE}</h1>{BODY}</div></table>
        <div>Copyright</div>""",
    "a section for each paragraph": f"""<nav><ul>{LINKS}</ul></nav><main><h1>{TITLE}</h1>
        {BODY.replace("<p>", "<section><p>").replace("</p>", "</section>")}</main>""",
    "furniture within": f"""<article><h1>{TITLE}</h1>{BODY}<aside><p>{BLURB}</p></aside>
        <form><p>{BLURB}</p><input></form><div class=share><ul>{LINKS}</ul></div>
        <section class=comments><p>{REMARK}</p></section></article>""",
    "form around all": f"""<form><nav><ul>{LINKS}</ul></nav>
        <div id=content><h1>{TITLE}</h1>{BODY}</div></form>""",
    "bare": f"<body><h1>{TITLE}</h1>{BODY}</body>",
    "bare between furniture": f"""<body><nav><ul>{LINKS}</ul></nav><h1>{TITLE}</h1>{BODY}
        <footer>{BLURB}</footer></body>""",
}


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a &amp;\n b&#33; <b>c</b>d<br>e&nbsp;</p>", ["a & b! cd e"]),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul>five",
            "one two three four five".split(),
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- c -->x',
            ["x"],
        ),
        (
            "<div hidden><p>a</div><p>b<span style='display: none'>c</span>d</i></div>",
            ["bd"],
        ),
        ("<h1>a</h2>b<hr>c<select><option>d</select>", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p>&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        ("<![bogus]><?pi?><p>1 < 2", ["1 < 2"]),
        ("a<!-->b<!-- <p> -->c<P title='>' HIDDEN>d</P><svg/><br/>e", ["abc", "e"]),
        ("x" + "<a " * 200_000, ["x"]),
        ("x" + "<!-- " * 200_000, ["x"]),
    ],
    ids=range(11),
)
def test_parses_blocks_from_malformed_html(page, texts):
    assert [block.text for block in read_blocks(page)] == texts


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3), max_size=60))
def test_main_text_is_subset_of_blocks_for_arbitrary_html(block_labeller, parts):
    [text] = main_texts(["".join(parts)], block_labeller)
    assert set(text.split("\n")) <= {
        "",
        *(block.text for block in read_blocks("".join(parts))),
    }


def test_markup_labels_require_explicit_article_markup():
    labels = label_blocks_from_markup(read_blocks(LAYOUTS["furniture within"]))
    assert labels == [True] * 5 + [False] * 6
    assert label_blocks_from_markup(read_blocks(LAYOUTS["no hints"])) is None


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    weights = {name: w.astype(float) for name, w in init_weights(4, 3, rng).items()}
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    lengths = [3, 0, 5, 1]

    def compute_loss() -> float:
        logits = ForwardPass(weights, features, lengths).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    baseline_loss = compute_loss()
    for name, gradient in (
        ForwardPass(weights, features, lengths).gradients(labels).items()
    ):
        for index in np.ndindex(gradient.shape):
            weights[name][index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[name][index] -= 1e-6


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(2)
    weights = init_weights(4, 8, rng)
    features = rng.normal(size=(8, 4))
    for index in (0, 2):
        perturbed = features.copy()
        perturbed[index] += 1
        logits = (
            ForwardPass(weights, batch, [3, 5]).logits
            for batch in (features, perturbed)
        )
        assert np.isclose(*logits).tolist() == [False] * 3 + [True] * 5


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(block_labeller, layout):
    assert main_texts([LAYOUTS[layout]], block_labeller)[0].split("\n") == [
        TITLE,
        *PARAGRAPHS,
    ]


def test_block_label_accuracy_on_held_out_layouts(block_labeller):
    rng = random.Random(99)
    words = generate_text(5000).split()
    pages, articles = zip(
        *(generate_synthetic_page(words, rng) for _ in range(200)), strict=True
    )
    is_correct = [
        (block.text in article) == (block.text in text.split("\n"))
        for page, article, text in zip(
            pages, articles, main_texts(pages, block_labeller), strict=True
        )
        for block in read_blocks(page)
    ]
    assert np.mean(is_correct) > 0.98


def test_extracts_exact_article_from_held_out_sample_pages(
    spark, sample_tables, block_labeller
):
    def extract_article_text(page):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    extracted_df = extract_main_text(
        read_corpus_table(spark, sample_tables, "pages"), block_labeller
    )
    expected = map(extract_article_text, read_sample_rows(sample_tables, "pages"))
    assert collect_ordered(extracted_df, "text", "page_id") == list(expected)


def test_empty_pages_return_empty_text_and_long_pages_are_not_truncated(
    spark, block_labeller
):
    pages = [None, "", "<html><script>x</script>", f"<article>{BODY * 1000}</article>"]
    pages_df = table(spark, enumerate(pages), "doc_id int, html string")
    texts = collect_ordered(extract_main_text(pages_df, block_labeller), "text")
    assert texts == ["", "", "", "\n".join(PARAGRAPHS * 1000)]
