"""Tests that the decision tree extracts articles from layouts it was not trained on. All pages are synthetic."""

import random
import re
from html import unescape

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    run_duckdb_query,
    generate_text,
    with_colliding_columns,
)
from tests.llm.sites import SyntheticPage
from tests.support import create_df, sample_folder, tuples
from tillbook.llm.__main__ import main
from tillbook.llm.decision_tree import predict, build_tree
from tillbook.llm.documents import TABLE_SCHEMAS
from tillbook.llm.extraction import (
    load_builtin_pages,
    extract_text,
    fit_tree,
    extract_main_text,
    train_tree,
)

TREE = train_tree(load_builtin_pages())

MENU = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(6))
LAYOUTS = {
    "semantic": "<header><p>{short}</header><nav><ul>{menu}</ul></nav><main><article><h1>{title}</h1>{body}</article>"
    "<section class='user-comments'><p>{long}</section></main><aside><p>{long}</aside><footer>{short}</footer>",
    "named boxes": "<div id=topNav><ul>{menu}</ul></div><div class=cookieBar>{long}</div><div class=post>"
    "<h1>{title}</h1>{body}<div class='ad-slot'>{long}</div></div><div id=sidebar><p>{long}</div>"
    "<div id=footer>{short}</div>",
    "nameless boxes": "<div><ul>{menu}</ul></div><div>{short}</div><div><div><h1>{title}</h1>{body}</div>"
    "<div><div><p>{long}</div><div><p>{long}</div></div></div><div>{short}</div>",
    "table": "<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<tr><td colspan=2>{short}</table>",
    "one big form": "<form><ul class=menu>{menu}</ul><div><h1>{title}</h1>{body}</div><div>{short}</div></form>",
    "comment as article": "<div><h1>{title}</h1>{body}</div><div><article><p>{long}</article></div>",
    "no main title": "<div>{long}</div><div role=main><h2>{title}</h2>{body}</div><div><p>{long}<p>{long}</div>",
    "misleading class": "<button>Menu<div class='post has-comments'><h1>{title}</h1>{body}</div><p>{short}",
    "boxed title": "<div id=content><div class=entry-header><h1>{title}</h1></div>{body}</div><div>{long}</div>",
    "flat": "<ul>{menu}</ul><h1>{title}</h1>{body}<ul>{menu}</ul><div>{short}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_unseen_layouts(layout):
    num_correct = 0
    for seed in range(40):
        title, paragraphs = generate_text(seed, 6), [
            generate_text(seed + n, num_words)
            for n, num_words in enumerate([45, 3, 80, 20 + seed])
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page = LAYOUTS[layout].format(
            menu=MENU,
            title=title,
            body=body,
            short=generate_text(99, 7),
            long=generate_text(98, 90),
        )
        num_correct += extract_main_text(page, TREE) == "\n".join([title, *paragraphs])
    assert num_correct >= 38


def test_keeps_paragraphs_and_removes_boilerplate_on_random_pages():
    pages = [SyntheticPage(seed) for seed in range(1000, 1400)]
    extracted = [extract_main_text(page.html, TREE).split("\n") for page in pages]
    assert sum(
        blocks == page.article for blocks, page in zip(extracted, pages)
    ) >= 0.95 * len(pages)
    assert sum(
        set(page.article) <= set(blocks) for blocks, page in zip(extracted, pages)
    ) >= 0.99 * len(pages)


@pytest.mark.parametrize(
    ("box", "is_article"),
    [
        ("<article><b>{0}</b><p>{1}</article>", False),
        ("<div><div><a href=/u>{0}</a> today</div>{1}</div>", False),
        ("<li><h4>{0}</h4><p>{1}</p><a href=#r>Reply</a></li>", False),
        ("<section><h2>{0}</h2><p>{1}</section>", True),
        ("<li>{0}<ul><li>{1}</ul></li>", True),
    ],
)
def test_removes_unmarked_comments_but_keeps_sections_and_nested_lists(box, is_article):
    intro = [generate_text(1, 5), generate_text(2, 40)]
    parts = [(name, generate_text(n, 60)) for n, name in enumerate(["Ba", "Ne", "Ri"])]
    page = "<article><h1>{}</h1><p>{}<div>{}</div>".format(
        *intro, "".join(box.format(*part) for part in parts)
    )
    assert extract_main_text(page, TREE).split("\n") == intro + [
        text for part in parts for text in part if is_article
    ]


def test_includes_chapters_after_title_section():
    blocks = [
        generate_text(n, num_words) for n, num_words in enumerate([4, 30] + [3, 60] * 3)
    ]
    page = (
        "<div><div><h1>{}</h1><p>{}</div>"
        + "<div><h2>{}</h2><p>{}</div>" * 3
        + "</div><div>Imprint</div>"
    )
    assert extract_main_text(page.format(*blocks), TREE).split("\n") == blocks


def test_prefers_cjk_article_over_boilerplate_with_more_words():
    paragraphs = ["山川草木" * 30, "春夏秋冬" * 30]
    page = f"<div><p>{generate_text(1, 20)}<p>{generate_text(2, 20)}</div><div><p>{'<p>'.join(paragraphs)}</div>"
    assert extract_main_text(page, TREE).split("\n") == paragraphs


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;amp; b &lt;p&gt; &#233;&nbsp;\n\t c", "a &amp; b <p> é c"),
        ("<p>un<b>broken</b> <i>words<p>next", "unbroken words\nnext"),
        ("<p>one<br>line<br> <br>two", "one line\ntwo"),
        ("<p>a<script>x = '</p>'</SCRIPT><style>p{}</style><!-- <p>no --> b", "a b"),
        ('<p title="a > b">1 < 2</p></div></span><p hidden>no</p>', "1 < 2"),
        ("<p>cut short<a href='x", "cut short"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_html_like_a_browser(html, text):
    assert extract_main_text(f"<title>no</title><article>{html}", TREE) == text


def test_malformed_html_yields_normalised_non_empty_blocks():
    rng = random.Random(0)
    tags = "html body main article div h1 p li td tr form nav header a br script button svg".split()
    fragments = [
        f"<{slash}{tag}{attrs}>"
        for tag in tags
        for slash in ("", "/")
        for attrs in ("", " class='post ad'")
    ]
    fragments += [
        "<",
        ">",
        "<!--",
        "-->",
        "&",
        "&#0;",
        "='",
        " \n",
        "word",
        generate_text(1, 30),
    ] * 4
    for _ in range(1500):
        text = extract_main_text(
            "".join(rng.choices(fragments, k=rng.randrange(40))), TREE
        )
        assert not text or all(
            block == " ".join(block.split()) != "" for block in text.split("\n")
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>menu</nav>"),
        (4, "u", f"<article><p>{LONG_TEXT}"),
    ]
    rows += [(5, "u", "<article><p>😀")] * 2
    expected_texts = ["", "", "", LONG_TEXT, "😀", "😀"]
    result_df = extract_text(
        with_colliding_columns(
            create_df(spark, TABLE_SCHEMAS["pages"], rows)
        ).selectExpr("*", "1 as text")
    )
    assert tuples(result_df) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
    assert extract_text(create_df(spark, TABLE_SCHEMAS["pages"], [])).isEmpty()


def test_cli_writes_article_text_for_every_sample_page(spark, tmp_path):
    sf_dir, expected = sample_folder("sf0.01"), {}
    for page in run_duckdb_query(sf_dir, "FROM pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        expected[page["page_id"]] = "\n".join(
            " ".join(words) for words in blocks if words
        )
    main(["main_texts", sf_dir, str(tmp_path)])
    assert (
        dict(tuples(spark.read.parquet(str(tmp_path)).select("page_id", "text")))
        == expected
    )


def test_fit_tree_trains_on_provided_dataframe(spark):
    pages = [
        (f"<p>{generate_text(n, 30)}<p>{generate_text(n, 3)}", generate_text(n, 3))
        for n in range(12)
    ]
    tree = fit_tree(
        create_df(spark, "html string, text string", [*pages[:10], (None, None)])
    )
    assert [extract_main_text(html, tree) for html, _ in pages[10:]] == [
        text for _, text in pages[10:]
    ]


def test_tree_learns_two_feature_rule_despite_one_noisy_label():
    features = np.random.default_rng(0).integers(10, size=(300, 3)).astype(float)
    true_labels = (features[:, 0] > 4) & (features[:, 2] < 3)
    tree = build_tree(
        features, true_labels ^ (np.arange(300) == 7), depth=5, least_gain=1
    )
    assert [predict(tree, row) for row in features] == true_labels.tolist()
