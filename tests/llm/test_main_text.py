"""Tests for wrapper inference and article extraction, using synthetic sites and malformed markup."""

import html
import random
import re
import string
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maisonry.llm import markup, wrappers
from maisonry.llm.article import extract_page_text
from maisonry.llm.main_text import extract_main_text, infer_wrappers
from maisonry.llm.markup import parse_page
from maisonry.llm.queries import page_texts
from tests.llm.corpus import random_text, read_sample_rows, add_conflicting_columns
from tests.support import make_df, collect_dicts, collect_tuples


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def build_wrapper(sources):
    wrapper = parse_page(sources[0])
    for source in sources[1:]:
        wrapper = wrappers.generalise([wrapper, parse_page(source)])
    return wrappers.loads(wrappers.dumps(wrapper))


def make_article(n: int) -> list[str]:
    return [
        random_text(n, 5),
        *(
            random_text(100 * n + part, 3 if n == 7 else 60)
            for part in range(1, 2 + n % 4)
        ),
    ]


def make_unmarked_page(n: int) -> str:
    """Build a page with no semantic tags or class names that identify the article."""
    title, *paragraphs = make_article(n)
    menu = "".join(
        f'<a href="/{link}">{random_text(link, 2)}</a> ' for link in range(n, n + 6)
    )
    notice = "<div>We store small files on your device.</div>" * (n % 2)
    thread = "".join(
        f"<div><h4>{random_text(c, 1)}</h4><div>{random_text(n + c, 25)}</div></div>"
        for c in range(n % 9)
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<body><div>{menu}</div>{notice}<div><h1>{title}</h1><div><div>{body}<div>Tell your friends!</div></div>"
        f"<div>{random_text(-n, 12)}</div></div><div>{thread}</div></div><div>{random_text(0, 300)}</div>"
    )


def make_marked_page(n: int) -> str:
    title, first, *rest = make_article(n)
    return (
        f'<form><header><h1>Site</h1></header><div class="has-sidebar"><article class="post-{n}">'
        f"<header><h1>{title}</h1><p>by {random_text(n, 2)}</p></header><p>{first}<button>Like</button></p>"
        f'<div class="ad-slot">{random_text(-n, 90)}</div>{"".join(f"<blockquote>{text}</blockquote>" for text in rest)}'
        f'<section id="comments"><article><p>{random_text(n + 1, 400)}</article></section></article>'
        f"<aside>{random_text(n + 2, 300)}</aside></div><footer>end</footer></form>"
    )


def test_extracts_article_blocks_from_sample(spark, sample):
    def reference_text(source):
        article_html = (
            (source or "").partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]+>", article_html)
                ),
            )
        )

    rows = read_sample_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, reference_text(source), len(reference_text(source)))
        for page_id, url, source in sorted(rows)
    ]
    assert collect_tuples(page_texts(spark, sample)) == expected


def test_mismatches_become_slots_optionals_and_repeated_groups():
    def make_page(title, on_sale, num_rows):
        cells = "".join(
            f"<div class=k>{title}{row}</div><div class=v>{row}</div>"
            for row in range(num_rows)
        )
        return f"<div class=top>Shop</div><div class=title>{title}</div>{'<div class=sale>Sale</div>' * on_sale}{cells}"

    assert str(
        build_wrapper(
            [make_page("A", 0, 1), make_page("B", 1, 3), make_page("C", 0, 2)]
        )
    ) == (
        "<div.top>#literal</><div.title>#slot</>(<div.sale>#literal</>)?(<div.k>#slot</><div.v>#slot</>)+"
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_each_host_uses_its_own_wrapper(spark, broadcast_bytes):
    rows = [
        (n, f"https://Plain.example/{n}", make_unmarked_page(n)) for n in range(1, 60)
    ]
    rows += [
        (n, f"http://user@marked.example:80/?p={n}", make_marked_page(n))
        for n in range(60, 70)
    ]
    result_df = extract_main_text(
        make_pages_df(spark, rows), max_broadcast_bytes=broadcast_bytes
    )
    assert collect_tuples(result_df, "page_id", "text") == [
        (n, "\n".join(make_article(n))) for n in range(1, 70)
    ]
    assert extract_page_text(make_unmarked_page(7)) != "\n".join(make_article(7))


def test_wrappers_count_every_page_and_stay_small_with_outliers(spark):
    def make_outlier_page(n):
        return (
            "".join(
                f"<div class={name}>{n}</div>" for name in random_text(n, 40).split()
            )
            + make_unmarked_page(n).upper()
        )

    rows = [
        (n, "http://h/", make_unmarked_page(n) if n % 20 else make_outlier_page(n))
        for n in range(1, 1001)
    ]
    wrappers_df = infer_wrappers(make_pages_df(spark, rows).repartition(7), fan_in=10)
    serialized = [wrapper for (wrapper,) in collect_tuples(wrappers_df, "wrapper")]
    page_counts = [wrappers.loads(wrapper).seen for wrapper in serialized]
    assert (
        sum(page_counts) == len(rows)
        and max(page_counts) >= 950
        and max(map(len, serialized)) < 20_000
    )
    actual = collect_tuples(
        extract_main_text(make_pages_df(spark, rows), wrappers_df), "page_id", "text"
    )
    assert [row for row in actual if row[0] % 20] == [
        (n, "\n".join(make_article(n))) for n, _, _ in rows if n % 20
    ]


def make_layout_page(layout: int, n: int, extra: str = "") -> str:
    """Build a page with a static notice in the article container and a static sibling block longer than any article."""
    class_name = "x" + "".join(chr(ord("a") + int(digit)) for digit in str(layout))
    title, *paragraphs = make_article(n)
    body = f"<h1>{title}</h1>{''.join(f'<p>{text}' for text in paragraphs)}<div>Notice {layout}</div>{extra}"
    return f"<div class={class_name}><div>{body}</div><div>{random_text(-layout, 900)}</div></div>"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_removes_static_text_on_host_with_hundreds_of_layouts(spark, broadcast_bytes):
    def make_page(n):
        return make_layout_page(n // 8, n, "<div>Closed on Sundays.</div>" * (n % 2))

    rows = [(n, "http://h/", make_page(n)) for n in range(8, 8 * 201)]
    result_df = extract_main_text(
        make_pages_df(spark, rows), max_broadcast_bytes=broadcast_bytes
    )
    assert collect_tuples(result_df, "page_id", "text") == [
        (n, "\n".join(make_article(n))) for n, _, _ in rows
    ]


def test_duplicate_article_is_not_boilerplate_even_if_wrapper_lacks_its_layout(spark):
    article_ids = [*range(10, 30), *[30] * 6]
    rows = [
        (i, "http://h/", f"{make_layout_page(1, n)}<div>Visitor {i}</div>")
        for i, n in enumerate(article_ids)
    ]
    mismatched_wrappers_df = infer_wrappers(make_pages_df(spark, rows)).withColumn(
        "wrapper", F.lit(wrappers.dumps(parse_page(make_marked_page(1))))
    )
    result_df = extract_main_text(make_pages_df(spark, rows), mismatched_wrappers_df)
    assert collect_tuples(result_df, "page_id", "text") == [
        (i, "\n".join(make_article(n))) for i, n in enumerate(article_ids)
    ]


def test_extracts_page_that_does_not_match_template():
    assert extract_page_text(
        make_marked_page(3), build_wrapper([make_unmarked_page(n) for n in range(1, 9)])
    ) == "\n".join(make_article(3))


def test_keeps_article_shared_by_all_pages_of_host():
    sources = [
        f"<div>{random_text(n, 9)}</div><article><h1>Same</h1><p>Always the same.</article>"
        for n in range(9)
    ]
    assert (
        extract_page_text(sources[0], build_wrapper(sources))
        == "Same\nAlways the same."
    )


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<P title='a>b'> x &amp;amp;\n\t<B>y</b>z&#233;&nbsp;&lt;p&gt; <p>1 < 2",
            "x &amp; yzé <p>\n1 < 2",
        ),
        (
            "<p>a<script>'</p><p>no'</script><!-- <p>no --><style>p{}</style>b<br>c<img alt=no>",
            "ab\nc",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p hidden>no<p><a href=x>e</a>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<nav><a href=x>no</a><article><h1>t</h1><p>a</p></article><p>no <a href=",
            "t\na",
        ),
        ("just text<!-- never closed", "just text"),
        (f"<p>&#{'9' * 5000};&#000000000065;", "�A"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(7),
)
def test_markup_edge_cases(source, text):
    assert extract_page_text(source) == text


@pytest.mark.parametrize(
    "furniture",
    [
        "<span class=ad><span>no</span> no</span>",
        "<button>no<br><div>no</div></button>",
        "<ins class=ad><p>no</p><p>no</p></ins>",
        "<a class=sponsored href=x>no</a>",
        "<span class=ad>never closed",
        "<div><span class=ad>closed too late</div></span>",
        "<!-->",
        "<!-- no --!>",
    ],
)
def test_removes_inline_boilerplate_and_keeps_surrounding_text(furniture):
    assert (
        extract_page_text(f"<article><h1>t</h1><p>a</p>{furniture}<p>b</p></article>")
        == "t\na\nb"
    )


@pytest.mark.parametrize(
    "source",
    [
        '<article class="post category-social tag-cookies has-comments"><h2>t</h2><p>a</p></article>',
        '<article><h1 class="page-header">t</h1><h2 id="related-work">a</h2></article>',
        "<article><h1>t</h1><p><a class=related href=x>a</a></p></article>",
        "<x-frame class=sidebar><article><h1>t</h1><p>a</p></article></x-frame>",
        "<header><nav>no</nav><div><h1>t</h1><p>a</p></div>",
    ],
)
def test_article_is_not_misclassified_as_boilerplate(source):
    assert extract_page_text(source) == "t\na"


_HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <article> <h1> <nav> <header> <td> <a_href=x> <div_class=a> <br> x y < &".split()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=30).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_alignment_assigns_each_block_to_exactly_one_slot(sources):
    def collect_blocks(term):
        return [
            *term.blocks,
            *(block for part in term.parts for block in collect_blocks(part)),
        ]

    *training_sources, target_source = [source.replace("_", " ") for source in sources]
    page = parse_page(target_source)
    wrapper = build_wrapper(training_sources)
    assert sorted(collect_blocks(wrappers.generalise([wrapper, page]))) == sorted(
        collect_blocks(page)
    )
    assert set(extract_page_text(target_source, wrapper).splitlines()) <= {
        text for _, text in collect_blocks(page)
    }


def test_wrapper_size_is_bounded_for_pages_without_shared_template(spark):
    rng = random.Random(1)
    sources = [
        "".join(rng.choices(_HTML_FRAGMENTS, k=200)).replace("_", " ")
        for _ in range(500)
    ]
    wrapper_rows = collect_tuples(
        infer_wrappers(
            make_pages_df(spark, [(0, "http://h/", source) for source in sources])
        ),
        "wrapper",
    )
    assert sum(wrappers.loads(wrapper).seen for (wrapper,) in wrapper_rows) == 500
    assert max(len(wrapper) for (wrapper,) in wrapper_rows) < 20 * max(
        len(wrappers.dumps(parse_page(s))) for s in sources
    )


_SIBLINGS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("abc"), st.sampled_from(["x", "y", "<p>x", "<h2>x</h2>y"])
    ),
    max_size=7,
)


@settings(max_examples=200, deadline=None)
@given(_SIBLINGS_STRATEGY, _SIBLINGS_STRATEGY)
def test_sibling_alignment_score_matches_exhaustive_search(left, right):
    left, right = (
        parse_page("".join(f"<div class={n}>{x}</div>" for n, x in side)).parts
        for side in (left, right)
    )

    def match_score(i, j):
        return 1 + wrappers._jaccard_similarity(
            wrappers._term_features(left[i]), wrappers._term_features(right[j])
        )

    @cache
    def best_score(i, j):
        pairs = (
            (a, b)
            for a in range(i, len(left))
            for b in range(j, len(right))
            if left[a].label == right[b].label
        )
        return max(
            (match_score(a, b) + best_score(a + 1, b + 1) for a, b in pairs), default=0
        )

    assert sum(
        match_score(i, j) for i, j in wrappers._find_best_alignment(left, right)
    ) == pytest.approx(best_score(0, 0))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=7), min_size=2, max_size=4))
def test_wrapper_as_regex_matches_all_source_pages(class_sequences):
    wrapper = build_wrapper(
        [
            "".join(f"<div class={name}>x</div>" for name in names)
            for names in class_sequences
        ]
    )
    pattern = re.sub(r"<div\.(.)>#literal</>", r"\1", str(wrapper))
    assert all(re.fullmatch(pattern, names) for names in class_sequences)


def make_page_with_comments(layout: int, n: int, fields: int = 2) -> str:
    """Build a page with an article and a longer comment thread that cannot be distinguished by class name.

    Each comment is a sequence of ``fields`` sibling elements.
    """
    class_name, (title, *paragraphs) = "x" + "".join(
        chr(ord("a") + int(digit)) for digit in str(layout)
    ), make_article(n)
    cells = enumerate((12 + n % 5) * string.ascii_lowercase[:fields], 1000 * n)
    thread = "".join(
        f"<div class={cell}>{random_text(seed, 30 // fields)}</div>"
        for seed, cell in cells
    )
    article_html = f"<h1>{title}</h1>{''.join(f'<p>{text}' for text in paragraphs)}"
    return f"<div class={class_name}><div class=one>{article_html}</div><div class=two>{thread}</div></div>"


def test_multi_layout_extraction_is_independent_of_partitioning_and_duplicates(spark):
    rows = [
        (n, "http://h/", make_page_with_comments(n // 8, n)) for n in range(8, 8 * 41)
    ]
    input_dfs = make_pages_df(spark, rows).coalesce(1), make_pages_df(
        spark, 3000 * rows[:1] + rows[::-1]
    ).repartition(5)
    assert collect_tuples(infer_wrappers(input_dfs[0], fan_in=3)) == collect_tuples(
        infer_wrappers(input_dfs[1], fan_in=3)
    )
    for pages_df in input_dfs:
        result_df = extract_main_text(pages_df).distinct()
        assert collect_tuples(result_df, "page_id", "text") == [
            (n, "\n".join(make_article(n))) for n, _, _ in rows
        ]


@pytest.mark.parametrize("fields", [2, 6, 7, 25])
def test_wrapper_excludes_comments_of_any_field_count_without_keyword_hints(
    monkeypatch, fields
):
    monkeypatch.setattr(markup, "_FURNITURE_WORDS", frozenset())
    sources = {n: make_page_with_comments(1, n, fields) for n in range(8, 28)}
    wrapper = build_wrapper(list(sources.values()))
    for n, source in sources.items():
        assert (
            extract_page_text(source, wrapper)
            == "\n".join(make_article(n))
            != extract_page_text(source)
        )


@pytest.mark.parametrize("depth", [1, 63, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    first, second, third = ("<div>" * depth + make_marked_page(n) for n in (1, 2, 3))
    assert (
        extract_page_text(third)
        == extract_page_text(third, build_wrapper([first, second]))
        == "\n".join(make_article(3))
    )


@pytest.mark.parametrize(
    "template",
    [
        '<div class="page header-fixed"><h1>{0}</h1><p>{1}</p><p>{2}</p></div>',
        '<div class="post comments-open"><h2>{0}</h2><p>{1}</p><p>{2}</p></div>[<div class="comments">{3}</div>]',
        '<article><h1>{0}</h1><section id="related-work"><h2>Related work</h2><p>{1}</section>'
        '<section id="social-impact"><p>{2}</section>[<div class="ad-leaderboard">{3}</div>]</article>',
        "<main><h1>{0}</h1><div class=intro>{1}</div><div class=body><p>{2}</div><div class=end><p>{3}</div></main>",
        "<div><h1>{0}</h1><div><div class=intro><p>{1}</div><div class=body><p>{2}</div></div></div>[<div>{3}</div>]",
        "<article><h1>{0}</h1><div><h2>Ingredients</h2></div><table><tr><th>What<th>How much<tr><td>Flour<td>{1}"
        "</table><div><h2>Method</h2></div><div>{2}</div></article>",
        "<article><header><h1>{0}</h1>[<p>By {3}</p><p class=date>1 May.</p>]<p>{1}.</p></header><p>{2}</p></article>",
    ],
    ids=range(7),
)
def test_keeps_full_article_on_small_and_large_hosts(template):
    """Square brackets in the template mark content that is not part of the article."""

    def render(text, n):
        return text.format(
            *(
                random_text(10 * n + slot, num_words)
                for slot, num_words in enumerate([4, 6, 200, 5])
            )
        )

    sources = [render(re.sub(r"[][]", "", template), n) for n in range(12)]
    expected = "\n".join(
        filter(None, re.split("<[^>]+>", render(re.sub(r"\[.*?]", "", template), 0)))
    )
    assert [
        extract_page_text(sources[0], build_wrapper(sources[:count]))
        for count in (1, 2, 3, 12)
    ] == [expected] * 4


@pytest.mark.parametrize("links", [20, 290, 310, 25_000])
def test_flat_page_extraction_is_independent_of_page_length(links):
    def make_page(n, num_links):
        title, *paragraphs = make_article(n)
        notices = "".join(f"<div class=fixed>Notice {i}</div>" for i in range(98))
        menu = "".join(
            f"<div class=row><a href=/{i}>Page {n} {i}</a></div>"
            for i in range(num_links)
        )
        return f"{notices}<div class=story><h1>{title}</h1>{''.join(f'<p>{text}' for text in paragraphs)}</div>{menu}"

    assert extract_page_text(
        make_page(9, links), build_wrapper([make_page(n, n) for n in range(1, 7)])
    ) == "\n".join(make_article(9))


def test_alignment_is_independent_of_table_memory_limit(monkeypatch):
    rng = random.Random(2)
    sources = [
        "".join(rng.choices(_HTML_FRAGMENTS, k=200)).replace("_", " ")
        + make_unmarked_page(n)
        for n in range(30)
    ]
    expected = build_wrapper(sources)
    monkeypatch.setattr(wrappers, "_CELLS_IN_MEMORY", 1)
    assert build_wrapper(sources) == expected


def test_handles_edge_case_and_very_large_pages(spark):
    lines = [f"line {n}" for n in range(5000)]
    wide_html, deep_html = (
        "<article>" + "".join(f"<div>{line}{end_tag}" for line in lines)
        for end_tag in ("</div>", "")
    )
    rows = [
        (1, None, "<p>a"),
        (2, "http://h/", None),
        (3, "", ""),
        (None, "?", "b"),
        (4, "http://h/", wide_html),
    ]
    rows += [(5, "http://deep/", deep_html), (5, "http://deep/", deep_html)]
    expected = [
        (None, "b"),
        (1, "a"),
        (2, ""),
        (3, ""),
        *((n, "\n".join(lines)) for n in (4, 5, 5)),
    ]
    assert (
        collect_tuples(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(extract_main_text(make_pages_df(spark, []))) == []
