import html
import re
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmwatch.llm import page_differencing, queries
from firmwatch.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from firmwatch.llm.page_lines import parse_page_lines
from tests.llm.support import (
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id BIGINT, url STRING, html STRING", rows)
    )


def make_plain_html(*lines: str) -> str:
    """Wrap each line in a plain ``<div>`` so the markup does not distinguish content from boilerplate."""
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.lists(st.integers(0, 4), max_size=40),
    st.sampled_from([4, 10**6]),
)
def test_alignment_is_a_longest_common_subsequence(left, right, trace_cells):
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_lengths = list(lengths)
        for i, right_item in enumerate(right):
            lengths[i + 1] = (
                prev_lengths[i] + 1
                if left_item == right_item
                else max(lengths[i], prev_lengths[i + 1])
            )
    with mock.patch.object(page_differencing, "_TRACE_CELLS", trace_cells):
        indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(left[i] in remaining for i in indices)


@pytest.mark.parametrize(
    "markup, lines",
    [
        ("<p>a<b>b</b> \n c&nbsp;d<br>e<p>f", ["ab c d", "e", "f"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">&lt;p&gt; &amp;amp;',
            ["<p> &amp;"],
        ),
        (
            "<p>1 < 2 <button>Buy</button></p></div><![odd]><td>&#233;</td><p>&nbsp;</p><a ",
            ["1 < 2", "é"],
        ),
    ],
)
def test_parses_html_into_text_lines(markup, lines):
    assert parse_page_lines(markup).texts == lines


def test_differencing_removes_section_boilerplate_without_markup_hints(strained):
    rows, expected = [], []
    for page_id in range(60):
        host = f"site{page_id % 2}.test"
        section = ("blog", "news", "shop")[page_id % 3]
        article = make_random_text(page_id, 30)
        page = make_plain_html(
            f"Welcome to {host}",
            f"More {section}",
            article,
            "Imprint",
            f"End of {page_id}",
            "Imprint",
        )
        rows.append((page_id, f"https://{host.upper()}/{section}/{page_id}#top", page))
        expected.append((page_id, f"{article}\nEnd of {page_id}", 4))
    assert (
        collect_sorted_rows(
            extract_main_text(make_pages_df(strained, rows)),
            "page_id",
            "text",
            "n_shared_lines",
        )
        == expected
    )


def test_does_not_diff_against_duplicates_or_other_hosts(spark):
    article = make_random_text(1, 50)
    other_article = make_random_text(2, 50)
    rows = [
        (1, "http://a.test/x/1", make_plain_html("Menu", other_article)),
        (2, "http://a.test/x/2/", make_plain_html("Menu", article)),
        (3, "http://a.test/x/2?print=1", make_plain_html("Menu", article)),
        (4, "http://b.test/x/3", make_plain_html("Menu", other_article)),
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text", "partner"
    ) == [
        (1, other_article, "a.test/x/2"),
        (2, article, "a.test/x/1"),
        (3, f"Menu\n{article}", None),
        (4, f"Menu\n{other_article}", None),
    ]


def test_markup_hints_correct_lines_misclassified_by_differencing(spark):
    def make_page(page_id):
        return f"""<title>Title {page_id}</title><body class="sidebar"><header>Site {page_id}</header>
            <div id="cookieNotice">Cookies {page_id}</div><div class="has-sidebar"><article>
            <header><h1>Story {page_id}</h1></header><p>Both say this.</p><div>Pass it on</div>
            <div class="ad-slot">Buy {page_id}</div><p hidden>Secret {page_id}</p><p>{make_random_text(page_id, 20)}</p>
            <section id="comments"><article><p>Reply {page_id}</p></article></section><form>Name {page_id}</form>
            </article><aside><article>Teaser {page_id}</article></aside></div><footer>Page {page_id}</footer>"""

    actual = extract_main_text(
        make_pages_df(
            spark,
            [
                (page_id, f"http://a.test/{page_id}", make_page(page_id))
                for page_id in (1, 2)
            ],
        )
    )
    assert collect_sorted_rows(actual, "text") == [
        (f"Story {page_id}\nBoth say this.\n{make_random_text(page_id, 20)}",)
        for page_id in (1, 2)
    ]


def test_extracts_text_from_edge_case_rows(spark):
    long_pages = [
        [
            line
            for j in range(15_000)
            for line in (f"row {j % 50}", f"page {i} line {j}")
        ]
        for i in (0, 1)
    ]
    rows = [
        (None, None, "<p>no address"),
        (1, "http://a.test/1", None),
        (2, "::", ""),
        (3, "http://a.test/3", "twice"),
    ]
    rows += [
        rows[-1],
        *(
            (
                4 + i,
                f"http://b.test/{i}",
                "<b>" * 5000 + make_plain_html(*long_pages[i]),
            )
            for i in (0, 1)
        ),
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    ) == [
        (None, "no address"),
        (1, ""),
        (2, ""),
        *[(3, "twice")] * 2,
        *((4 + i, "\n".join(long_pages[i][1::2])) for i in (0, 1)),
    ]
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_extracts_article_from_every_crawled_page(spark, data_root):
    expected = []
    for row in read_table_rows(data_root / "sf0.1", "pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    actual = queries.page_main_text(spark, str(data_root / "sf0.1"))
    assert collect_sorted_rows(actual, "page_id", "url", "text", "n_chars") == sorted(
        expected
    )
