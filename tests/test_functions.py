import base64
import json
import random
import zlib
from datetime import date
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmwatch.functions.markup import strip_markup
from firmwatch.functions.payloads import is_json_object, parse_items, parse_object
from firmwatch.functions.sql import sql_literal, rounded_ratio
from firmwatch.functions.values import (
    parse_boolean,
    parse_day_first_date,
    parse_integer,
    parse_iso_date,
)
from firmwatch.queries.ingestion import document_text
from tests.support import make_df, collect_sorted_rows, run_sql


def evaluate_expression(spark, expression, texts):
    indexed_df = make_df(spark, "number INT, text STRING", enumerate(texts))
    return [
        value
        for _, value in collect_sorted_rows(indexed_df.selectExpr("number", expression))
    ]


def test_sql_literal_escapes_quotes_backslashes_and_variables(spark):
    texts = ["it's", "a\\b", "${spark.app.name}", "%_\\%", "line\nbreak", "\\u0041"]
    assert list(spark.range(1).selectExpr(*map(sql_literal, texts)).first()) == texts


def test_ratios_round_half_up_exactly(spark):
    cases = {
        (23, 20): 1.2,
        (1, 20): 0.1,
        (1, 21): 0.0,
        (-23, 20): -1.2,
        (10**15 * 23 - 1, 10**15 * 20): 1.1,
        (1, 0): None,
    }
    ratios = (
        rounded_ratio(str(numerator), str(denominator), 1)
        for numerator, denominator in cases
    )
    assert list(spark.range(1).selectExpr(*ratios).first()) == list(cases.values())


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parse_day_first_date,
            {
                "01/02/2020": date(2020, 2, 1),
                "1/2/2020": date(2020, 2, 1),
                "29/2/2024": date(2024, 2, 29),
            },
            [
                "31/02/2020",
                "2020-02-01",
                "1/2/20",
                " 1/2/2020",
                "1/2/2020\n",
                "1/2/20200",
                "1/1/0000",
                "",
                None,
            ],
        ),
        (
            parse_iso_date,
            {"2020-02-01": date(2020, 2, 1)},
            ["2020-2-1", "2020-02-30", "2020", "2020-02-01T10:00", "soon"],
        ),
        (parse_boolean, {"true": True, "false": False}, ["yes", "1", "", None]),
        (parse_integer, {"12": 12, "-3": -3}, ["1.5", "many", "99999999999", ""]),
    ],
)
def test_parsers_return_null_for_invalid_input(spark, reader, readable, unreadable):
    expected = [*readable.values(), *[None] * len(unreadable)]
    assert (
        evaluate_expression(spark, reader("text"), [*readable, *unreadable]) == expected
    )


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def make_corrupted_payloads():
    """Generate synthetic JSON payloads, most of them deliberately corrupted."""
    valid_json = '{"a": "x\\"y", "items": [{"n": 1, "s": {"t": true}}, {"n": null}], "z": [1.5, {}]}'
    payloads = [valid_json[:end] for end in range(len(valid_json) + 1)]
    payloads += [
        valid_json + suffix
        for suffix in (
            " ",
            "x",
            "}",
            "]",
            "]}",
            ",",
            valid_json,
            f",{valid_json}",
            ',"b":2',
        )
    ]
    payloads += [
        "null",
        "[]",
        f"[{valid_json}]",
        "7",
        '"{}"',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":1,"a":2}',
        '{"a":"\t"}',
    ]
    payloads += [
        '{"a":1}],"b":[{"c":2}',
        '{},{"_seal":0}]}',
        '{}],"closed":true}',
        '{"_seal":[1],"error":"x"}',
    ]
    rng = random.Random(1)
    for _ in range(1500):
        index = rng.randrange(len(valid_json))
        payloads.append(
            valid_json[:index]
            + rng.choice(["{", "}", "[", "]", '"', ",", ":", "x", "5", ""])
            + valid_json[index + 1 :]
        )
    return payloads


def test_only_single_well_formed_json_object_is_accepted(spark):
    payloads = make_corrupted_payloads()
    expected = [parse_strict_json_object(payload) is not None for payload in payloads]
    assert evaluate_expression(spark, is_json_object("text"), payloads) == expected
    object_expr = parse_object(
        "text", "a STRING, items ARRAY<STRUCT<s STRUCT<t STRING>>>"
    )
    assert (
        evaluate_expression(spark, f"{object_expr} IS NOT NULL", payloads) == expected
    )


def test_item_counts_match_strict_json_parser(spark):
    payloads = make_corrupted_payloads()
    expected_items = [
        (parse_strict_json_object(payload) or {}).get("items") for payload in payloads
    ]
    size_expr = f"array_size({parse_items('text', 'n STRING, s STRUCT<t STRING>')})"
    assert evaluate_expression(spark, size_expr, payloads) == [
        len(items) if isinstance(items, list) else None for items in expected_items
    ]


def test_type_mismatch_does_not_affect_sibling_values(spark):
    payload = '{"items": [{"s": "flat", "n": 1}, 5, null, [2], {"n": [1, {"k": 2}], "s": {"t": "v"}}]}'
    items_expr = parse_items("text", "n STRING, s STRUCT<t STRING>")
    assert evaluate_expression(spark, f"{items_expr}.n", [payload]) == [
        ["1", None, None, None, '[1,{"k":2}]']
    ]
    assert evaluate_expression(spark, f"{items_expr}.s.t", [payload]) == [
        [None, None, None, None, "v"]
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            b'<p> a &amp; b </p><!-- c --><script>var t="</p>"</script><b>d</b>',
            "a & b d",
        ),
        (
            b"<?xml version='1.0'?><!DOCTYPE html><STYLE>p > b {}</STYLE ><P>x\n y",
            "x\n y",
        ),
        (b"<a title=\"a > b\" alt='c > d'>x</a><a b=it's>y", "x y"),
        (b"<td>&#160;</td>&nbsp;&pound;5&#x20AC;&amp;lt;", "\xa35\u20ac&lt;"),
        (b"1 < 2 <3 <br/>4", "1 < 2 <3 4"),
        (b"<script src='a'/>kept<scripted>too<![CDATA[ a > b ]]>", "kept too"),
        (b"caf\xe9<!-- never closed <p>x", "caf\ufffd"),
        (b"a<p class=", "a"),
        (b"&#" + b"9" * 5000 + b";&#0000000000065;", "\ufffdA"),
        (None, ""),
    ],
)
def test_strip_markup_returns_plain_text(markup, text):
    assert strip_markup(markup) == text


@given(
    st.lists(
        st.sampled_from([*"<>&#;=\"'/!?-x1 ", "script", "<!--", "-->"]), max_size=40
    )
)
def test_strip_markup_always_returns_trimmed_text(fragments):
    text = strip_markup("".join(fragments).encode())
    assert text == text.strip()


class TextRunParser(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.runs = []
        self.feed(markup)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem is None and data.strip():
            self.runs.append(data.strip())


def test_document_text_matches_stdlib_html_parser(spark, data_root):
    responses = run_sql(
        data_root / "sf0.1",
        """SELECT DISTINCT response_id, doc_url, payload
           FROM document_responses
           WHERE media_type LIKE '%xhtml%' AND status = 200""",
    )
    expected = [
        (*keys, " ".join(TextRunParser((payload or b"").decode(errors="replace")).runs))
        for *keys, payload in collect_sorted_rows(responses)
    ]
    assert collect_sorted_rows(document_text(spark, str(data_root / "sf0.1"))) == [
        (*row, len(row[-1])) for row in expected
    ]
