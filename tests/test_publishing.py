from pathlib import Path

import pytest

from firmwatch.operators import masking, reports
from firmwatch.plans import publish
from firmwatch.sources.exports import export_csv, read_export
from tests.support import (
    make_df,
    make_officer_history,
    make_raw_company,
    collect_sorted_rows,
)

# Dummy salt used only in tests.
SALT = "pepper-for-tests"

COUNTS_SCHEMA = "total_companies BIGINT, insolvent_companies BIGINT, dissolved_companies BIGINT, classification STRING"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        'say "x"',
        "back\\",
        '\\"',
        "one\ntwo",
        "one\r\ntwo",
        "cr\r",
        " pad\t",
        " ",
        "007",
        "\xe9\u4e2d",
        "None",
        "NA",
        "#",
    ]
    schema = "text STRING, number INT, again STRING"
    export_csv(
        make_df(
            spark,
            schema,
            [(text, n, text) for n, text in enumerate([*texts, "", None])] + [()],
        ),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path / "out"), schema), "number", "text", "again"
    ) == [
        (None, None, None),
        *((n, text, text) for n, text in enumerate([*texts, None, None])),
    ]


def test_read_export_returns_null_on_type_mismatch(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        "name,score,day\nx,high,2026-02-30\ny,3,2026-02-03\n"
    )
    typed_df = read_export(
        spark, str(tmp_path), "name STRING, score INT, day DATE"
    ).selectExpr("name", "score", "day(day)")
    assert collect_sorted_rows(typed_df) == [("x", None, None), ("y", 3, 3)]


def test_aliases_are_deterministic_and_salt_is_absent_from_query_plan(spark):
    directors_df = make_df(
        spark, f"officer_id STRING, {COUNTS_SCHEMA}", [("OFF1", 1, 0, 0, "none")]
    )
    masked_df = masking.mask_directors(directors_df, "test-salt")
    assert masked_df.collect()[0].director == "DIR-E70BE375"
    assert "test-salt" not in masked_df._jdf.queryExecution().toString()
    with pytest.raises(ValueError, match="salt"):
        masking.mask_directors(directors_df, "")


def test_malformed_and_colliding_aliases_are_counted(spark):
    aliases = [
        "DIR-0000AAAA",
        "DIR-0000BBBB",
        "DIR-0000BBBB",
        "DIR-1111aaaa",
        "DIR-22222222\n",
        None,
    ]
    violations_df = masking.count_alias_violations(
        make_df(spark, "director STRING", zip(aliases)), widths=(4, 8)
    )
    assert collect_sorted_rows(violations_df) == [
        (4, 6, 3, 1, 1, 3, False),
        (8, 6, 4, 3, 1, 2, False),
    ]
    assert collect_sorted_rows(
        masking.count_alias_violations(make_df(spark, "director STRING", []))
    ) == [(8, 0, 0, 0, 0, 0, True)]


def test_director_summary_groups_by_alias_and_risk_label(spark):
    masked_rows = [
        ("A", 1, 1, 0, "none"),
        ("A", 5, 4, 1, "none"),
        ("A", 5, 5, 0, "network_risk_medium"),
    ]
    summary_df = reports.director_summary(
        make_df(spark, f"director STRING, {COUNTS_SCHEMA}", masked_rows)
    )
    assert collect_sorted_rows(summary_df) == [
        ("A", "Medium", 1, 5, 5, 0),
        ("A", "None", 2, 6, 5, 1),
    ]


def test_export_masks_identities_and_rejects_unsafe_release(site, monkeypatch):
    site.land("companies_raw", [make_raw_company("1", accounts_nextduedate="1/1/2020")])
    site.land("officer_appointments", [make_officer_history("secret-id", 10)])
    release_dir = Path(
        publish.export_reports(site.book(), site.exports, SALT).removeprefix("file:")
    )
    published_text = "".join(path.read_text() for path in release_dir.glob("*/*.csv"))
    assert "DIR-" in published_text
    assert not any(secret in published_text for secret in ("secret-id", "PERSON", SALT))

    site.land("companies_raw", [make_raw_company("2")])
    monkeypatch.setattr(
        masking,
        "mask_directors",
        lambda directors, salt: directors.selectExpr("officer_name AS director"),
    )
    with pytest.raises(publish.UnsafeExportError):
        publish.export_reports(site.book(), site.exports, SALT)

    publish.refresh_dashboard(site.book(), site.exports)
    book = site.book()
    assert collect_sorted_rows(book["portfolio_kpis"]) == [(1, 0, 1, 0.0, 0)]
    assert collect_sorted_rows(book["flag_volume"]) == [
        ("Accounts overdue", 1, "High", 1)
    ]
    assert collect_sorted_rows(
        book["watchlist"], "company_number", "position", "score_band"
    ) == [("1", 1, "3-5")]
    assert collect_sorted_rows(
        book["director_summary"], "risk_label", "insolvent_companies"
    ) == [("High", 10)]


def test_new_release_supersedes_previous_release(site):
    def publish_release(*aliases):
        return site.exports.publish(
            {
                "director_risk": make_df(
                    site.spark, f"director STRING, {COUNTS_SCHEMA}", zip(aliases)
                )
            }
        )

    first_release = publish_release("A", "B")
    publish_release()
    assert collect_sorted_rows(site.exports.read("director_risk")) == []
    assert site.exports.superseded() == [first_release]
