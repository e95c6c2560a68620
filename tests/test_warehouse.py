import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from firmwatch.plans import build, purge
from firmwatch.sources import warehouse as storage
from firmwatch.sources.landing import LandingZone
from tests.support import (
    make_enrichment_row,
    make_df,
    make_officer_history,
    make_officer_appointment,
    make_raw_company,
    make_api_response,
    collect_sorted_rows,
)


def make_flags_df(spark, **values):
    return make_df(spark, "company_number STRING, value INT", values.items())


def test_failed_multi_table_write_leaves_all_tables_unchanged(site):
    warehouse = site.book().warehouse
    warehouse.write_tables(
        {
            "companies": make_flags_df(site.spark, a=1),
            "officers": make_flags_df(site.spark, a=1),
        }
    )
    failing_df = site.spark.range(4).selectExpr(
        "if(id = 3, raise_error('stopped'), id) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        warehouse.write_tables(
            {"companies": make_flags_df(site.spark, b=2), "officers": failing_df}
        )
    assert (
        collect_sorted_rows(site.book()["companies"])
        == collect_sorted_rows(site.book()["officers"])
        == [("a", 1)]
    )

    warehouse.write_table(
        "officers",
        warehouse.read_table("officers").selectExpr(
            "company_number", "value + 1 AS value"
        ),
    )
    assert collect_sorted_rows(site.book()["officers"]) == [("a", 2)]
    assert [
        path.rpartition("silver/")[2].partition(".")[0]
        for path in warehouse.superseded()
    ] == ["officers/00000002", "officers/00000001"]


def test_appends_and_upserts_read_consistently_across_compaction(site, monkeypatch):
    monkeypatch.setattr(storage, "MAX_CHANGES", 4)
    warehouse, expected = site.book().warehouse, {}
    changes = [
        (warehouse.append_rows, {"a": 1}),
        (warehouse.append_rows, {"b": 9}),
        (warehouse.upsert_rows, {"b": 8, "c": 8}),
        (warehouse.append_rows, {"d": 7}),
        (warehouse.upsert_rows, {"c": None, "d": 6}),
        (warehouse.upsert_rows, {"a": 5}),
    ]
    for write, values in changes:
        write("extracted_flags", make_flags_df(site.spark, **values))
        expected.update(values)
        assert collect_sorted_rows(site.book()["extracted_flags"]) == sorted(
            expected.items()
        )
    assert len(warehouse.superseded()) == 6


def test_accumulated_appends_are_compacted_into_one_version(site, monkeypatch):
    monkeypatch.setattr(storage, "MAX_CHANGES", 1)
    warehouse = site.book().warehouse
    for key in "abc":
        warehouse.append_rows("accounts_pdfs", make_flags_df(site.spark, **{key: 1}))
    assert collect_sorted_rows(warehouse.read_table("accounts_pdfs")) == [
        (key, 1) for key in "abc"
    ]
    assert len(warehouse.superseded()) == 3


def test_small_upserts_are_compacted_without_rewriting_large_table(site, monkeypatch):
    monkeypatch.setattr(storage, "MAX_CHANGES", 2)
    warehouse = site.book().warehouse
    large_df = site.spark.range(20_000).selectExpr(
        "md5(string(id)) AS company_number", "0 AS value"
    )
    warehouse.write_table(
        "extracted_flags", large_df.union(make_flags_df(site.spark, a=0))
    )
    for value, key in enumerate("abacaba", 1):
        warehouse.upsert_rows(
            "extracted_flags", make_flags_df(site.spark, **{key: value})
        )
    result_df = warehouse.read_table("extracted_flags")
    assert (result_df.count(), collect_sorted_rows(result_df.filter("value > 0"))) == (
        20_003,
        [("a", 7), ("b", 6), ("c", 4)],
    )
    assert warehouse.superseded() and not any(
        path.endswith("full") for path in warehouse.superseded()
    )


def test_duplicate_dimension_key_aborts_star_schema_build(site):
    site.land("companies_raw", [make_raw_company("1")])
    site.land(
        "company_enrichment", [make_enrichment_row("1"), make_enrichment_row("1")]
    )
    with pytest.raises(build.KeyViolationError, match="dim_company"):
        build.build_star_schema(site.book())
    assert not any(
        map(
            site.book().warehouse.has,
            ["dim_company", "dim_officer", "dim_sic", "fact_filing"],
        )
    )


def test_purge_is_idempotent(site):
    site.land("sample_targets", [("kept",), (None,)])
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(
                "kept",
                posts=[
                    make_officer_appointment("serves"),
                    make_officer_appointment("left", resigned_on="2020-01-01"),
                ],
            ),
            make_enrichment_row("old", posts=[make_officer_appointment("other")]),
        ],
    )
    site.land(
        "officer_appointments",
        [
            make_officer_history(officer_id, 1)
            for officer_id in ("serves", "left", "other")
        ],
    )
    purge.purge_stale_rows(site.book())
    assert collect_sorted_rows(site.book()["purged_rows"]) == [
        ("company_enrichment", "old"),
        ("officer_appointments", "left"),
        ("officer_appointments", "other"),
    ]
    purge.purge_stale_rows(site.book())
    assert collect_sorted_rows(site.book()["purged_rows"]) == []
    assert collect_sorted_rows(site.book()["officer_appointments"], "officer_id") == [
        ("serves",)
    ]


def test_landing_zone_reads_json_and_csv(spark, tmp_path):
    (tmp_path / "sample_targets.json").write_text(json.dumps({"company_number": "007"}))
    (tmp_path / "extraction_labels.csv").write_text(
        "Related Party True, Company.Number,going_concern_true\nTRUE,007,unsure\n"
    )
    landing = LandingZone(spark, str(tmp_path))
    assert collect_sorted_rows(landing.read("sample_targets")) == [("007",)]
    assert collect_sorted_rows(landing.read("extraction_labels")) == [
        ("007", None, True, None, None, None)
    ]
    with pytest.raises(FileNotFoundError, match="companies_raw"):
        landing.read("companies_raw")


def test_partition_directories_do_not_change_landing_table_schema(spark, tmp_path):
    responses_df = make_df(
        spark, "api_responses", [make_api_response(1, "007", "profile", "{}")]
    )
    responses_df.selectExpr("*", "'monday' AS day").write.partitionBy(
        "day", "endpoint"
    ).parquet(str(tmp_path / "api_responses.parquet"))
    assert collect_sorted_rows(
        LandingZone(spark, str(tmp_path)).read("api_responses")
    ) == collect_sorted_rows(responses_df)
