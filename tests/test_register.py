from datetime import date

import pytest

from firmwatch.operators.register import (
    clean_companies,
    diff_snapshots,
    with_overdue_flags,
)
from firmwatch.operators.register_files import normalize_headers, parse_register
from firmwatch.operators.star import dim_sic
from firmwatch.plans import ingest
from firmwatch.sources.downloads import read_register, read_register_lines
from tests.support import (
    AS_OF,
    assert_same_rows,
    make_df,
    make_raw_company,
    collect_sorted_rows,
    run_sql,
    run_reference_statement,
)


def write_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    # Lines 6 to 8 of the first file are deliberately malformed.
    first_file_lines = [
        "\ufeffCompanyName, CompanyNumber,Extra.Field",
        '"A ""B"", C","00000001",x',
        "",
        ' NA ,00000002,"back\\"',
        '"",00000003',
        "long,00000004,x,",
        '"cut,00000005',
        '"a,b",00000006,x,y',
    ]
    root = write_files(
        tmp_path,
        {
            "a/b/BasicCompanyData-1.csv": "\r\n".join(first_file_lines),
            "BasicCompanyData-2.csv": '"COMPANYNUMBER",COMPANYNAME\n00000007,NA\n#8,\n',
            "BasicCompanyData-2.csv.bak": "COMPANYNUMBER\n9\n",
            "readme.txt": "not data",
        },
    )
    parsed_df, rejected_df = read_register(spark, root)
    assert collect_sorted_rows(
        parsed_df, "companynumber", "companyname", "extra_field"
    ) == [
        ("#8", None, None),
        ("00000001", 'A "B", C', "x"),
        ("00000002", " NA ", "back\\"),
        ("00000003", None, None),
        ("00000007", "NA", None),
    ]
    assert collect_sorted_rows(rejected_df, "line_no", "reason") == [
        (6, "too_many_fields"),
        (7, "unbalanced_quotes"),
        (8, "too_many_fields"),
    ]
    assert collect_sorted_rows(
        read_register(spark, root, rows_per_file=2).rows, "companynumber"
    ) == [
        ("#8",),
        ("00000001",),
        ("00000002",),
        ("00000007",),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    text = "".join(f"{line_no}\n" for line_no in range(1, 401))
    lines_df = read_register_lines(
        session,
        write_files(tmp_path, {f"BasicCompanyData{part}.csv": text for part in "ab"}),
    )
    assert collect_sorted_rows(lines_df, "line_no", "line") == [
        (line_no, str(line_no)) for line_no in range(1, 401) for _ in "ab"
    ]


def test_rejects_entire_file_when_header_is_missing(spark):
    lines = [
        ("BasicCompanyData1.csv", 1, "a"),
        ("BasicCompanyData1.csv", 2, "x"),
        ("BasicCompanyData2.csv", 2, "y"),
    ]
    parsed_df, rejected_df = parse_register(make_df(spark, "register_lines", lines))
    assert (
        collect_sorted_rows(parsed_df),
        collect_sorted_rows(rejected_df, "line", "reason"),
    ) == ([("x",)], [("y", "no_header")])


def test_load_register_overwrites_table_unless_download_is_missing(site, data_root):
    files_df = run_sql(
        data_root / "sf0.001",
        "SELECT file_path, string_agg(line, chr(10) ORDER BY line_no) FROM register_lines GROUP BY 1",
    )
    download_dir = write_files(
        site.root / "download", dict(collect_sorted_rows(files_df))
    )
    ingest.load_register(site.book(), download_dir)
    ingest.load_register(site.book(), download_dir)
    with pytest.raises(FileNotFoundError, match="BasicCompanyData"):
        ingest.load_register(
            site.book(), write_files(site.root / "other", {"readme.txt": "nothing"})
        )
    assert_same_rows(
        site.book()["companies_raw"],
        run_reference_statement(data_root / "sf0.001", "register_bulk_load"),
    )


def test_normalizes_headers_of_any_dataframe(spark):
    normalized_df = normalize_headers(
        spark.sql("SELECT 1, 2").toDF(" RegAddress.PostCode", "SIC Code ")
    )
    assert normalized_df.columns == ["regaddress_postcode", "sic_code"]


def test_clean_companies_normalizes_keys_parses_sic_codes_and_deduplicates(spark):
    raw_rows = [
        make_raw_company(
            "1",
            companyname=" \tA ",
            regaddress_postcode=" ab1\t2cd",
            siccode_sictext_1="11111 - a - b",
        ),
        make_raw_company("2", siccode_sictext_1="None Supplied"),
        make_raw_company(
            "3",
            companyname=None,
            companystatus="Liquidation",
            siccode_sictext_1="22222 - lost",
        ),
        make_raw_company("3", incorporationdate="9/1/2020"),
        make_raw_company("3", incorporationdate="10/1/2020"),
        make_raw_company(None),
    ]
    companies_df = clean_companies(make_df(spark, "companies_raw", raw_rows))
    assert collect_sorted_rows(
        companies_df,
        "company_number",
        "company_name",
        "postcode_key",
        "sic_code",
        "incorporation_date",
    ) == [
        ("1", "\tA", "AB12CD", "11111", None),
        ("2", "FIRM 2", "", "None Supplied", None),
        ("3", "FIRM 3", "", None, date(2020, 1, 10)),
    ]
    assert collect_sorted_rows(dim_sic(companies_df)) == [
        ("11111", "a"),
        ("None Supplied", None),
    ]


def test_overdue_flag_uses_three_valued_logic(spark):
    cases = [
        ("Active", "20/07/2026", True),
        ("Active", "21/07/2026", False),
        ("Active", None, None),
        ("active", "20/07/2026", False),
        ("Liquidation", None, False),
        (None, "20/07/2026", None),
    ]
    raw_rows = [
        make_raw_company(str(i), companystatus=status, accounts_nextduedate=due_date)
        for i, (status, due_date, _) in enumerate(cases)
    ]
    overdue_df = with_overdue_flags(
        clean_companies(make_df(spark, "companies_raw", raw_rows)), AS_OF
    )
    assert [
        flag
        for _, flag in collect_sorted_rows(
            overdue_df, "company_number", "accounts_overdue"
        )
    ] == [case[2] for case in cases]


def test_snapshot_diff_treats_null_and_empty_string_as_equal(spark):
    old_rows = [
        make_raw_company("1", regaddress_posttown=""),
        make_raw_company("2"),
        make_raw_company("3"),
    ]
    new_rows = [
        make_raw_company("1"),
        make_raw_company(
            "2", companystatus="Liquidation", incorporationdate="1/1/2020"
        ),
        make_raw_company("4"),
    ]
    changes_df = diff_snapshots(
        *(
            clean_companies(make_df(spark, "companies_raw", rows))
            for rows in (old_rows, new_rows)
        )
    )
    assert collect_sorted_rows(changes_df) == [
        ("2", "changed", "company_status,incorporation_date", "Active", "Liquidation"),
        ("3", "removed", None, "Active", None),
        ("4", "added", None, None, "Active"),
    ]
