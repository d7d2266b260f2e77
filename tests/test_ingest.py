"""Ingestion tests. The malformed files and tokens in this module are synthetic."""

from basketmill.jobs.ingest import (
    ingest_features,
    ingest_summaries,
    validate_transactions,
)
from basketmill.jobs.prepare import prepare_files
from basketmill.operators.assembly import assemble_transactions
from basketmill.plans.sizing import create_local_df
from basketmill.sources.raw_lines import infer_column_types
from basketmill.sources.tables import read_transactions
from tests.helpers import INF, collect_sorted_rows, make_transactions


def make_lines_df(spark, *file_contents):
    rows = [
        (i, line_no, line)
        for i, lines in enumerate(file_contents)
        for line_no, line in enumerate(lines, 5)
    ]
    return create_local_df(
        spark, rows[::-1], "file_id bigint, line_no bigint, line string"
    )


def test_feature_lines_are_parsed_with_per_file_headers(spark, tmp_path, either_path):
    lines_df = make_lines_df(
        spark,
        [
            "x, note ,y\r",
            " 1e2 ,hello,-Infinity\r",
            ".5,,",
            None,
            "1,2",
            "1d,a,2",
            "1\n,a,2",
        ],
        ["y,x", "1,+2.", "y,x"],
        ["x,y,x", "1,2,3"],
        ["x,y"],
    )
    valid_df, rejected_df = ingest_features(lines_df, ["x", "y"], str(tmp_path))
    assert collect_sorted_rows(valid_df) == [
        (0, 6, 100.0, -INF),
        (0, 7, 0.5, None),
        (1, 6, 2.0, 1.0),
    ]
    assert collect_sorted_rows(rejected_df) == [
        (0, 8, None, "blank"),
        (0, 9, "1,2", "field_count"),
        (0, 10, "1d,a,2", "bad_number"),
        (0, 11, "1\n,a,2", "bad_number"),
        (1, 7, "y,x", "bad_number"),
        (2, 6, "1,2,3", "bad_header"),
    ]


def test_single_non_numeric_value_excludes_column_from_features(spark):
    lines_df = make_lines_df(
        spark, ["id,a,b,c,d", "1,2,3,4,", "2,-2,NaN,n/a,", "cut,short"], [None]
    )
    assert collect_sorted_rows(infer_column_types(lines_df, exclude=["id"])) == [
        (0, 1, "id", 2, "integer", False),
        (0, 2, "a", 2, "integer", True),
        (0, 3, "b", 2, "double", True),
        (0, 4, "c", 2, "string", False),
        (0, 5, "d", 0, "string", False),
        (1, 1, "", 0, "string", False),
    ]


def test_ingest_summaries_reports_missing_columns_and_parses_other_files(
    spark, tmp_path
):
    lines_df = make_lines_df(
        spark,
        [
            "m,time_sec,minSup,m_rows,tag",
            "7,,1e-3,x,t",
            "7,failed,0.1,1,t",
            "7,1,,1,t",
            " ",
            "7",
        ],
        ["MINSUP,time_sec", "0.1,2"],
    )
    parsed_rows = collect_sorted_rows(
        ingest_summaries(lines_df, str(tmp_path / "report"))
    )
    assert parsed_rows[0] == (0, 6, "ok", 0.001, 7, None, None, None, None, "t")
    statuses = ["bad_value", "bad_value", "blank", "field_count", "missing_column"]
    assert [row[2:] for row in parsed_rows[1:]] == [
        (status, *[None] * 7) for status in statuses
    ]
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df) == [(1, ["min_sup"], ["MINSUP", "time_sec"])]


def test_validation_reports_first_rejection_reason_and_preserves_rows(spark, tmp_path):
    items_by_reason = {
        "null_list": None,
        "empty_list": [],
        "null_item": ["junk", None],
        "bad_token": ["f1_q0", "f1_q0", "f10_q10"],
        "repeated_feature": ["f1_q0", "f1_q9"],
        "missing_feature": ["f10_q3"],
    }
    df = make_transactions(spark, [*items_by_reason.values(), ["f10_q9", "f1_q0"]])
    valid_df, rejected_df = validate_transactions(df, ["f1", "f10"], str(tmp_path))
    assert collect_sorted_rows(valid_df) == [(6, ["f10_q9", "f1_q0"])]
    assert collect_sorted_rows(rejected_df) == [
        (i, items, reason) for i, (reason, items) in enumerate(items_by_reason.items())
    ]


def test_validation_writes_once_and_overwrites_previous_output(
    spark, tmp_path, monkeypatch
):
    df = make_transactions(spark, [["f_q1"], ["junk"]])
    monkeypatch.setattr(type(df), "checkpoint", None)
    validate_transactions(df, ["f"], str(tmp_path))
    valid_df, rejected_df = validate_transactions(
        df.where("tid = 0"), ["f"], str(tmp_path)
    )
    assert (valid_df.count(), rejected_df.count()) == (1, 0)
    assert collect_sorted_rows(
        read_transactions(spark, f"{tmp_path}/outcome=accepted")
    ) == [(["f_q1"],)]


def test_raw_files_are_binned_with_per_file_schema_and_cutpoints(spark, tmp_path):
    close_values = ["1000.3", "1000.1", "1000.2", "1000.5", "1000.4"]
    lines_df = make_lines_df(
        spark,
        [
            "id,x,note,y,z",
            "1,-0.0,a,NaN,",
            "2,0,3,,",
            "id,x,note,y,z",
            "3,Infinity,4,NaN,",
            "4,5",
        ],
        ["x,x", *(f"{value},7" for value in close_values)],
        ["label,word", "1,a"],
        ["only,a,header"],
    )
    lines_df.write.parquet(f"{tmp_path}/lines")
    encoded_df = prepare_files(
        spark, f"{tmp_path}/lines", f"{tmp_path}/out", ["id", "label"], n_bins=2
    )
    assert collect_sorted_rows(encoded_df) == [
        (0, 6, ["x_q0", "y_q0"]),
        (0, 7, ["x_q0", "y_q0"]),
        (0, 9, ["x_q1", "y_q0"]),
        *(
            (1, 6 + i, [f"x_q{bin_idx}", "x_q0"])
            for i, bin_idx in enumerate([0, 0, 0, 1, 1])
        ),
        (2, 6, []),
    ]


def test_order_with_only_unknown_parts_yields_empty_transaction(spark):
    order_lines_df = create_local_df(
        spark, [(1, 5), (1, 5), (1, 6), (2, None), (2, 9)], "tid int, part int"
    )
    catalog_df = create_local_df(
        spark, [(5, "tea"), (6, None)], "part int, item string"
    )
    assert collect_sorted_rows(
        assemble_transactions(order_lines_df, "tid", catalog_df, "part")
    ) == [(1, ["tea"]), (2, [])]
