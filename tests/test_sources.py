from complaintlake.sources.csv_exports import parse_exports
from complaintlake.sources.schemas import RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS)


def _line(**over):
    values = {c: "" for c in RAW_COLUMNS}
    values.update({
        "complaint_id": "LGC1", "customer_id": "C1", "complaint_date": "2025-01-02 03:04:05", "customer_age": "40",
        "escalation_flag": "0", "monthly_spend": "12.50",
    })
    values.update(over)
    return ",".join(values[c] for c in RAW_COLUMNS)


def test_csv_quoting_nulls_and_quarantine(spark):
    lines = [
        HEADER,
        _line(complaint_text='"He said ""no"", twice, then left."'),
        _line(complaint_channel="NA", satisfaction_score="None", agent_team="N/A"),
        _line(customer_age="forty"),
        "LGC9,C9,2025-01-02 03:04:05",
        _line(complaint_date="02/01/2025 03:04"),
        _line(complaint_text='"unbalanced'),
        _line(),
    ]
    df = spark.createDataFrame([(i + 1, "f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "line_id long, export_file string, line_no int, line string")
    out = parse_exports(df)
    rows = {r["line_no"]: r for r in out.records.collect()}
    assert sorted(rows) == [2, 3, 8]
    assert rows[2]["complaint_text"] == 'He said "no", twice, then left.'
    assert rows[3]["complaint_channel"] is None and rows[3]["satisfaction_score"] is None and rows[3]["agent_team"] is None
    assert rows[8]["monthly_spend"] == 12.5 and rows[8]["customer_age"] == 40
    reasons = {r["line_no"]: r["reason"] for r in out.quarantine.collect()}
    assert set(reasons) == {4, 5, 6, 7}
    assert reasons[5].startswith("expected 22 fields")


def test_csv_files_round_trip(spark):
    import datetime as dt

    from complaintlake.operators.cleaning import clean_complaints
    from complaintlake.session import new_run_dir
    from complaintlake.sources.csv_files import read_complaints_csv, write_complaints_csv
    from complaintlake.sources.feed import parse_timestamp
    from tests.helpers import raw_rows

    rows = raw_rows(spark, [
        {"complaint_id": "q", "complaint_text": 'Said "no", then, "yes"', "resolution_date": dt.datetime(2024, 1, 2, 9)},
        {"complaint_id": "n", "complaint_text": None, "monthly_spend": None},
        {"complaint_id": "u", "complaint_text": "Café – naïve ☕"},
    ])
    path = new_run_dir(spark, "csv-round-trip")
    write_complaints_csv(rows, path)
    back = read_complaints_csv(spark, path)
    back = back.withColumns({c: parse_timestamp(c) for c in ["complaint_date", "response_date", "resolution_date"]})
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert clean_complaints(back).count() == 3


def test_malformed_csv_records_are_set_apart(spark):
    """The records are corrupted on purpose."""
    from complaintlake.session import new_run_dir
    from complaintlake.sources.csv_files import malformed_csv_records, read_complaints_csv
    from complaintlake.sources.schemas import RAW_TEXT_SCHEMA

    names = [f.name for f in RAW_TEXT_SCHEMA.fields]
    sound = ["1" if f.dataType.simpleString() != "string" else "x" for f in RAW_TEXT_SCHEMA.fields]
    wrong_age = ["forty" if n == "customer_age" else v for n, v in zip(names, sound)]
    lines = [",".join(r) for r in (names, sound, [*sound, "extra"], sound[:5], wrong_age)]
    path = new_run_dir(spark, "csv-malformed")
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(path)
    assert read_complaints_csv(spark, path).count() == 1
    assert {r["record"] for r in malformed_csv_records(spark, path).collect()} == set(lines[2:])


def test_timestamp_with_a_line_end_does_not_parse(spark):
    from complaintlake.sources.feed import parse_timestamp

    rows = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("2024-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [True, False]
