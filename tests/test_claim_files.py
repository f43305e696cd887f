import datetime as dt

from pyspark.sql import functions as F

from claimwise.operators import deliveries as dl
from claimwise.sources import claim_files as cf
from claimwise.sources.tables import CAT_COLUMNS, CONT_COLUMNS

HEADER = ",".join(["id", *CAT_COLUMNS, *CONT_COLUMNS, "loss"])
OPEN_HEADER = ",".join(["id", *CAT_COLUMNS, *CONT_COLUMNS])


def data_line(i, cat="A", cont="0.5", loss="100.25", with_loss=True, first_cat=None):
    cats = [cat] * len(CAT_COLUMNS)
    if first_cat is not None:
        cats[0] = first_cat
    fields = [str(i), *cats, *([cont] * len(CONT_COLUMNS))] + ([loss] if with_loss else [])
    return ",".join(fields)


def reordered(header_fields, line_fields, order):
    return ",".join(header_fields[j] for j in order), ",".join(line_fields[j] for j in order)


def make_lines(spark):
    t1 = dt.datetime(2026, 3, 21, 8, 0)
    t2 = dt.datetime(2026, 3, 25, 9, 0)
    labeled = "claims_labeled_20260320_000001.csv"
    opened = "claims_open_20260322_000002.csv"
    resend = "claims_open_20260322_000002_resend.csv"
    # Made-up delivered files for the test, with one line of each kind of defect.
    body = [
        HEADER,
        data_line(1, first_cat='"B, with comma"'),
        "",
        HEADER,
        data_line(2, loss="NaN"),
        data_line(3, loss="7"),
        data_line(4) + ",extra",
        data_line(5).rsplit(",", 3)[0],
        data_line(6).replace("6,", "x6,", 1),
        data_line(7, cont="abc"),
        data_line(8, loss=""),
    ]
    names = HEADER.split(",")
    order = [0] + list(range(len(names) - 1, 0, -1))
    open_fields = OPEN_HEADER.split(",")
    open_order = [0] + list(range(len(open_fields) - 1, 0, -1))
    rev_header, rev_line = reordered(open_fields, data_line(9, with_loss=False, first_cat="Z").split(","),
                                     open_order)
    _, rev_empty = reordered(open_fields, data_line(10, with_loss=False, cat="").split(","), open_order)
    open_body = [rev_header, rev_line, rev_empty]
    rows = [(labeled, i + 1, line, t1) for i, line in enumerate(body)]
    rows += [(opened, i + 1, line, t1) for i, line in enumerate(open_body)]
    rows += [(resend, i + 1, line, t2) for i, line in enumerate(open_body)]
    assert order
    return spark.createDataFrame(rows, cf.LINES_SCHEMA)


def test_parse_accepts_and_rejects_by_rule(spark):
    lines = make_lines(spark)
    parsed = cf.parsed_lines(lines)
    reasons = {(r.file_name[:14], r.line_no): r.reason for r in cf.rejected(parsed).collect()}
    assert reasons == {("claims_labeled", 7): "field_count", ("claims_labeled", 8): "field_count",
                       ("claims_labeled", 9): "bad_id", ("claims_labeled", 10): "bad_number"}
    rows = {(r.file_name, r.line_no): r for r in cf.accepted(parsed).collect()}
    first = rows[("claims_labeled_20260320_000001.csv", 2)]
    assert first.id == 1 and first.cats[0] == "B, with comma" and first.cats[1] == "A"
    assert first.conts == [0.5] * 14 and first.loss == 100.25
    nan_loss = rows[("claims_labeled_20260320_000001.csv", 5)].loss
    assert nan_loss != nan_loss
    assert rows[("claims_labeled_20260320_000001.csv", 6)].loss == 7.0
    assert rows[("claims_labeled_20260320_000001.csv", 11)].loss is None
    # Columns map by header name, whatever their order in the file.
    rev = rows[("claims_open_20260322_000002.csv", 2)]
    assert rev.id == 9 and rev.cats[0] == "Z" and rev.cats[1] == "A" and rev.loss is None
    empty_cats = rows[("claims_open_20260322_000002.csv", 3)]
    assert empty_cats.cats == [None] * 116
    complete = {(r.file_name, r.line_no) for r in cf.complete_rows(cf.accepted(parsed)).collect()}
    assert ("claims_open_20260322_000002.csv", 3) not in complete
    assert ("claims_labeled_20260320_000001.csv", 5) not in complete
    assert ("claims_open_20260322_000002.csv", 2) in complete


def test_inventory_lateness_and_resends(spark):
    lines = make_lines(spark)
    inv = {r.file_name: r for r in dl.file_inventory(lines).collect()}
    lab = inv["claims_labeled_20260320_000001.csv"]
    assert (lab.kind, lab.lines, lab.data_lines, lab.empty_lines, lab.header_repeats, lab.header_fields) == \
        ("labeled", 11, 8, 1, 1, 132)
    assert lab.export_date == dt.date(2026, 3, 20)
    assert inv["claims_open_20260322_000002.csv"].header_fields == 131
    late = {r.file_name: r for r in dl.file_lateness(lines).collect()}
    assert late["claims_labeled_20260320_000001.csv"].days_late == 1
    assert late["claims_open_20260322_000002_resend.csv"].days_late == 3
    assert not any(r.out_of_order for r in late.values())
    resent = dl.resent_files(lines).collect()
    assert [(r.file_name, r.original, r.lines) for r in resent] == [
        ("claims_open_20260322_000002_resend.csv", "claims_open_20260322_000002.csv", 3)]


def test_out_of_order_arrival(spark):
    rows = [("claims_open_20260101_000001.csv", 1, "id", dt.datetime(2026, 1, 10)),
            ("claims_open_20260102_000002.csv", 1, "id", dt.datetime(2026, 1, 3)),
            ("claims_open_20260103_000003.csv", 1, "id", dt.datetime(2026, 1, 4))]
    late = {r.file_name: r for r in dl.file_lateness(spark.createDataFrame(rows, cf.LINES_SCHEMA)).collect()}
    assert late["claims_open_20260101_000001.csv"].out_of_order
    assert not late["claims_open_20260102_000002.csv"].out_of_order
    assert not late["claims_open_20260103_000003.csv"].out_of_order


def test_type_inference_per_file(spark):
    lines = make_lines(spark)
    types = {(r.file_name[:14], r.column_name): r.inferred_type for r in dl.inferred_types(lines).collect()}
    assert types[("claims_labeled", "id")] == "string"  # one id is "x6"
    assert types[("claims_labeled", "cat2")] == "string"
    assert types[("claims_labeled", "cont1")] == "string"  # one line holds "abc"
    assert types[("claims_labeled", "loss")] == "double"
    assert types[("claims_open_20", "id")] == "int"
    whole = spark.createDataFrame(
        [("claims_labeled_20260101_000009.csv", 1, "id,loss,big", dt.datetime(2026, 1, 2)),
         ("claims_labeled_20260101_000009.csv", 2, "1,7,12345678901", dt.datetime(2026, 1, 2)),
         ("claims_labeled_20260101_000009.csv", 3, "id,loss,big", dt.datetime(2026, 1, 2)),
         ("claims_labeled_20260101_000009.csv", 4, "2,8", dt.datetime(2026, 1, 2))], cf.LINES_SCHEMA)
    got = {r.column_name: r.inferred_type for r in dl.inferred_types(whole).collect()}
    assert got == {"id": "int", "loss": "int", "big": "bigint"}


def test_claims_table_layout(spark):
    rows = cf.accepted(cf.parsed_lines(make_lines(spark)))
    table = cf.as_claims_table(rows.filter(F.col("kind") == "labeled"), True)
    assert table.columns == ["id", *CAT_COLUMNS, *CONT_COLUMNS, "loss"]


def test_delivered_ids_already_in_claims_tables(spark):
    rows = cf.accepted(cf.parsed_lines(make_lines(spark)))
    # Made-up claims tables holding two of the delivered ids (one of them twice).
    train = spark.createDataFrame([(2,), (2,), (77,)], "id long")
    score = spark.createDataFrame([(9,)], "id long")
    got = {r.file_name: (r.kind, r.accepted_lines, r.ids_in_train, r.ids_in_score)
           for r in dl.id_overlap(rows, train, score).collect()}
    assert got == {"claims_labeled_20260320_000001.csv": ("labeled", 4, 1, 0),
                   "claims_open_20260322_000002.csv": ("open", 2, 0, 1),
                   "claims_open_20260322_000002_resend.csv": ("open", 2, 0, 1)}


def test_fields_follow_csv_quoting_at_any_length(spark):
    long = "x," * 100_000
    doubled = '""' * 20_000
    rows = [(f'1,"{long}",2',), ('"",a,""',), ('5"x,b"",c',), (f'"{doubled}",1',), (",,",)]
    found = [row[0] for row in spark.createDataFrame(rows, "line string").select(cf.split_fields(F.col("line"))).collect()]
    assert found == [["1", long, "2"], [None, "a", None], ['5"x', 'b""', "c"], ['"' * 20_000, "1"], [None, None, None]]
