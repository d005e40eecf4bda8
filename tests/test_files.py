"""Delimited-text and multi-format readers."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tillcast import schemas
from tillcast.sources import files

# A made-up delivered file: quoted commas and quotes, a line break inside a
# field, surrounding spaces, an empty field and a repeated header line.
CSV_TEXT = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    '100,A,"mug, blue",2,2011-01-02 10:00:00,1.50,1,United Kingdom\n'
    '101,B,"say ""hi""",1,2011-01-02 10:00:00,2.00,," UK "\n'
    '102,C,"two\nlines",3,1/2/2011 9:05,0,2,France\n'
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
)


def test_read_delimited_keeps_text_exactly(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    df = files.read_delimited(spark, folder)
    assert df.columns == ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID",
                          "Country"]
    rows = {r["Invoice"]: r for r in df.collect()}
    assert len(df.collect()) == 4  # the repeated header line is a data row
    assert rows["100"]["Description"] == "mug, blue"
    assert rows["101"]["Description"] == 'say "hi"' and rows["101"]["Customer_ID"] is None
    assert rows["101"]["Country"] == " UK "
    assert rows["102"]["Description"] == "two\nlines"
    assert rows["Invoice"]["Customer_ID"] == "Customer ID"


def test_formats_round_trip(spark, scratch):
    rows = [
        ("C100", "POST", "crème brûlée tin  ", -3, dt.datetime(2011, 3, 1, 0, 0, 0, 123456), Decimal("-1.005"),
         None, "Côte d'Ivoire", dt.datetime(2011, 3, 2, 3, 4, 5, 654321)),
        ("101", None, None, 7, None, Decimal("0.000"), "30007", None, dt.datetime(2011, 3, 2, 3, 4, 5, 1)),
    ]
    lines = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    for fmt in ("parquet", "orc", "json"):
        path = os.path.join(scratch, fmt)
        files.write_format(lines, path, fmt)
        back = files.read_format(spark, path, fmt, schemas.INVOICE_LINES if fmt == "json" else None)
        assert sorted(back.select(*schemas.LINE_COLUMNS).collect(), key=repr) == sorted(lines.collect(), key=repr), fmt


def test_json_copies_are_compressed(spark, scratch):
    lines = spark.range(20_000).selectExpr("'made-up item' AS description", "id AS quantity", "'France' AS country")
    files.write_format(lines, scratch, "json")
    size = sum(os.path.getsize(os.path.join(scratch, name)) for name in os.listdir(scratch))
    assert size < 20_000 * 20  # each row takes over 60 bytes as plain text
    assert files.read_format(spark, scratch, "json", lines.schema).exceptAll(lines).count() == 0
