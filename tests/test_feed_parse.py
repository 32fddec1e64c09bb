"""The block-parallel feed parse equals a one-block parse and handles the feed's odd lines."""

from __future__ import annotations

import datetime as dt

from fundlake.sources.feed import parse_feed


def test_small_blocks_equal_one_block(spark, small):
    lines = spark.read.parquet(f"{small}/feed_lines.parquet")
    one = parse_feed(lines, block_lines=1 << 30)
    many = parse_feed(lines, block_lines=7)
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_odd_lines(spark):
    # Made-up feed lines covering data before any header, bad NAVs, short lines and padding.
    rows = [
        "1001;-;-;Early Fund - Growth;10.5;05-Jan-2026",
        "Scheme Code;ISIN Div Payout/ ISIN Growth;ISIN Div Reinvestment;Scheme Name;Net Asset Value;Date",
        "",
        "Open Ended Schemes(Equity Scheme - Large Cap Fund)",
        "  Acme Mutual Fund \r",
        "1002;INE1;INE2;Acme Fund - Direct Plan - Growth;N.A.;05-Jan-2026",
        "1003;INE1;INE2;Acme Fund - Regular;12.25;5-Jan-2026\r",
        "1004;INE1;INE2;Short line;12.25",
        "Close Ended Schemes(ELSS)",
        " 1005 ; - ; - ; Padded Fund ; 7 ; 31-Dec-2025 ",
    ]
    lines = spark.createDataFrame(
        [("f.txt", dt.date(2026, 1, 5), i + 1, t) for i, t in enumerate(rows)],
        "file_name string, feed_date date, line_no long, line string")
    got = {r["scheme_code"]: r for r in parse_feed(lines, block_lines=2).collect()}
    assert sorted(got) == ["1001", "1003", "1005"]
    assert (got["1001"]["amc"], got["1001"]["scheme_type"]) == ("", "")
    assert got["1003"]["amc"] == "Acme Mutual Fund" and got["1003"]["date"] == dt.date(2026, 1, 5)
    assert got["1005"]["scheme_type"] == "Close Ended Schemes(ELSS)" and got["1005"]["amc"] == "Acme Mutual Fund"
    assert got["1005"]["scheme_name"] == "Padded Fund" and got["1005"]["nav"] == 7.0
