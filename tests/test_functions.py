"""Date parsing and label normalization rules on odd made-up values, against Python."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from assaylake.functions.dates import parse_calendar_date
from assaylake.functions.text import is_blank, na_to_null, normalize_label, normalize_sequence, strip_ws

DATES = [
    "1/15/2025", "01/15/2025", "12/31/99", "2/29/24", "2/29/23", "2/30/24", "13/1/24", "0/1/24",
    "2024-02-29", "2024-2-29", "2023-02-29", " 1/15/2025", "1/15/2025 ", "1/15/25/1", "1-15-2025",
    "", "   ", None, "01/15/2025 ", "1/5/2025", "001/5/2025", "1/5/225",
]


def python_date(s):
    if s is None:
        return None
    for pat, fmt in ((r"\d{1,2}/\d{1,2}/\d{4}", "mdY"), (r"\d{1,2}/\d{1,2}/\d{2}", "mdy"), (r"\d{4}-\d{2}-\d{2}", "Ymd")):
        if re.fullmatch(pat, s, flags=re.ASCII):
            parts = re.split("[/-]", s)
            if fmt == "Ymd":
                y, m, d = map(int, parts)
            else:
                m, d, y = map(int, parts)
                if fmt == "mdy":
                    y += 2000
            try:
                return datetime.date(y, m, d)
            except ValueError:
                return None
    return None


def test_calendar_dates(spark):
    df = spark.createDataFrame([(s,) for s in DATES], "s string")
    got = {r.s: r.d for r in df.select("s", parse_calendar_date("s").alias("d")).collect()}
    assert got == {s: python_date(s) for s in DATES}


LABELS = ["Liver", " liver ", "liver\u00a0", "\u00a0", "", None, "TUMOUR", "tumor\t\n", "bone marrow", "\u3000lung\u2009"]


def test_labels_and_blanks(spark):
    df = spark.createDataFrame([(s,) for s in LABELS], "s string")
    rows = df.select("s", normalize_label("s").alias("n"), is_blank("s").alias("b"), strip_ws("s").alias("t")).collect()
    for r in rows:
        stripped = None if r.s is None else r.s.strip()
        assert r.t == stripped
        assert r.n == (stripped.lower() if stripped else None)
        assert r.b == (r.s is None or stripped == "")


def test_sequences_and_na_tokens(spark):
    df = spark.createDataFrame([("mk t\nLV  ",), ("  ",), ("NA",), ("na",)], "s string")
    rows = df.select(normalize_sequence("s").alias("q"), na_to_null(F.col("s")).alias("n")).collect()
    assert [r.q for r in rows] == ["MKTLV", None, "NA", "NA"]
    assert [r.n for r in rows] == ["mk t\nLV  ", "  ", None, "na"]
