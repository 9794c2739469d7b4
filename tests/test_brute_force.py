"""Jobs without reference SQL checked against plain-Python versions over whole tables
or over small rows built here (with odd rows among them)."""

from __future__ import annotations

import hashlib
import math
import os
import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cairn.functions.text import normalize_text, redact
from cairn.plans import cases, flights, natality


# ------------------------------------------------------------------ redaction
DIGITS = "0123456789"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")


def luhn(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2 == 1:
            d = d * 2 - 9 if d * 2 > 9 else d * 2
        total += d
    return total % 10 == 0


def redact_py(text):
    if text is None:
        return None, 0, 0
    n_email = len(EMAIL.findall(text))
    t, out, n_card, i = EMAIL.sub("[EMAIL]", text), [], 0, 0
    while i < len(t):
        end = None
        if t[i] in DIGITS and (i == 0 or t[i - 1] not in DIGITS):
            digits, j = "", i
            while j < len(t) and len(digits) < 20 and (t[j] in DIGITS or t[j] in " -" and t[j - 1] in DIGITS):
                digits += t[j].strip(" -")
                j += 1
                if t[j - 1] in DIGITS and t[j:j + 1] not in (*DIGITS,) and 13 <= len(digits) <= 19 and luhn(digits):
                    end = j
        out.append(t[i] if end is None else "[CARD]")
        n_card += end is not None
        i = end or i + 1
    return "".join(out), n_email, n_card


# Made-up contact details and card numbers, written for this test.
REDACT_ROWS = [
    "write to ann.lee@example.com or bob@example.org today",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 (bad)",
    "digits 12345678901234567890123 are too long; 5500005555555559 ok",
    "",
    None,
    "mixed x@y.io 378282246310005, end",
    "12 " * 300 + "1-" * 9000,
]

# Made-up as well, with the expected texts written by hand.
REDACTED = {
    "4111 1111 1111 1111 123": "[CARD] 123",
    "on 03-27 4111-1111-1111-1111 code 123": "on 03-27 [CARD] code 123",
    "7 5500005555555559 4111111111111111": "7 [CARD] [CARD]",
    "x4111 1111 1111 1111  99 9": "x[CARD]  99 9",
    "41111111111111110 stays": "41111111111111110 stays",
    "4111 1111 1111 11110": "4111 1111 1111 11110",
}


def test_cards_beside_other_numbers(spark):
    df = spark.createDataFrame([(t,) for t in REDACTED], "t string")
    assert {r.t: r.out for r in df.select("t", redact(F.col("t"))[0].alias("out")).collect()} == REDACTED


def test_redact_matches_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(REDACT_ROWS)], "doc_id long, text string")
    text, n_email, n_card = redact(F.col("text"))
    got = {r["doc_id"]: (r["t"], r["e"], r["c"]) for r in
           df.select("doc_id", text.alias("t"), n_email.alias("e"), n_card.alias("c")).collect()}
    for i, t in enumerate(REDACT_ROWS):
        assert got[i] == redact_py(t), (t, got[i])


# -------------------------------------------------------------- normalisation
def normalize_py(text):
    if text is None:
        return None
    t = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn")
    t = re.sub(r"([?.!,¿])", r" \1 ", t)
    t = re.sub(r"[^a-zA-Z?.!,¿]+", " ", t).strip(" ")
    return "<start> " + t + " <end>"


def test_normalize_odd_strings(spark):
    # Made-up strings covering accents, other scripts, marks and empty text.
    rows = ["Héllo, Wörld!", "¿Qué tal?", "Ελληνικά 中文", "", None, "étude.", "Ça  va ... bien"]
    df = spark.createDataFrame([(r,) for r in rows], "text string")
    got = [r[0] for r in df.select(normalize_text(F.col("text"))).collect()]
    assert got == [normalize_py(r) for r in rows]


# --------------------------------------------------------------- time series
def test_autoregress_matches_numpy(spark, small):
    s = cases.series(spark.read.parquet(os.path.join(small, "case_counts.parquet"))).toPandas()
    got = {(r["state"], r["county"]): r for r in cases.case_autoregress(spark, small).collect()}
    p = 3
    expected = 0
    for (state, county), g in s.groupby(["state", "county"]):
        x = g.sort_values("pos")["value"].to_numpy(dtype=float)
        n = len(x)
        if n <= 2 * p:
            continue
        expected += 1
        m = x.mean()
        d = x - m
        den = (d * d).sum()
        r = [1.0] + [float((d[:n - k] * d[k:]).sum() / den) for k in range(1, p + 1)]
        R = np.array([[r[abs(i - j)] for j in range(p)] for i in range(p)])
        phi = np.linalg.solve(R, np.array(r[1:]))
        fc = m + sum(phi[i] * (x[n - 1 - i] - m) for i in range(p))
        row = got[(state, county)]
        assert np.allclose(row["phi"], phi, atol=1e-9)
        assert math.isclose(row["forecast"], fc, rel_tol=1e-9, abs_tol=1e-9)
    assert len(got) == expected


def test_deciles_within_rank_error(spark, small):
    out = {r["column_name"]: r["boundaries"] for r in flights.flight_delay_deciles(spark, small).collect()}
    raw = spark.read.parquet(os.path.join(small, "flight_records.parquet")).toPandas()
    for col in ("distance", "dep_delay"):
        x = np.sort(raw[col].dropna().to_numpy())
        b = out[col]
        assert len(b) == 11 and b[0] == x[0] and b[-1] == x[-1]
        assert all(b[i] <= b[i + 1] for i in range(10))
        n = len(x)
        for i in range(1, 10):
            lo, hi = np.searchsorted(x, b[i], "left"), np.searchsorted(x, b[i], "right")
            target = i * n / 10
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


# -------------------------------------------------------------------- natality
def test_preprocess_rows_and_keys(spark, small):
    rows = natality.preprocess_frame(spark.read.parquet(os.path.join(small, "natality.parquet"))).toPandas()
    births = spark.read.parquet(os.path.join(small, "natality.parquet")).toPandas()
    kept = births[(births.weight_pounds > 0) & (births.mother_age > 0) & (births.plurality > 0)
                  & (births.gestation_weeks > 0) & (births.month > 0)]
    assert len(rows) == 2 * len(kept)
    for r in rows.head(200).itertuples():
        csv = ",".join([str(r.weight_pounds), r.is_male, str(r.mother_age), r.plurality,
                        str(r.gestation_weeks)])
        assert r.key == hashlib.sha224(csv.encode()).hexdigest()
    months = rows.groupby("split").size()
    assert set(months.index) <= {"train", "eval"}


def test_sample_size_bound(spark, small):
    n = spark.read.parquet(os.path.join(small, "natality.parquet")).count()
    for f in (0.01, 0.2):
        k = natality.natality_sample(spark, small, fraction=f, seed=3).count()
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f))
        again = natality.natality_sample(spark, small, fraction=f, seed=3).count()
        assert again == k
