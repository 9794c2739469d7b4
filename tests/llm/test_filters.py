"""Line rules, secrets and source mixing against brute force."""

from __future__ import annotations

import re
import uuid
from collections import Counter

import pytest

from cairn.llm import line_rules, mixing, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_and_frequent_lines(docs, rows):
    got = line_rules.judge(docs, min_texts=1).collect()
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) \
        == sorted((row[0], *_statistics(row[1])) for row in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert any(r.removed_lines for r in got)
    left = line_rules.clean(docs, min_texts=1)
    assert left.columns == docs.columns
    found = {r.doc_id: r for r in got}
    for r in left.collect():
        gone = found[r.doc_id].removed_lines
        text = next(row[1] for row in rows if row[0] == r.doc_id)
        assert r.text == "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


def test_lines_are_frequent_by_number_of_texts_on_any_host(save):
    def text(i):
        lines = [f"text {chr(97 + i // 26)}{chr(97 + i % 26)} has a line of its own"]
        return "\n".join(lines + ["Share this page"] * (i < 21) + ["Print this page"] * (i < 20))

    # The large host has 600 texts, the small one 30.
    made = [(i, text(i % 1000), "en", host, "r", "t", "k", "n")
            for host, first, n in (("large", 0, 600), ("small", 1000, 30)) for i in range(first, first + n)]
    got = {r.doc_id: r.removed_lines for r in line_rules.judge(save(made)).collect()}
    assert got == {row[0]: [1] if row[0] % 1000 < 21 else [] for row in made}


def test_secrets_are_found_once_per_text(docs, rows, spark, scratch):
    ledger = f"{scratch}/ledger-{uuid.uuid4().hex}"
    name = "|".join(["password", "passwd", "secret", "token", "api_?key"])
    assign = re.compile(rf"(?i:({name}))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")

    def base(text):
        text = text or ""
        return sorted([(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
                      + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                      + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])

    want = sorted((row[0], base(row[1])) for row in rows)
    assert sum(len(spans) for _, spans in want) >= 5
    for _ in range(2):
        got = secret_scan.scan(docs, ledger).collect()
        assert sorted((r.doc_id, [(s.start, s.rank, s.stop) for s in r.found or [] if s.rank < 3]) for r in got) == want
        # The second scan finds every text in the ledger.
        assert spark.read.parquet(f"{ledger}/scanned").count() == len({row[1] or "" for row in rows})


def test_mix_meets_weights(docs, rows):
    weights = {"lang": {"en": 1.0, "de": 1.0, "": 1.0}}
    total = 3000
    got = mixing.mix(docs, mixing.text_form(), weights=weights, total=total, max_epochs=4).collect()
    assert len(got) == len(rows)
    taken = sum(r.epochs * r.n_tokens + r.last_tokens for r in got)
    assert abs(taken - total) <= 12  # every leaf rounds its budget
    assert all(0 <= r.last_tokens <= r.n_tokens and r.epochs <= 4 for r in got)
    again = mixing.mix(docs, mixing.text_form(), weights=weights, total=total, max_epochs=4).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mixed(docs, mixing.text_form(), weights=weights).columns == docs.columns


@pytest.mark.parametrize("total", [None, 3000, 500])
def test_mixed_takes_what_the_mix_says(docs, total):
    options = {"weights": {"lang": {"en": 1.0, "de": 2.0}}, "total": total}
    want = Counter()
    for r in mixing.mix(docs, mixing.text_form(), **options).collect():
        want[r.doc_id] += r.epochs + (r.last_tokens > 0)
    assert Counter(r.doc_id for r in mixing.mixed(docs, mixing.text_form(), **options).collect()) == +want


def test_mixing_leaves_texts_where_they_are(spark, save):
    many = save([(i, f"made up {i}", "en", "web", "r", "t", "k", "n") for i in range(20_000)])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "30000")  # less than a list of all rows
    try:
        plan = mixing.mixed(many, mixing.text_form())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_no_rows_and_null_rows(hollow, scratch):
    for table, n in zip(hollow, (0, 2)):
        assert line_rules.judge(table).filter("NOT kept").count() == n
        assert secret_scan.scan(table, f"{scratch}/ledger-{uuid.uuid4().hex}").count() == n
        assert mixing.mix(table, mixing.text_form()).filter("epochs = 0").count() == n
