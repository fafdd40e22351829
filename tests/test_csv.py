"""CSV seed loading: byte-order mark, CRLF, no final newline, exact text, header checks.

The seed lines below are made up for the test.
"""

from __future__ import annotations

import pytest

from arenalytics import schemas as S
from arenalytics.sources.csv import load_installs_csv, load_spend_csv, read_csv

INSTALLS = "﻿install_date,install_country,player_id,media_source\r\n" \
    "01/07/2024,FR,aaaaaaaaaaaaaaaaaaaaaaaa,Facebook \r\n" \
    "1/7/2024,US,bbbbbbbbbbbbbbbbbbbbbbbb,\"Google, ads\"\r\n" \
    "01/07/2024,FR,aaaaaaaaaaaaaaaaaaaaaaaa,Facebook "


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_installs_seed_keeps_exact_text_and_repeats(spark, tmp_path):
    path = _write(tmp_path, "installs.csv", INSTALLS)
    rows = load_installs_csv(spark, path, str(tmp_path / "out")).collect()
    assert sorted(tuple(r) for r in rows) == sorted([
        ("01/07/2024", "FR", "a" * 24, "Facebook "),
        ("01/07/2024", "FR", "a" * 24, "Facebook "),
        ("1/7/2024", "US", "b" * 24, "Google, ads"),
    ])


def test_spend_seed_reads_doubles_and_empty_as_null(spark, tmp_path):
    text = "﻿date_utc,media_source,country,spend\r\n01/07/2024,Facebook,FR,2.675\r\n02/07/2024,TikTok,US,"
    rows = load_spend_csv(spark, _write(tmp_path, "spend.csv", text), str(tmp_path / "out")).collect()
    assert sorted(tuple(r) for r in rows) == [("01/07/2024", "Facebook", "FR", 2.675), ("02/07/2024", "TikTok", "US", None)]


def test_header_that_does_not_match_fails(spark, tmp_path):
    text = "﻿install_country,install_date,player_id,media_source\r\nFR,01/07/2024,a,Organic"
    with pytest.raises(Exception):
        read_csv(spark, _write(tmp_path, "bad.csv", text), S.RAW_INSTALLS_SCHEMA).collect()


def test_quotes_backslashes_and_empty_text_are_kept(spark, tmp_path):
    text = 'install_date,install_country,player_id,media_source\r\n1/7/2024,"say ""hi"" now","a\\",""\r\n1/7/2024,,\\n,"x,\\""y"'
    rows = read_csv(spark, _write(tmp_path, "quoted.csv", text), S.RAW_INSTALLS_SCHEMA).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("1/7/2024", 'say "hi" now', "a\\", ""), ("1/7/2024", None, "\\n", 'x,\\"y')], key=str
    )


def test_line_breaks_inside_fields(spark, tmp_path):
    text = 'install_date,install_country,player_id,media_source\n1/7/2024,FR,a,"two\nlines"'
    (row,) = read_csv(spark, _write(tmp_path, "lines.csv", text), S.RAW_INSTALLS_SCHEMA, multi_line=True).collect()
    assert row.media_source == "two\nlines"
