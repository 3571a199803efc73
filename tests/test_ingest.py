"""Tests for log file parsing and ingestion. The malformed lines are synthetic."""

import csv
import logging
import random
from datetime import datetime

import pytest

from tests.builders import HEADER, START, frame, collect_tuples
from wattwake.plans.ingest import parsing
from wattwake.plans.ingest.job import BadTimestampError, ingest_files, ingest_folders
from wattwake.plans.ingest.parsing import LINES_PER_CHUNK, split_files
from wattwake.plans.ingest.validation import UnusableFolderError, validate_files
from wattwake.sources.log_folders import read_log_folders

TIMESTAMP = "2025-01-01T10:00:00"
INVALID_NUMBERS = (
    "inf",
    "1d",
    "0x10",
    "-",
    ".",
    "1e",
    '"1,5"',
    "\t1",
    "1\r2",
    "\N{ARABIC-INDIC DIGIT ONE}",
)
EXPECTED_REJECT_REASONS = {
    f"{TIMESTAMP},1,+2.,-.5,1e3,2E-2, 7 ,x": None,
    f'"{TIMESTAMP}"," 1",nAn,"",,,,"a, ""b"""': None,
    "2024-02-29 23:59:59.999999": None,
    " ": None,
    f'{TIMESTAMP},1,2,3,4,5,6,5" nail': None,
    f'{TIMESTAMP},1,2,3,4,5,6,"torn, he': "unclosed_quote",
    f'{TIMESTAMP},1,2,3,4,5,6,"ends on ""': "unclosed_quote",
    f"{TIMESTAMP},1,2,3,4,5,6,x,": "surplus_fields",
    HEADER: "bad_timestamp",
    "2025-02-29T10:00:00,ERR": "bad_timestamp",
    "2025-01-01T24:00:00": "bad_timestamp",
    "2025-01-01T10:00:60": "bad_timestamp",
    "2025-01-01T10:00": "bad_timestamp",
    f"{TIMESTAMP}.1234567": "bad_timestamp",
    f"{TIMESTAMP}Z": "bad_timestamp",
    **{f"{TIMESTAMP},{text}": "bad_number" for text in INVALID_NUMBERS},
}


def uploads(spark, *contents: str):
    return frame(
        spark,
        [(n, 1, f"{n}.csv", START, text) for n, text in enumerate(contents)],
        "log_files",
    )


@pytest.fixture
def root(tmp_path):
    files = {
        "1/a.csv": f"{HEADER}\r\n{TIMESTAMP},90,52,-20,60,22,2\r\n".encode()
        + b"\xff\xfe\n",
        "1/swapped ö.csv": f"current,voltage,{HEADER}\n\n-30,51,{TIMESTAMP},80,0,0,60,22,3".encode(
            "utf-8-sig"
        ),
        "1/empty.csv": b"",
        "1/old/b.csv": HEADER.encode(),
        "2/short.csv": b"timestamp,voltage,gps_lat,gps_lon,gps_speed\n",
        "007/log.csv": f"{HEADER}\n{TIMESTAMP}".encode(),
        "processed_data/export.csv": f"{HEADER}\n{TIMESTAMP}".encode(),
    }
    for path, content in files.items():
        (tmp_path / "logs" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / path).write_bytes(content)
    (tmp_path / "logs" / "3").mkdir()
    return str(tmp_path / "logs")


def test_every_line_is_loaded_or_quarantined_with_its_reason(spark, tmp_path):
    result = ingest_files(
        uploads(
            spark, "\r\n".join([f"{HEADER},remark", *EXPECTED_REJECT_REASONS, "", ""])
        ),
        str(tmp_path),
    )
    numbered_cases = list(enumerate(EXPECTED_REJECT_REASONS.items(), start=2))
    expected_rejects = [
        (line_no, reason, line) for line_no, (line, reason) in numbered_cases if reason
    ]
    assert (
        collect_tuples(result.quarantine, "line_no", "reason", "raw_line")
        == expected_rejects
    )
    assert [row[2:] for row in collect_tuples(result.rows)] == [
        (2, START, 1, 2, -0.5, 1000, 0.02, 7),
        (3, START, 1, *[None] * 5),
        (4, datetime(2024, 2, 29, 23, 59, 59, 999999), *[None] * 6),
        (5, *[None] * 7),
        (6, START, 1, 2, 3, 4, 5, 6),
    ]


def test_fields_of_long_random_file_match_csv_module(spark, monkeypatch):
    monkeypatch.setattr(parsing, "LONG_FILE_BYTES", 1000)
    rng = random.Random(5)
    lines = [
        "".join(rng.choices('",,12 ', k=rng.randint(1, 9)))
        for _ in range(2 * LINES_PER_CHUNK + 7)
    ]
    split_df = split_files(uploads(spark, "\n".join(["a,b,c", *lines])), ("b",))
    parsed = collect_tuples(split_df, "line_no", "shape_fault", "b")[1:]
    for line, (_, parse_error, field) in zip(lines, parsed, strict=True):
        expected_fields = next(csv.reader([line + "\n"]))
        has_unclosed_quote = expected_fields[-1].endswith("\n")
        assert parse_error == (
            "unclosed_quote"
            if has_unclosed_quote
            else "surplus_fields" if len(expected_fields) > 3 else None
        ), line
        if not parse_error and len(expected_fields) > 1:
            assert (
                '"' in field
                if set(expected_fields[1]) & set('",')
                else field == expected_fields[1].strip()
            ), line


def test_ingest_folders_maps_columns_by_header_and_logs_skipped_paths(
    spark, root, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING, "wattwake"):
        result = ingest_folders(spark, root, str(tmp_path / "out"))
    assert collect_tuples(
        result.rows, "source_file", "line_no", "voltage", "current_a"
    ) == [
        ("a.csv", 2, 52, -20),
        ("swapped ö.csv", 3, 51, -30),
    ]
    assert collect_tuples(result.quarantine, "file_path", "line_no") == [("a.csv", 3)]
    assert caplog.messages == [
        "root: skipped ../007 (no_vessel_folder)",
        "vessel 1: skipped empty.csv (empty)",
        "vessel 2: skipped short.csv (missing_columns soc,current)",
        "vessel 2: no usable log file (none_valid)",
        "vessel 3: no usable log file (no_csv)",
    ]


@pytest.mark.parametrize("piece_bytes", [7, 300])
def test_chunked_read_preserves_line_numbers(spark, tmp_path, piece_bytes):
    lines = [
        f"{TIMESTAMP},{line_no}" if line_no % 7 else "" for line_no in range(2, 200)
    ]
    (tmp_path / "boat").mkdir()
    (tmp_path / "boat" / "long.csv").write_text("\r\n".join([HEADER, *lines]))
    chunks_df = read_log_folders(
        spark, str(tmp_path / "boat"), vessel_id=9, piece_bytes=piece_bytes
    )
    result = ingest_files(chunks_df, str(tmp_path / "out"))
    assert collect_tuples(result.rows, "line_no", "soc") == [
        (n, n) for n in range(2, 200) if n % 7
    ]
    assert collect_tuples(result.files, "vessel_id", "status") == [(9, "ok")]


def test_missing_and_unusable_folders_raise(spark, root, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_log_folders(spark, f"{root}/absent")
    with pytest.raises(UnusableFolderError, match="2 vessel folder"):
        validate_files(read_log_folders(spark, root), str(tmp_path / "out"))


def test_bad_timestamp_raises_when_configured_to_fail(spark, tmp_path):
    with pytest.raises(BadTimestampError, match="0.csv, line 3"):
        ingest_files(
            uploads(spark, f"{HEADER}\n{TIMESTAMP}\nnoon"),
            str(tmp_path),
            fail_on_bad_timestamp=True,
        )
