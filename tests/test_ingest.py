"""Tests for raw record ingestion. The malformed CSV and JSON in this module is synthetic."""

import csv
import io
import json
import random
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playweave.operators.validation import IntegrityError
from playweave.operators.ranges import InteractionStore
from playweave.plans import ingest, ingest_sql
from playweave.sources.archive import TRACK_FIELDS
from playweave.sources.inputs import CSV_OPTIONS, SchemaError, read_table
from playweave.sources.schemas import APP_USERS, INTERACTIONS, RECOMMEND_REQUESTS
from playweave.sources.tables import Table
from tests.odd_tables import generate_edge_case_tables
from tests.support import Dataset, assert_same_rows, collect_tuples

FEATURES_CSV = "0.1,0.2,0.3,0.4,0.5,120"
FEATURE_VALUES = (0.1, 0.2, 0.3, 0.4, 0.5, 120.0)
GENRE_RECORDS = [
    "genre_id,title",
    "1,old",
    '1,"new, ""better"""',
    "1,too,long",
    "2,",
    "3",
    None,
]
TRACK_RECORDS = [
    (",".join(TRACK_FIELDS), "header"),
    (None, "malformed"),
    ("", "malformed"),
    ("1,T,A,1,0.1", "malformed"),
    (f"1,T,A,1,{FEATURES_CSV},", "malformed"),
    (f"12x,T,A,1,{FEATURES_CSV}", "bad_id"),
    (f" 1,T,A,1,{FEATURES_CSV}", "bad_id"),
    (f'"1\n",T,A,1,{FEATURES_CSV}', "bad_id"),
    (f"١,T,A,1,{FEATURES_CSV}", "bad_id"),
    (f"{'1' * 19},,A,1,{FEATURES_CSV}", "bad_id"),
    (f"007,First,A,1,{FEATURES_CSV}", "superseded"),
    (
        f'7,"a,""b""\r\nc", A ,1,{FEATURES_CSV}',
        (7, 'a,"b"\r\nc', " A ", 'new, "better"', *FEATURE_VALUES),
    ),
    (f'7,"",A,1,{FEATURES_CSV}', "missing_text"),
    ('"8", ,A\\,2,"0,5",NaN,,1e999,2d,-1.5e1', (8, " ", "A\\", *[None] * 6, -15.0)),
    (
        f"{'9' * 18},T,A,01,{FEATURES_CSV}",
        (10**18 - 1, "T", "A", None, *FEATURE_VALUES),
    ),
    (
        f'10,"{'""x' * 20_000}",A,3,{FEATURES_CSV}',
        (10, '"x' * 20_000, "A", None, *FEATURE_VALUES),
    ),
]
REQUEST_DEFAULTS = (None, None, 20, "ensemble", False)
REQUEST_BODY_CASES = [
    ("{}", REQUEST_DEFAULTS),
    (
        ' \n{ "N": 0, "client": {"n": 3}, "user_id": null, "liked_track_ids": null }\t',
        REQUEST_DEFAULTS,
    ),
    (
        '{"user_id": "-7", "n": "100", "model_type": "als"}',
        (-7, None, 100, "als", False),
    ),
    (
        '{"liked_track_ids": [3, "1", 3], "explain": true}',
        (None, [3, 1, 3], 20, "ensemble", True),
    ),
    (
        '{"user_id": 9223372036854775807, "liked_track_ids": []}',
        (2**63 - 1, [], *REQUEST_DEFAULTS[2:]),
    ),
    (
        '{"\\u006e": 1, "model_type": "c\\u006fntent"}',
        (None, None, 1, "content", False),
    ),
    *[
        (body, "malformed")
        for body in (None, "", " ", "null", "7", '"{}"', "[{}]", '{"n": 5')
    ],
    *[
        (body, "malformed")
        for body in ("{} x", "{}{}", "{},{}", "{}]", "{},1]", "{'n': 5}")
    ],
    *[(body, "malformed") for body in ('{"n": 5,}', '{"n": 05}', '{"x": NaN}', "n=5")],
    *[
        (f'{{"n": {n}}}', "bad_type")
        for n in ("null", "5.0", "1e1", '"5.0"', "true", '""', "[5]")
    ],
    *[
        (f'{{"user_id": {user}}}', "bad_type")
        for user in (2**63, f'"{2**63}"', '"guest"', "{}")
    ],
    *[
        (f'{{"liked_track_ids": {ids}}}', "bad_type")
        for ids in (7, '"[7]"', "[[7]]", "[7, null]")
    ],
    *[(f'{{"explain": {flag}, "n": 0}}', "bad_type") for flag in ("null", 1, '"true"')],
    *[(f'{{"model_type": {model}}}', "bad_type") for model in ("null", 3)],
    *[(f'{{"n": {n}, "model_type": "x"}}', "bad_n") for n in (0, 101, -1, 2**40)],
    *[
        (json.dumps({"model_type": model}), "bad_model")
        for model in ("ALS", "", " als")
    ],
]


def make_expected_row(record_id: int, outcome: str | tuple, num_fields: int) -> tuple:
    if isinstance(outcome, str):
        return (record_id, outcome, *[None] * num_fields)
    return (record_id, "ok", *outcome)


def test_every_csv_record_is_imported_or_quarantined(spark, tmp_path, output):
    raw_records, outcomes = zip(*TRACK_RECORDS)
    data = Dataset.write(
        tmp_path, track_csv=enumerate(raw_records), genre_csv=enumerate(GENRE_RECORDS)
    )
    expected = [make_expected_row(i, outcome, 10) for i, outcome in enumerate(outcomes)]
    for _ in range(2):
        assert_same_rows(
            collect_tuples(ingest.import_catalog_csv(spark, data.folder, output)),
            expected,
        )
    catalog = [row[2:] for row in expected if row[1] == "ok"]
    rejected = [
        (*row[:2], text) for row, text in zip(expected, raw_records) if row[1] != "ok"
    ]
    assert_same_rows(collect_tuples(Table(spark, f"{output}/catalog").read()), catalog)
    assert_same_rows(
        collect_tuples(Table(spark, f"{output}/rejected_records").read()), rejected
    )


def test_csv_files_round_trip_special_characters(spark, tmp_path):
    rng = random.Random(3)
    alphabet = ' ,"\n\\#aé\U0001f3b5'
    titles = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(200)]
    rows = [(i % 150, title, "A", 1, *FEATURE_VALUES) for i, title in enumerate(titles)]
    (tmp_path / "tracks.csv").mkdir()
    for filename, file_rows in (
        ("a.csv", rows[:150]),
        ("b.csv", [*rows[150:], (1, "cut\nshort")]),
    ):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([TRACK_FIELDS, *file_rows])
        (tmp_path / "tracks.csv" / filename).write_text(buffer.getvalue())
    (tmp_path / "genres.csv").write_text('genre_id,title\n1,"two\nlines"\n')

    imported_df = ingest.import_catalog_csv(spark, str(tmp_path))
    status_counts = dict(collect_tuples(imported_df.groupBy("status").count()))
    assert status_counts == {"ok": 150, "superseded": 50, "malformed": 1}
    latest_rows = [(track, title, "two\nlines") for track, title, *_ in rows[50:]]
    valid_df = imported_df.filter("status = 'ok'").select("track_id", "title", "genre")
    assert_same_rows(collect_tuples(valid_df), latest_rows)


def test_request_bodies_are_parsed_or_rejected_with_reason(spark, tmp_path, output):
    rows = [
        (i, datetime(2026, 1, 1), body)
        for i, (body, _) in enumerate(REQUEST_BODY_CASES)
    ]
    data = Dataset.write(tmp_path, request_bodies=rows)
    expected = [
        make_expected_row(i, outcome, 5)
        for i, (_, outcome) in enumerate(REQUEST_BODY_CASES)
    ]
    assert_same_rows(
        collect_tuples(ingest.parse_request_bodies(spark, data.folder, output)),
        expected,
    )
    requests = read_table(spark, output, RECOMMEND_REQUESTS).drop("requested_at")
    assert_same_rows(
        collect_tuples(requests),
        [(row[0], *row[2:]) for row in expected if row[1] == "ok"],
    )
    rejected = [(*rows[i], status) for i, status, *_ in expected if status != "ok"]
    assert_same_rows(
        collect_tuples(Table(spark, f"{output}/rejected_bodies").read()), rejected
    )


def test_sample_archive_import_matches_csv_module(spark, sample):
    def read_records(table):
        rows = sample.rows(f"FROM {table} WHERE csv_text <> '' ORDER BY record_id")
        return {record_id: next(csv.reader([text])) for record_id, text in rows}

    def parse_float(text):
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None

    genres = {
        row[0]: row[1] or None
        for row in read_records("genre_csv").values()
        if len(row) == 2
    }
    latest_by_track = {
        int(row[0]): (
            record_id,
            "ok",
            int(row[0]),
            *row[1:3],
            genres.get(row[3]),
            *map(parse_float, row[4:]),
        )
        for record_id, row in read_records("track_csv").items()
        if len(row) == 10 and re.fullmatch("[0-9]{1,18}", row[0]) and row[1] and row[2]
    }
    imported_df = ingest.import_catalog_csv(spark, sample.folder)
    assert_same_rows(
        collect_tuples(imported_df.filter("status = 'ok'")),
        list(latest_by_track.values()),
    )


def test_trainer_store_preserves_source_rows_and_is_readable_as_input(
    spark, data, output
):
    ingest.setup_trainer_store(spark, data.folder, output)
    rerun_df = ingest.setup_trainer_store(spark, output, output)
    data.assert_matches(rerun_df, ingest_sql.SETUP_TRAINER_STORE)
    for spec in ingest.TRAINER_TABLES:
        data.assert_matches(read_table(spark, output, spec), f"FROM {spec.name}")
    interactions = Table(spark, f"{output}/interactions").read()
    data.assert_matches(interactions, "FROM interactions")
    song_lookup_df = InteractionStore(spark, f"{output}/interactions").rows_of(
        interactions[["song_id"]]
    )
    data.assert_matches(song_lookup_df, "FROM interactions")


def test_validation_fills_defaults_and_quarantines_whole_rows(spark, data, output):
    ingest.validate_service_store(spark, data.folder, output)
    data.assert_matches(
        Table(spark, f"{output}/listening_history").read(),
        "SELECT * REPLACE (coalesce(play_count, 1) AS play_count) FROM listening_history",
    )
    data.assert_matches(
        Table(spark, f"{output}/quarantine/tracks").read(),
        f"""SELECT tracks.*, list(rule ORDER BY rule) AS rules
        FROM tracks JOIN ({ingest_sql.VALIDATE_SERVICE_STORE}) ON row_id = track_id
        WHERE table_name = 'tracks' GROUP BY ALL""",
    )


@pytest.mark.parametrize(
    "row, fault",
    [((1, "again", None), "a repeated user_id"), ((99, None, None), "a null username")],
)
def test_validation_fails_before_writing_on_duplicate_or_null_keys(
    spark, tmp_path, output, row, fault
):
    data = Dataset.write(tmp_path, **generate_edge_case_tables())
    data.deliver(app_users=[row])
    with pytest.raises(IntegrityError, match=fault):
        ingest.validate_service_store(spark, data.folder, output)
    assert not Table(spark, f"{output}/tracks").exists()


def test_error_message_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table app_users"):
        read_table(spark, str(tmp_path), APP_USERS)
    pq.write_table(
        pa.table({"user_id": [1], "username": ["a"]}), tmp_path / "app_users.parquet"
    )
    with pytest.raises(SchemaError, match="app_users lacks the column.*created_at"):
        ingest.unify_stores(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_read_table_supports_non_parquet_formats(spark, odd, tmp_path, file_format):
    df = read_table(spark, odd.folder, INTERACTIONS).filter(
        "user_id != '' AND song_id != ''"
    )
    df.write.save(f"{tmp_path}/interactions.{file_format}", file_format, **CSV_OPTIONS)
    assert_same_rows(
        collect_tuples(read_table(spark, str(tmp_path), INTERACTIONS)),
        collect_tuples(df),
    )
