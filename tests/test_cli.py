"""Tests for the command-line interface."""

import subprocess
import sys
from datetime import datetime

import playweave
from playweave.cli import JOBS, build_parser, main
from playweave.plans import popularity_sql
from playweave.sources.tables import Table
from tests.support import configured


def test_options_match_job_parameters():
    def parse(command: str):
        return build_parser().parse_args([*command.split(), "--data-dir", "in"])

    assert parse("retrain_and_republish --cutoff 2026-01-02T06").cutoff == datetime(
        2026, 1, 2, 6
    )
    assert parse("als_cross_validation --regularizations 0.5 2").regularizations == [
        0.5,
        2.0,
    ]
    assert parse("stream_live_service --recall 0.9").recall == 0.9
    assert parse("warm_recommendation_store").users == 1000
    assert all(name in build_parser().format_help() for name in JOBS)


def test_runs_job_and_writes_result(spark, odd, output):
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "popular_songs",
                "--data-dir",
                odd.folder,
                "--n",
                "3",
                "--result-dir",
                output,
            ]
        )
    expected_sql = f"FROM ({popularity_sql.POPULAR_SONGS}) WHERE rank <= 3"
    odd.assert_matches(Table(spark, output).read(), expected_sql)
