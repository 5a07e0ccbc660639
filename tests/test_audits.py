"""Test audit queries on synthetic rows with hand-computed expected results."""

import json

import pytest

from tallyhouse.plans import places, plausibility, profiles, repairs
from tallyhouse.schema import FILE_HEADER
from tests.support import (
    make_message,
    make_registry_page,
    make_payload,
    make_return,
    as_line,
    assign_return_ids,
    write_dataset,
)

REGISTRY = [
    (
        1,
        make_registry_page(
            (1, "Borgo", "Alta", "Nord"), (2, "Porto", "Enna", "Sicilia")
        ),
    )
]


def write_audit_dataset(data_dir, *returns, **tables):
    tables = {
        "town_returns": assign_return_ids(returns),
        "registry_pages": REGISTRY,
        **tables,
    }
    return write_dataset(data_dir, **tables)


def test_misplaced_votes_excludes_provinces_in_fallback_region(spark, tmp_path):
    unmatched_locations = [
        ("NRD", "Alta"),
        ("NRD", "ALTA"),
        ("SICLIA", "ENNA"),
        ("X", "IGNOTA"),
    ]
    data_dir = write_audit_dataset(
        tmp_path,
        *(make_return(region=r, province=p) for r, p in unmatched_locations),
        make_return(),
    )
    misplaced_df = places.misplaced_votes(spark, data_dir).select(
        "home_region", "voters"
    )
    assert dict(misplaced_df.collect()) == {"NORD": 1400, None: 700}


def test_recovery_gate_handles_elector_totals_exceeding_int64(spark, tmp_path):
    large_count = 5 * 10**18
    dirty_returns = [
        make_return(electors=f"about {large_count}", electors_m=value)
        for value in (480, 480, 0, 0)
    ]
    data_dir = write_audit_dataset(
        tmp_path,
        *dirty_returns,
        *[make_return(electors=large_count, electors_m=large_count)] * 2,
    )
    assert repairs.recovery_gate(spark, data_dir).collect() == [
        (6, 2, 4, 4, 4 / 6, True)
    ]


def test_invalid_registry_records_are_skipped_without_dropping_page(spark, tmp_path):
    page = json.loads(
        make_registry_page((1, "Borgo", "Alta", "Nord"), (2, "Riva", "Alta", "Nord"))
    )
    page["result"]["records"][1:1] = [7, None, [1], json.dumps({"Regione": "Finta"})]
    pages = [(1, json.dumps(page)), (2, json.dumps(page).replace("Nord", "Sud")[:-1])]
    data_dir = write_audit_dataset(tmp_path, registry_pages=pages)
    regions_df = places.registry_regions(spark, data_dir)
    assert dict(regions_df.collect()) == {"NORD": 2, "VALLE D'AOSTA": 0}
    towns_df = places.registry_towns(spark, data_dir).select("town", "registry_id")
    assert dict(towns_df.collect()) == {"BORGO": 1, "RIVA": 2}


def test_count_traces_uses_equal_sized_buckets_despite_id_gaps(spark, tmp_path):
    returns = assign_return_ids([make_return()] * 999) + assign_return_ids(
        [make_return()], first=10**15
    )
    traces_df = profiles.count_traces(
        spark, write_audit_dataset(tmp_path, town_returns=returns)
    )
    voters_df = traces_df.filter("column_name = 'voters'").select(
        "from_return_id", "value_count"
    )
    assert dict(voters_df.collect()) == dict.fromkeys(range(1, 1000, 5), 5)


def test_outcome_margins_respect_thresholds_and_fallback_region(spark, tmp_path):
    malformed_return = make_return(region="NRD", electors="?", voters="?")
    data_dir = write_audit_dataset(
        tmp_path,
        make_return(),
        make_return(voters=50),
        make_return(voters_m=20),
        malformed_return,
    )

    def collect_margins(**options):
        rows = plausibility.outcome_margins(spark, data_dir, **options).collect()
        return {row.region: tuple(row[2:]) for row in rows}

    assert collect_margins() == {
        "NORD": (2, 1, 0, -160, 50, "no", True),
        "SICILIA": (0, 1, 1, 0, 0, "tie", False),
        None: (2, 2, 1, -160, 50, "no", True),
    }
    strict_margins = collect_margins(min_voters_m=21, fallback=None)
    assert strict_margins["NORD"] == (1, 2, 0, -80, 750, "no", False)
    assert set(strict_margins) == {"NORD", "NRD", None}
    outliers_df = plausibility.threshold_outliers(spark, data_dir, min_voters_m=21)
    assert outliers_df.select("return_id", "column_name").collect() == [(3, "voters_m")]


def test_consolidate_feeds_applies_precedence_and_overwrites_on_rerun(spark, tmp_path):
    lines = [
        FILE_HEADER,
        as_line(make_return(town="Borga", electors=2000)),
        "-- fine --",
    ]
    payloads = [make_payload(electors=3000), make_payload(town="nan"), b""]
    data_dir = write_audit_dataset(
        tmp_path / "data",
        make_return(),
        make_return(voters=1),
        return_lines=[(line_no, "a.csv", line) for line_no, line in enumerate(lines)],
        return_messages=[make_message(*message) for message in enumerate(payloads)],
        topic_partitions=[("NORD", 0)],
    )
    electors_by_precedence = {
        "returns,lines,messages": 1000,
        "lines,messages,returns": 2000,
    }
    for precedence, electors in electors_by_precedence.items():
        result_df = places.consolidate_feeds(spark, data_dir, str(tmp_path), precedence)
        actual = sorted(
            result_df.select("town", "candidate_count", "electors").collect()
        )
        assert actual == [("BORGO", 3, electors), ("PORTO", 0, None)]
    rejects_df = spark.read.parquet(str(tmp_path / "feed_rejects")).select(
        "feed", "row_id", "reason"
    )
    assert sorted(rejects_df.collect()) == [
        ("lines", 2, "dirty"),
        ("messages", 1, "nameless"),
        ("messages", 2, "empty"),
        ("returns", 2, "unbalanced"),
    ]
    with pytest.raises(ValueError, match="precedence"):
        places.consolidate_feeds(spark, data_dir, precedence="returns")
