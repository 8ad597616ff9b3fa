"""Tests for erasing removed meters from every store layout. The malformed payloads are synthetic."""

import pytest

from meterlake.jobs.erasure import (
    find_removed_meters,
    erase_meters,
    erasure_audit_table,
)
from meterlake.operators.projection import project_wide
from meterlake.schemas import WIDE_SCHEMA
from meterlake.session import setting
from meterlake.sinks.parquet import append_table
from tests.support import (
    SimulatedCrash,
    utc_timestamp,
    data_files,
    create_df,
    crash_at_marker,
    collect_tuples,
    make_wide_row,
)

METER_DAY_SCHEMA = "meter_id string, day string"
RETAINED_PAYLOADS = [
    None,
    "",
    "t;1;stays",
    "t;1;stays",
    "t;1;LEAVER-1x",
    "t 1 leaver-1",
    "t;1;leaver-É",
]
ERASED_PAYLOADS = [
    "t;1;leaver-1",
    "t;1;leaver-1",
    " Leaver-1 ,junk;leaver-1",
    "leaver-é;LEAVER-1;",
]


def ids(spark, *meter_ids):
    return create_df(spark, "meter_id string", zip(meter_ids))


def test_meter_is_removed_only_if_no_line_starts_with_its_id(spark):
    lines_df = create_df(
        spark,
        "meter_lines",
        [(1, " A ;cut short"), (2, "b,with,commas"), (3, "x;c"), (4, "É")],
    )
    known_id_dfs = ids(spark, "a", "b", " c", None, " ", "é"), ids(spark, "C ", "d")
    assert sorted(collect_tuples(find_removed_meters(lines_df, *known_id_dfs))) == [
        ("B",),
        ("C",),
        ("D",),
        ("é",),
    ]


def test_erases_meters_from_all_files_and_preserves_other_rows(
    spark, tmp_path, either_scale
):
    stores = {name: str(tmp_path / name) for name in ("narrow", "wide", "messages")}
    audit_path = str(tmp_path / "record")
    narrow_rows = [
        ("leaver-1 ", "007"),
        ("stays", "007"),
        ("stays", "007"),
        ("LEAVER-1", "a:b%"),
        ("stays", "untouched"),
    ]
    narrow_rows += [("leaver-1", None), (None, None)]
    wide_rows = [
        make_wide_row("Leaver-é", utc_timestamp(), email="leaver@example.com"),
        make_wide_row("stays", utc_timestamp()),
    ]
    with setting(spark, "spark.sql.parquet.compression.codec", "none"):
        append_table(
            create_df(spark, METER_DAY_SCHEMA, narrow_rows).coalesce(1),
            stores["narrow"],
            ["day"],
        )
        append_table(
            project_wide(create_df(spark, WIDE_SCHEMA, wide_rows), "batch"),
            stores["wide"],
        )
        append_table(
            create_df(
                spark, "payload string", zip(RETAINED_PAYLOADS + ERASED_PAYLOADS)
            ),
            stores["messages"],
        )
        untouched_files = data_files(tmp_path / "narrow/day=untouched")
        assert (
            erase_meters(
                spark,
                stores,
                ids(spark, "leaver-1", "LEAVER-1", " leaver-é", "", None),
                audit_path,
            )
            == []
        )

    retained_rows = sorted(
        collect_tuples(spark.read.schema(METER_DAY_SCHEMA).parquet(stores["narrow"])),
        key=str,
    )
    assert retained_rows == [
        ("stays", "007"),
        ("stays", "007"),
        ("stays", "untouched"),
        (None, None),
    ]
    assert collect_tuples(spark.read.parquet(stores["wide"])) == [
        tuple(wide_rows[1].values())
    ]
    assert sorted(
        collect_tuples(spark.read.parquet(stores["messages"])), key=str
    ) == sorted(zip(RETAINED_PAYLOADS), key=str)
    all_files = [
        path
        for pattern in ("narrow*", "wide*")
        for path in tmp_path.glob(f"{pattern}/**/*")
        if path.is_file()
    ]
    assert not any(b"leaver" in path.read_bytes().lower() for path in all_files)
    assert data_files(tmp_path / "narrow/day=untouched") == untouched_files
    assert sorted(
        collect_tuples(
            spark.read.parquet(audit_path), "store", "meter_id", "erased_rows"
        )
    ) == [
        ("messages", "LEAVER-1", 4),
        ("messages", "LEAVER-é", 1),
        ("narrow", "LEAVER-1", 3),
        ("narrow", "LEAVER-é", 0),
        ("wide", "LEAVER-1", 0),
        ("wide", "LEAVER-é", 1),
    ]


@pytest.mark.parametrize("marker", ["/swapped", "/booked"])
def test_rerun_after_crash_completes_erasure_and_audit_log(
    spark, tmp_path, monkeypatch, marker
):
    stores = {"narrow": str(tmp_path / "narrow")}
    audit_path = str(tmp_path / "record")
    append_table(ids(spark, "a", "a", "b").coalesce(1), stores["narrow"])
    append_table(
        create_df(
            spark, "meter_id string, note string", [("c", "only this file has notes")]
        ),
        stores["narrow"],
    )
    crash_at_marker(monkeypatch, marker)
    with pytest.raises(SimulatedCrash):
        erase_meters(spark, stores, ids(spark, "a"), audit_path)
    (leftover,) = erase_meters(spark, stores, ids(spark, "a"), audit_path)
    assert "narrow_upkeep" in leftover
    assert sorted(collect_tuples(spark.read.parquet(stores["narrow"]))) == [
        ("b", None),
        ("c", "only this file has notes"),
    ]
    assert collect_tuples(erasure_audit_table(spark, audit_path).read()) == [
        ("A", 2, "narrow")
    ]
