"""End-to-end tests for the file-based jobs, run through the CLI.

All records are synthetic, and the invalid lines are intentionally corrupted.
"""

import gzip
import json
from pathlib import Path

import pytest

from listweave.cli import main
from listweave.operators import edit_join
from listweave.operators.lines import validate_lines
from listweave.plans.jobs import delivery
from listweave.plans.stages.catalog import stage_table_catalog
from listweave.reports import all_reports
from listweave.schemas import RECORD_FIELDS
from listweave.sources.match_files import read_match_file, write_match_file
from listweave.streaming.job import TriggerConfig
from tests.builders import (
    address,
    entity,
    make_df,
    make_person,
    collect_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("active_spark")

UK_RECORDS = [
    entity(" 10", "Brel Shipping", address("Norland", "")),
    entity("9", "Ashcraft Metals"),
    entity("x7", "Ashcraft Metals"),
    make_person("20", "Orvan Teskil", "05/03/1971"),
]
OFAC_RECORDS = [
    entity(1, " BREL SHIPING"),
    entity(3, "Ashcraft Metal"),
    entity(2, "Ashcraft Metals"),
    make_person(4, "Orvan Teskil", "circa 1971"),
]

LINE_OUTCOMES = {
    "blank": ["", " \t\r"],
    "accepted": [
        '{"id": 1}',
        ' {"id": " 01 ", "name": 5, "extra": [1]}\r',
        '{"id": 1, "aliases": [null, {}], "nationality": [7, null], "addresses": null}',
    ],
    "malformed": [
        '{"id": 1',
        "null",
        '[{"id": 1}]',
        "text",
        "{'id': 1}",
        '{"id": 1} {"id": 2}',
    ],
    "wrong_shape": [
        '{"id": 1, "aliases": "x"}',
        '{"id": 1, "nationality": ""}',
        '{"id": "x", "addresses": ["x"]}',
        '{"id": 1, "id_numbers": {"value": "x"}}',
        '{"id": 1, "aliases": [[]]}',
    ],
    "bad_id": [
        "{}",
        '{"id": null}',
        '{"id": 1.5}',
        '{"id": true}',
        f'{{"id": {2**63}}}',
    ],
}


def _write_lines(path: Path, records: list[dict], *raw_lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("\n".join([*map(json.dumps, records), *raw_lines]).encode())
    )
    return str(path)


def _read_data_rows(output_dir: Path) -> list[list[str]]:
    """Return the raw fields of each row in a match file, skipping the headers."""
    parts = (
        part.read_text().splitlines()[1:] for part in sorted(output_dir.glob("part-*"))
    )
    return [line.split("\t") for lines in parts for line in lines]


@pytest.fixture
def delivery_dir(tmp_path):
    input_dir = tmp_path / "delivery"
    _write_lines(
        input_dir / "list_name=uk" / "uk 1+1.jsonl.gz", UK_RECORDS, "", '{"id": 5'
    )
    _write_lines(input_dir / "list_name=ofac" / "ofac.jsonl.gz", OFAC_RECORDS)
    return str(input_dir)


@pytest.mark.usefixtures("spark")
def test_entity_job_writes_sorted_output_logs_summary_and_overwrites_on_rerun(
    tmp_path, caplog
):
    uk = _write_lines(tmp_path / "uk.jsonl.gz", UK_RECORDS, '{"id": 5')
    ofac = _write_lines(tmp_path / "ofac.jsonl.gz", OFAC_RECORDS)
    output_dir = tmp_path / "matches"

    main(["match-entities", uk, ofac, str(output_dir)])
    rows = _read_data_rows(output_dir)
    assert [row[:2] for row in rows] == [["9", "2"], ["9", "3"], ["10", "1"]]
    assert rows[2][2:10] == [
        "brel shipping",
        "brel shiping",
        "norland",
        "",
        '""',
        "",
        "",
        "",
    ]
    assert (
        min(output_dir.glob("part-*"))
        .read_text()
        .startswith("uk_id\tofac_id\tuk_name\t")
    )
    for expected_message in (
        "|-- reported_dates_of_birth: array",
        "unreadable lines: {'uk': 1, 'ofac': 0}",
        "rejected for their id: {'uk': 1, 'ofac': 0}",
        "matches: 3",
        "more than once: {'uk': 1, 'ofac': 0}",
        "uk\t9\t2\t2\nuk\t9\t2\t3",
    ):
        assert expected_message in caplog.text

    main(["match-entities", uk, ofac, str(output_dir), "--max-name-edits", "0"])
    assert [row[:2] for row in _read_data_rows(output_dir)] == [["9", "2"]]


@pytest.mark.usefixtures("spark")
def test_individual_job_applies_circa_padding_option(tmp_path):
    uk = _write_lines(tmp_path / "uk.jsonl.gz", UK_RECORDS)
    ofac = _write_lines(tmp_path / "ofac.jsonl.gz", OFAC_RECORDS)
    main(
        [
            "match-individuals",
            uk,
            ofac,
            str(tmp_path / "matches"),
            "--circa",
            "0",
            "0",
            "1",
        ]
    )
    [row] = _read_data_rows(tmp_path / "matches")
    assert row[:2] + row[10:] == ["20", "4", "0", "94", "-1", "-1", "1"]


def test_duplicates_table_lists_all_matches_for_each_id(spark, tmp_path):
    names = [f"{n:02d}" * 4 for n in range(30)]
    id_pairs = [
        (n, 100 * n + offset) for n in range(30) for offset in range(2 if n else 30)
    ]
    uk = _write_lines(
        tmp_path / "uk.gz", [entity(n, name) for n, name in enumerate(names)]
    )
    ofac = _write_lines(
        tmp_path / "ofac.gz", [entity(ofac_id, names[n]) for n, ofac_id in id_pairs]
    )
    main(["match-entities", uk, ofac, str(tmp_path / "matches")])
    actual = collect_tuples(spark.read.parquet(str(tmp_path / "matches_duplicates")))
    assert actual == [("uk", n, 2 if n else 30, ofac_id) for n, ofac_id in id_pairs]


@pytest.mark.parametrize(
    ("job", "pairs", "asked", "shown"),
    [
        (
            "match-entities",
            [(9, 2), (9, 3), (10, 1)],
            [],
            ["Ashcraft Metals", "Ashcraft Metal"],
        ),
        ("match-individuals", [(20, 4)], ["--uk-id", "20"], ["Orvan Teskil"]),
    ],
)
def test_inspects_completed_job_without_name_join(
    spark, tmp_path, capsys, monkeypatch, job, pairs, asked, shown
):
    uk = _write_lines(
        tmp_path / "uk.jsonl.gz", UK_RECORDS, '{"id": "30", "full_name": "x"}'
    )
    ofac = _write_lines(tmp_path / "ofac.jsonl.gz", OFAC_RECORDS)
    main([job, uk, ofac, f"{tmp_path}/matches", "--stages", f"{tmp_path}/stages"])
    for stage in ("name_pairs", "scores"):
        assert (
            collect_tuples(
                spark.read.parquet(f"{tmp_path}/stages/{stage}"), "uk_id", "ofac_id"
            )
            == pairs
        )
    assert not spark.read.parquet(f"{tmp_path}/stages/exploded").isEmpty()

    monkeypatch.delattr(edit_join, "close_pairs")
    main(["lookup", f"{tmp_path}/matches", ofac, *asked])
    rows = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert [row[5].strip() for row in rows] == ["name", *shown]
    main(["schemas", uk, ofac])
    assert "uk\tfull_name\tstring\t1" in capsys.readouterr().out


def test_trace_persists_stages_and_overwrites_on_rerun(spark, tmp_path, caplog):
    duplicate = make_person(
        "21", "Nobody Alike", "unknown", "00/00/1950", nationality=["a", "b", "c"]
    )
    uk = _write_lines(
        tmp_path / "uk.gz", [*UK_RECORDS, duplicate, duplicate], "", '{"id": 5'
    )
    ofac = _write_lines(
        tmp_path / "ofac.gz", [*OFAC_RECORDS, {"id": 8, "type": "Vessel"}]
    )
    output_dir = tmp_path / "run"

    main(["trace", uk, ofac, str(output_dir)])
    assert collect_tuples(spark.read.parquet(f"{output_dir}/trace")) == [
        *(("ofac", "Entity", n, 1, 1, 0, 1, 1) for n in (1, 2, 3)),
        ("ofac", "Individual", 4, 1, 1, 1, 1, 1),
        ("uk", "Entity", 9, 1, 1, 0, 2, 2),
        ("uk", "Entity", 10, 1, 1, 0, 1, 1),
        ("uk", "Individual", 20, 1, 1, 1, 1, 1),
        ("uk", "Individual", 21, 2, 6, 4, 0, 0),
    ]
    assert "delivery_ofac_list\t5" in caplog.text
    assert len(_read_data_rows(output_dir / "individual_matches")) == 1

    main(["trace", uk, ofac, str(output_dir), "--max-name-edits", "0"])
    assert collect_tuples(
        spark.table("delivery_entity_scores"), "uk_id", "ofac_id"
    ) == [(9, 2)]
    assert [row[:2] for row in _read_data_rows(output_dir / "entity_matches")] == [
        ["9", "2"]
    ]


def test_compares_matches_from_previous_run_without_name_join(
    spark, delivery_dir, tmp_path, capsys, monkeypatch
):
    run_dir = str(tmp_path / "run")
    main(["match-delivery", delivery_dir, run_dir])
    monkeypatch.delattr(edit_join, "close_pairs")
    tables = write_tables(
        tmp_path / "input", uk_list=UK_RECORDS * 2, ofac_list=OFAC_RECORDS
    )

    def lookup_matches(**id_filters):
        return collect_tuples(
            all_reports()["written_match_lookup"](spark, tables, run_dir, **id_filters)
        )

    assert lookup_matches(uk_id=10) == [
        ("Entity", 1, 10, 1, "country", "norland", "uk"),
        ("Entity", 1, 10, 1, "name", "brel shiping", "ofac"),
        ("Entity", 1, 10, 1, "name", "brel shipping", "uk"),
    ]
    assert lookup_matches(ofac_ids=[2, 99]) == [
        ("Entity", 2, 9, 0, "name", "ashcraft metals", "both")
    ]

    input_paths = (f"{delivery_dir}/list_name={name}" for name in ("uk", "ofac"))
    main(["compare", run_dir, *input_paths, "--ofac-ids", "4"])
    stdout = capsys.readouterr().out
    assert stdout.count("circa 1971") == 2 and "ashcraft" not in stdout


def test_reports_schema_drift_per_file_with_inferred_schema(spark, tmp_path):
    full_record = dict.fromkeys(["id", *RECORD_FIELDS])
    renamed = {key.title() if key == "name" else key: None for key in full_record}
    nested = full_record | {
        "aliases": [None, "x", {"value": 5, "more": {"a": 1}}],
        "position": {"a": 1},
    }
    duplicate_keys_line = (
        json.dumps(full_record)[:-1]
        + ', "id": 1, "id": "1", "\\ud83d": 1, "aliases[]": {}}'
    )
    _write_lines(
        tmp_path / "uk" / "a.gz",
        [full_record, renamed, renamed, nested],
        "",
        "[]",
        '{"id"',
    )
    _write_lines(tmp_path / "uk" / "b.gz", [], "oops", duplicate_keys_line)
    ofac = _write_lines(
        tmp_path / "ofac.gz", [full_record | {"id": 10**30}, full_record | {"id": 1.0}]
    )

    main(["drift", str(tmp_path / "uk"), ofac, str(tmp_path / "check")])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/check/drift")) == [
        ("ofac", "ofac.gz", "id", "wrong_type", 1, 2, 0.5),
        ("uk", "a.gz", "Name", "unknown", 2, 2, 0.5),
        ("uk", "a.gz", "aliases[]", "wrong_type", 1, 4, 0.25),
        ("uk", "a.gz", "aliases[].more", "unknown", 1, 4, 0.25),
        ("uk", "a.gz", "aliases[].type", "missing", 1, 4, 0.25),
        ("uk", "a.gz", "aliases[].value", "wrong_type", 1, 4, 0.25),
        ("uk", "a.gz", "name", "missing", 2, 2, 0.5),
        ("uk", "a.gz", "position", "wrong_type", 1, 4, 0.25),
        ("uk", "b.gz", "aliases[]", "unknown", 1, 2, 1.0),
        ("uk", "b.gz", "id", "wrong_type", 1, 2, 1.0),
        ("uk", "b.gz", "\N{REPLACEMENT CHARACTER}", "unknown", 1, 2, 1.0),
    ]
    schemas = collect_tuples(spark.read.parquet(f"{tmp_path}/check/schemas"))
    assert {("ofac", "id", "decimal", 1), ("uk", "position.a", "integer", 1)} <= set(
        schemas
    )


def test_raw_line_readers_handle_json_edge_cases_consistently(spark, tmp_path):
    lines = [
        '{"id":"1","type":"Entity","name":"acme trading"},"x":1',
        '{"id":1},"record":{"id":2}',
        '{"id":3,"name":1.50,"nationality":[1e3,-0,"é\\n"],"aliases":[{"value":12345678.5}]}',
        '{"id":4,"name":{"a": [2.0E1, true, "é"]},"position":"x"}',
        '{"id":5,"\\ud83d":2}',
        '{"id":6,"id":"x"}',
        '{"id":7.0}',
    ]
    rows = [("uk", line) for line in lines]
    rows.append(("ofac", '{"id":9,"type":"Entity","name":"acme trading"}'))
    line_records = [
        {"line_id": n, "list_name": name, "file_name": name, "line_text": line}
        for n, (name, line) in enumerate(rows)
    ]
    tables = write_tables(tmp_path / "input", list_lines=line_records)

    def run_report(name, **options):
        return all_reports()[name](spark, tables, **options)

    rejected = collect_tuples(run_report("rejected_lines"), "line_id", "reason")
    assert rejected == [
        (0, "malformed"),
        (1, "malformed"),
        (5, "bad_id"),
        (6, "bad_id"),
    ]
    assert collect_tuples(
        run_report("ingest_list_files"), "id", "name", "nationality", "aliases.value"
    ) == [
        (3, "1.50", ["1e3", "-0", "é\n"], ["12345678.5"]),
        (4, '{"a":[2.0E1,true,"é"]}', None, None),
        (5, None, None, None),
        (9, "acme trading", None, None),
    ]
    assert run_report("match_delivered_files").isEmpty()
    inferred_fields = collect_tuples(
        run_report("infer_file_schemas").where("list_name = 'uk'").drop("list_name")
    )
    replacement_char_field = ("\N{REPLACEMENT CHARACTER}", "integer", 1)
    assert {("id", "integer", 4), ("id", "string", 1), replacement_char_field} <= set(
        inferred_fields
    )
    for _ in range(2):
        counts_df = run_report(
            "stream_ingest_files",
            output=f"{tmp_path}/out",
            pace=TriggerConfig(files_per_batch=1),
        )
        assert collect_tuples(counts_df.where("list_name = 'uk'")) == [
            ("uk", "uk", 7, 0, 3, 2, 0, 2)
        ]


def test_match_file_round_trips_arbitrary_strings(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "\t",
        "a\tb\n",
        "\r\na\r",
        '"',
        '""',
        '"a"',
        "\\",
        'a\\"',
        "#é𠮷",
        "a",
    ]
    df = make_df(spark, [(a, b) for a in values for b in values], "a string, b string")
    write_match_file(df.repartition(3), str(tmp_path / "file"))
    assert collect_tuples(
        read_match_file(spark, str(tmp_path / "file"), df.schema)
    ) == collect_tuples(df)


def test_validate_lines_assigns_first_applicable_outcome(spark):
    expected = {
        line: outcome for outcome, lines in LINE_OUTCOMES.items() for line in lines
    }
    validated_df = validate_lines(
        make_df(spark, [(line,) for line in expected], "line_text string")
    )
    assert dict(collect_tuples(validated_df, "line_text", "outcome")) == expected


def test_ingest_quarantines_invalid_lines_and_is_idempotent(
    spark, delivery_dir, tmp_path
):
    for _ in range(2):
        main(["ingest", delivery_dir, str(tmp_path / "loaded")])
    records_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/loaded/{name}")
        for name in ("records", "quarantine")
    )
    assert collect_tuples(records_df.groupBy("list_name").count()) == [
        ("ofac", 4),
        ("uk", 3),
    ]
    assert collect_tuples(quarantine_df, "file_name", "line_id", "reason") == [
        ("uk 1+1.jsonl.gz", 3, "bad_id"),
        ("uk 1+1.jsonl.gz", 6, "malformed"),
    ]


def test_follow_delivery_ingests_each_file_exactly_once(spark, delivery_dir, tmp_path):
    command = [
        "follow-delivery",
        delivery_dir,
        str(tmp_path / "loaded"),
        "--files-per-batch",
        "1",
    ]
    main(command)
    _write_lines(
        Path(delivery_dir, "list_name=ofac", "later.jsonl.gz"),
        [entity(5, "Eld Optics")],
    )
    main(command)
    records_df = spark.read.parquet(f"{tmp_path}/loaded/records").where(
        "list_name = 'ofac'"
    )
    assert collect_tuples(records_df, "id") == [(1,), (2,), (3,), (4,), (5,)]


def test_restarted_delivery_reruns_only_incomplete_steps(
    spark, delivery_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    delivery.run_delivery(spark, delivery_dir, str(output_dir), ["Individual"])
    completed_files = set(output_dir.rglob("part-*"))

    def fail_after_partial_write(matches_df, path):
        write_match_file(matches_df.limit(1), path)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(delivery, "write_matches", fail_after_partial_write)
        delivery.run_delivery(spark, delivery_dir, str(output_dir))

    main(["match-delivery", delivery_dir, str(output_dir)])
    assert completed_files <= set(output_dir.rglob("part-*"))
    assert len(_read_data_rows(output_dir / "entity_matches")) == 3
    assert len(_read_data_rows(output_dir / "individual_matches")) == 1


def test_lists_all_reports_with_descriptions(capsys):
    main(["reports"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_reports().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_report_writes_result_and_auxiliary_tables(spark, tmp_path):
    ofac_with_duplicate = [*OFAC_RECORDS, entity(7, "ASHCRAFT METALS ")]
    tables = write_tables(
        tmp_path / "input", uk_list=UK_RECORDS, ofac_list=ofac_with_duplicate
    )
    main(["report", "matches_after_source_dedup", tables, "--output", str(tmp_path)])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "ofac_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/tables/dropped_ids"), "id", "keep_id"
    ) == [(7, 2)]


def test_report_accepts_only_declared_parameters(spark, tmp_path):
    tables = write_tables(tmp_path / "input", ofac_list=OFAC_RECORDS[:3])
    command = ["report", "frequent_name_words", tables, "--output", str(tmp_path)]
    main([*command, "--set", "min_share=0.5"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        ("Entity", "ashcraft", 2)
    ]
    with pytest.raises(SystemExit, match="no parameter share"):
        main([*command, "--set", "share=0.5"])


def test_stage_tables_are_registered_in_catalog_and_overwritten_on_rerun(
    spark, tmp_path
):
    spark.sql("CREATE DATABASE stages")
    for edition, records in enumerate([OFAC_RECORDS, OFAC_RECORDS[:1]]):
        tables = write_tables(
            tmp_path / str(edition), uk_list=UK_RECORDS, ofac_list=records
        )
        stage_table_catalog(spark, tables, str(tmp_path / "stages"), database="stages")
    assert collect_tuples(
        spark.table("stages.entity_match_job"), "uk_id", "ofac_id"
    ) == [(10, 1)]
