"""All documents in this module, including the malformed ones, are synthetic test data."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import MALFORMED_DOCS
from tests.support import (
    assert_rows_equal,
    day,
    executed_plan,
    create_df,
    append_source_rows,
    to_tuples,
)
from varve.domain.entities import PROFILES
from varve.functions import json_values
from varve.operators.documents import infer_field_types, parse_json_objects
from varve.plans.exploration import (
    count_bot_flags,
    first_keywords,
    read_inferred_feed_schema,
    json_schema_inference,
)
from varve.plans.extraction import ingest_documents
from varve.sources.json_files import read_documents, stream_documents
from varve.streaming.feed import (
    details_feed_audit,
    ingest_profile_files,
    triage_landing,
)

VALUES = (
    "5",
    '"5"',
    "2.5",
    "1.0",
    "1e2",
    "1",
    "0",
    "true",
    '"true"',
    '""',
    "null",
    "[5]",
    "{}",
    "4294967296",
)


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (json_values.text, {'"5"': "5", '"true"': "true", '""': ""}),
        (json_values.integer, {"5": 5, "1": 1, "0": 0}),
        (
            json_values.number,
            {
                "5": 5,
                "2.5": 2.5,
                "1.0": 1,
                "1e2": 100,
                "1": 1,
                "0": 0,
                "4294967296": 2**32,
            },
        ),
        (json_values.flag, {"1": True, "0": False, "true": True}),
        (
            json_values.integer_or_digits,
            {"5": 5, '"5"': 5, "1": 1, "0": 0, "4294967296": 2**32},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_field_with_wrong_type_is_null(spark, reader, accepted):
    documents_df = create_df(
        spark,
        "written string, doc string",
        [(value, f'{{"x": {value}}}') for value in VALUES],
    )
    parsed_df = parse_json_objects(documents_df, "doc", {"x": reader}, "parsed").select(
        "written", reader(F.col("parsed.x"))
    )
    assert dict(to_tuples(parsed_df)) == dict.fromkeys(VALUES) | accepted


def test_only_well_formed_json_objects_are_parsed(spark):
    valid_docs = ("{}", ' \n{"x": 1}\t', '{"x": 1, "x": 2}')
    documents_df = create_df(
        spark,
        "doc string",
        [(doc,) for doc in (*valid_docs, *MALFORMED_DOCS, "{}, {}", "{} {}")],
    )
    parsed_df = parse_json_objects(
        documents_df, "doc", {"x": json_values.integer}, "parsed"
    )
    assert_rows_equal(
        parsed_df.filter("parsed IS NOT NULL").select("doc"),
        [(doc,) for doc in valid_docs],
    )


def test_infer_field_types_merges_types_at_any_depth(spark):
    documents = [
        {
            "count": 1,
            "drift": {"below": 1},
            "nothing": None,
            "list": [],
            "a": {"b": {"c": {"d": {"e": [True]}}}},
        },
        {"count": 1.5, "drift": "text", "Count": 1},
    ]
    types_df = infer_field_types(
        create_df(spark, "doc string", [(json.dumps(doc),) for doc in documents]), "doc"
    )
    assert dict(to_tuples(types_df.select("path", "data_type"))) == {
        **{
            "count": "double",
            "Count": "bigint",
            "drift": "string",
            "nothing": "string",
            "list": "array",
        },
        **dict.fromkeys(("a", "a.b", "a.b.c", "a.b.c.d"), "struct"),
        **{"a.b.c.d.e": "array", "a.b.c.d.e[]": "boolean"},
    }


def test_inferred_schema_parses_feed(spark, lake):
    documents = ({"tags": [{"n": 1}]}, {"tags": [{"n": 2.5}], "name": "x"})
    append_source_rows(
        lake.source_dir,
        PROFILES,
        [(1, "a.json", i, json.dumps(doc), day(0)) for i, doc in enumerate(documents)],
    )
    json_schema_inference(spark, lake.source_dir, lake.root)
    parsed_df = lake.source(PROFILES).select(
        F.from_json("doc", read_inferred_feed_schema(lake)).alias("doc")
    )
    assert_rows_equal(
        parsed_df.select("doc.*"), [(None, [{"n": 1.0}]), ("x", [{"n": 2.5}])]
    )


@pytest.mark.parametrize("depth", [1, 5, 9])
def test_numeric_type_is_inferred_from_literal_format_at_any_depth(spark, depth):
    doc = (
        '{"a":' * (depth - 1)
        + '{"whole": 1, "fraction": 1.0, "exponent": 1e2}'
        + "}" * (depth - 1)
    )
    types = dict(
        to_tuples(
            infer_field_types(create_df(spark, "doc string", [(doc,)]), "doc").select(
                "path", "data_type"
            )
        )
    )
    leaf_types = {
        path.rpartition(".")[2]: data_type
        for path, data_type in types.items()
        if data_type != "struct"
    }
    assert leaf_types == {"whole": "bigint", "fraction": "double", "exponent": "double"}


def test_persisted_schema_has_field_for_every_path(spark, lake):
    documents = [
        json.dumps({f"m{doc_idx}_{field_idx}": field_idx for field_idx in range(1001)})
        for doc_idx in range(100)
    ]
    append_source_rows(
        lake.source_dir,
        PROFILES,
        [(1, "a.json", i, doc, day(0)) for i, doc in enumerate(documents)],
    )
    assert json_schema_inference(spark, lake.source_dir, lake.root).count() == 100_100
    assert len(read_inferred_feed_schema(lake)) == 100_100


def write_json(directory, file_name, documents):
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_text(
        json.dumps(documents, indent=1, ensure_ascii=False), encoding="utf-8"
    )


def test_ingestion_is_idempotent_and_nulls_only_invalid_fields(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = str(tmp_path / "bronze")
    write_json(
        landing_dir,
        "a +ż%.json",
        [{"userId": "1", "friendsCount": "1.2k", "location": "x"}, {"userId": 2}],
    )
    assert ingest_profile_files(spark, str(landing_dir), table_path).read().count() == 2
    write_json(
        landing_dir, "b.json", {"userId": 2, "accountMetadata": [], "friendsCount": 7}
    )
    for _ in range(2):
        bronze_df = ingest_profile_files(spark, str(landing_dir), table_path).read()
    assert_rows_equal(
        bronze_df.select("file_name", "user_id", "friends_count", "location"),
        [
            ("a +ż%.json", 1, None, "x"),
            ("a +ż%.json", 2, None, None),
            ("b.json", 2, 7, None),
        ],
    )


def test_count_bot_flags_accepts_boolean_and_integer_flags(spark, tmp_path):
    flagged_docs = [
        {"analyticsFlags": {"potentialBot": flag}}
        for flag in (True, 1, False, 2, "true")
    ]
    write_json(tmp_path, "a.json", [*flagged_docs, {"analyticsFlags": "none"}, {}])
    assert_rows_equal(
        count_bot_flags(spark, str(tmp_path)), [(1, 2), (0, 1), (None, 4)]
    )


def test_empty_landing_dir_produces_empty_view(spark, tmp_path):
    assert_rows_equal(first_keywords(spark, str(tmp_path), "nothing_landed"), [])


def test_view_extracts_nested_fields_despite_parent_schema_drift(spark, tmp_path):
    documents = [
        {
            "username": "ż",
            "profileAnalysis": {"keywordsExtracted": ["first", "second"]},
        },
        {
            "accountMetadata": {"accountAge": {"createdYear": 2019}},
            "profileAnalysis": {"keywordsExtracted": []},
        },
        {"accountMetadata": "n/d", "profileAnalysis": None},
    ]
    write_json(tmp_path, "a.json", documents)
    keywords_df = first_keywords(spark, str(tmp_path), "drifting")
    assert_rows_equal(
        keywords_df, [("ż", None, "first"), (None, "2019", None), (None, None, None)]
    )
    assert spark.sql("SELECT count(username) FROM drifting").first()[0] == 1


def test_fields_differing_only_in_case_remain_distinct(spark, tmp_path):
    metadata = {"accountAge": {"createdyear": 1, "createdYear": 2019}}
    write_json(
        tmp_path,
        "a.json",
        [
            {"userName": "b"},
            {"username": "a", "id": 1, "ID": 2, "accountMetadata": metadata},
        ],
    )
    (tmp_path / "damaged.json").write_text('[{"username": "c"},')
    assert_rows_equal(
        first_keywords(spark, str(tmp_path), "cased"),
        [(None, None, None), ("a", "2019", None)],
    )
    assert_rows_equal(
        spark.sql("SELECT id, ID_2, userName_2 FROM cased"),
        [("1", "2", None), (None, None, "b")],
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_triage_landing_reports_status_of_every_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = str(tmp_path / "bronze")
    malformed = ("", " ", '[{"a": 1}, {}', "[{}]]", "[{}] x", "[{}], [{}]", "{}, {}")
    malformed += ("[{'a': 1}]", '[{"a": NaN}]', "[{},]")
    well_formed = {
        '[{}, {}, {"accountMetadata": []}]': 3,
        "\ufeff {}\n": 1,
        "[]": 0,
        "[7, null, [], {}]": 1,
    }
    write_json(landing_dir, "late.json.part", [{}])
    write_json(landing_dir, "upper.JSON", [{}])
    for i, text in enumerate((*malformed, *well_formed)):
        (landing_dir / f"{i}.json").write_text(text, encoding="utf-8")
    outcomes = [("damaged", 0)] * len(malformed) + [
        ("loaded", count) for count in well_formed.values()
    ]
    expected = [(f"{i}.json", *outcome) for i, outcome in enumerate(outcomes)]
    expected.append(("upper.JSON", "ignored", 0))
    assert_rows_equal(
        triage_landing(spark, str(landing_dir), table_path),
        [*expected, ("late.json.part", "ignored", 0)],
    )

    os.utime(
        (landing_dir / "late.json.part").rename(landing_dir / "late.json"), (1e9, 1e9)
    )
    for _ in range(2):
        assert_rows_equal(
            triage_landing(spark, str(landing_dir), table_path),
            [*expected, ("late.json", "loaded", 1)],
        )


def test_ingestion_preserves_undeclared_fields_and_malformed_files(
    spark, lake, tmp_path
):
    document = {
        "userId": 1,
        "username": "ż",
        "ratio": 1.0,
        "profileAnalysis": {"keywordsExtracted": ["a", None]},
    }
    write_json(tmp_path / "landing", "whole.json", [document])
    (tmp_path / "landing" / "cut.json").write_text(
        '[{"userId": 2}, {"userId": 3}, {"user'
    )
    ingest_documents(lake, str(tmp_path / "landing"))
    [(ingested_doc,)] = to_tuples(
        lake.source(PROFILES).filter("user_id = 1").select("doc")
    )
    assert repr(json.loads(ingested_doc)) == repr(document)
    audit_df = details_feed_audit(spark, lake.source_dir).select(
        "file_name", "documents", "unreadable"
    )
    assert_rows_equal(audit_df, [("whole.json", 1, 0), ("cut.json", 1, 1)])


def test_validation_runs_per_file_not_per_document(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"userId": 1},\n{"userId": 2}]')
    documents_df = read_documents(spark, str(tmp_path))
    per_document_plan, per_file_plan = executed_plan(documents_df).split(
        "Generate posexplode"
    )
    assert (
        "text#" in per_file_plan
        and "text#" not in per_document_plan
        and "parts#" not in per_document_plan
    )
    assert_rows_equal(
        documents_df.drop("doc"), [("a.json", 0, False), ("a.json", 1, False)]
    )


def test_streamed_documents_exclude_raw_file_text(spark, tmp_path):
    plan = (
        stream_documents(spark, str(tmp_path))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    per_document_plan, per_file_plan = plan.split("Generate posexplode")
    assert (
        "text#" in per_file_plan
        and "text#" not in per_document_plan
        and "parts#" not in per_document_plan
    )


def test_file_text_is_not_copied_between_scan_and_explode(spark, tmp_path):
    (tmp_path / "a +%ż.json").write_text(
        '\ufeff \r\n\t[{"a":"ż"},\nnull]', encoding="utf-8"
    )
    (tmp_path / "b.json").write_text('{"b":1}')
    # This test file is intentionally truncated.
    (tmp_path / "c.json").write_text("[{},")
    documents_df = read_documents(spark, str(tmp_path))
    explode_node, *upstream_nodes = (
        executed_plan(documents_df).split("Generate posexplode")[1].split("+- ")
    )
    assert len(upstream_nodes) == 1 and "FileScan text" in upstream_nodes[0]
    assert explode_node.count("from_json") == 1 and "RLIKE" not in explode_node
    assert_rows_equal(
        documents_df.coalesce(1),
        [
            ("a +%ż.json", 0, '{"a":"ż"}', False),
            ("a +%ż.json", 1, "null", False),
            ("b.json", 0, '{"b":1}', False),
            ("c.json", 0, "[{},", True),
        ],
    )
