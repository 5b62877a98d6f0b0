import duckdb
import pyarrow.parquet as pq

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_rows,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows_equal, executed_plan
from varve.llm import line_dedup, queries, queries_sql
from varve.llm.line_dedup import LineRunStore, dedup_batch, dedup_lines, hash_lines
from varve.session import materialize


def test_repeated_lines_query_matches_reference_sql(spark, data_dir, tmp_path):
    variants = (
        "Menu",
        " menu\t",
        "MENU\r",
        "\x0bmenu\x0c",
        "menu\u00a0",
        "MENÜ",
        "menü",
        "",
        " ",
    )
    rows = read_sample_rows(data_dir, "sf0.01") + [(5000, None), (5001, "")]
    rows += [
        (
            6000 + n,
            f"{variants[n % 9]}\nnine\nnine" if n < 9 else f"\n{variants[n % 9]}",
        )
        for n in range(45)
    ]
    corpus_dir = write_documents(tmp_path, rows)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries_sql.LINES_WITHOUT_BOILERPLATE
        ).to_arrow_table()
    assert_rows_equal(queries.repeated_lines(spark, corpus_dir), expected)
    assert_rows_equal(queries.repeated_lines(spark, write_documents(tmp_path, [])), [])


def test_preserves_edge_case_rows_and_counts_duplicate_rows_once(spark):
    rows = [
        *edge_case_rows(),
        (1, "twice"),
        (1, "twice"),
        (2, "twice"),
        *((n, "thrice") for n in (3, 4, None)),
    ]
    result = dedup_lines(
        create_documents_df(spark, rows), min_documents=3, min_chars=2, batches=1
    )
    assert result.select("document.*").columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert_rows_equal(
        result.select("document.doc_id", "kept_text"),
        [(doc_id, "" if text == "thrice" else text or "") for doc_id, text in rows],
    )


def test_drops_hot_lines_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_DOCUMENTS", 2)
    monkeypatch.setattr(line_dedup, "MAX_HOT_LINES", 1)
    result = dedup_lines(
        create_documents_df(spark, [(n, f"a\nown {n}\nb") for n in range(4)]),
        min_documents=2,
        batches=1,
    )
    assert_rows_equal(
        result.select("n_lines", "n_dropped", "kept_text"),
        [(3, 2, f"own {n}") for n in range(4)],
    )


def test_deduplicates_across_batches_with_compaction_and_replay(spark, tmp_path):
    deduplicated_texts = []
    for batch_id in (0, 1, 1, 2, 3, 4):
        run_store = LineRunStore(spark, str(tmp_path), runs_per_level=2, buckets=2)
        batch_df = create_documents_df(spark, [(batch_id, f"footer\nnews {batch_id}")])
        deduplicated_texts.append(
            dedup_batch(batch_df, run_store, batch_id, min_documents=3)
            .first()
            .kept_text
        )
    assert deduplicated_texts == [
        "footer\nnews 0",
        "footer\nnews 1",
        "footer\nnews 1",
        "news 2",
        "news 3",
        "news 4",
    ]
    assert [run[:3] for run in run_store.runs()] == [(2, 0, 3), (0, 4, 4)]

    buckets = [
        pq.read_table(path).to_pydict()
        for path in (tmp_path / run_store.runs()[0].name).glob("*.parquet")
    ]
    assert all(bucket["hash"] == sorted(bucket["hash"]) for bucket in buckets)
    assert sorted(count for bucket in buckets for count in bucket["documents"]) == [
        1,
        1,
        1,
        1,
        4,
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_bucketed_runs_use_sort_merge_join_without_shuffle(spark, tmp_path):
    run_store = LineRunStore(spark, str(tmp_path))
    lines = materialize(hash_lines(create_documents_df(spark, [(1, "a\nb"), (2, "a")])))
    for batch_id in range(2):
        run_store.add(lines, batch_id)
    doc_counts = run_store.known_documents(lines)
    plan = executed_plan(doc_counts)
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert "Exchange" not in plan.partition("FileScan")[2]
    assert_rows_equal(doc_counts.select("documents"), [(4,), (2,)])
