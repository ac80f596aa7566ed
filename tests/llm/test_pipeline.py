"""End-to-end tests that check the output of each corpus pipeline stage in order."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df


def test_filters_bad_documents_and_shards_clean_documents(spark, tmp_path, monkeypatch):
    clean = [(n, generate_text(n, 20 + n % 150), f"s{n % 4}") for n in range(100, 300)]
    # Synthetic, deliberately corrupted text.
    low_quality = [
        (n, generate_text(n, 60).replace(" ", "### "), "s0") for n in range(300, 360)
    ]
    duplicates = [(400, clean[40][1], "s1"), (401, clean[41][1] + " w1 w2", "s2")]
    contaminated = [(500, f"{generate_text(500, 90)} {generate_text(501, 20)}", "s3")]
    rows = clean + low_quality + duplicates + contaminated + EDGE_CASE_ROWS
    labels = [(row[0], int(row not in low_quality)) for row in rows]
    tables = {
        "documents": with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, generate_text(501, 20))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    stage_inputs = []

    def record_inputs(stage):
        def run_stage(spark, docs, source):
            assert docs.columns == tables["documents"].columns
            stage_inputs.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )
            return stage(spark, docs, source)

        return run_stage

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sharded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    raw, filtered, deduplicated, decontaminated, mixed = stage_inputs
    assert set(raw - filtered) == {row[0] for row in low_quality}
    assert set(filtered - deduplicated) == {4, 5, 400, 401}
    assert set(deduplicated - decontaminated) == {500}
    assert mixed - decontaminated and mixed <= decontaminated + decontaminated
    assert Counter(row.doc_id for row in sharded_rows) == mixed
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        make_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
