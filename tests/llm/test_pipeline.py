"""End-to-end tests that each pipeline stage removes only the bad data injected for it."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import random_text
from tests.support import arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}
NOTICE = "w1 w2 w3 w4 w5 w6 w7 w8 w9"


def write_corpus(output_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_pipeline_outputs_only_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = {doc_id: random_text(rng, 100) for doc_id in range(80)}
    low_quality_docs = {
        doc_id: random_text(rng, 100).replace(" ", "### ") for doc_id in range(100, 140)
    }
    benchmark_text = random_text(rng, 20)
    docs_to_drop = {
        200: clean_docs[3],
        201: clean_docs[4] + " w1",
        202: f"{random_text(rng, 80)} {benchmark_text}",
        -1: NOTICE,
    }
    boilerplate_docs = {
        doc_id: f"{clean_docs[doc_id]}\n{NOTICE}" for doc_id in (10, 11, 12)
    }
    texts = [
        *(clean_docs | low_quality_docs | docs_to_drop | boilerplate_docs).items(),
        (5, clean_docs[5]),
    ]
    rows = [
        (doc_id, text, None, [None, "web"][doc_id % 2], None, "own", "own")
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id in clean_docs))
        for doc_id in [*range(40, 80), *range(110, 140)]
    ]
    mix_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
        ),
    )

    output_rows = mix_df.collect()
    assert mix_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "score",
        "size",
        "epoch",
    ]
    assert {row.doc_id: row.text for row in output_rows} == clean_docs | {
        12: boilerplate_docs[12]
    }
    assert all(
        (row.n_chars, row.score, row.size) == (len(row.text), "own", "own")
        for row in output_rows
    )
    assert Counter((row.source, row.epoch) for row in output_rows) == {
        ("web", 0): 40,
        ("web", 1): 40,
        (None, 0): 40,
    }


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
