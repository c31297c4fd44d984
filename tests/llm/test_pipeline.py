from pathlib import Path

import corpus_pipeline
from storegauge.storage.scratch import new_scratch_path
from tests.helpers import make_df
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    generate_random_text,
    with_clashing_columns,
)

# The insult is made up for the test.
TOXIC_DOCS = [
    (
        doc_id,
        f"{generate_random_text(doc_id, 9)}. You snarfle. {generate_random_text(doc_id + 5000, 9)}.",
    )
    for doc_id in range(100, 120)
]
CLEAN_DOCS = [
    (
        doc_id,
        f"{generate_random_text(doc_id, 9)}. You there. {generate_random_text(doc_id + 5000, 9)}.",
    )
    for doc_id in range(200, 260)
]


def write_tables(spark, data_dir, documents, labels=(), benchmark=()):
    documents.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id long, text string", benchmark)
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rows = [
        *TOXIC_DOCS,
        *CLEAN_DOCS,
        *make_edge_case_rows(),
        (1, "An unlabelled snarfle!"),
    ]
    rows += [
        (2, generate_random_text(2, 50)),
        (3, generate_random_text(2, 50) + "\n"),
        (4, generate_random_text(4, 50)),
        (5, generate_random_text(4, 50).upper()),
    ]
    rows += [(6, f"{generate_random_text(6, 50)} {generate_random_text(7, 20)}")]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in TOXIC_DOCS + CLEAN_DOCS]
    documents = with_clashing_columns(make_documents(spark, rows))
    write_tables(spark, tmp_path, documents, labels, [(1, generate_random_text(7, 20))])

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents, str(tmp_path)).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert filtered_df.columns == documents.columns
        before, after = bag(documents), bag(filtered_df)
        assert after <= before
        dropped_ids[name], documents = {row[0] for row in before - after}, filtered_df
    assert dropped_ids == {
        "toxicity": {1, *range(100, 120)},
        "exact_dedup": {2, 900, 901, 905, None},
        "simhash_near_dedup": {5},
        "benchmark_decontamination": {6},
    }
    scratch_dir = Path(new_scratch_path(spark, "unused")).parent
    existing_tables = set(scratch_dir.glob("*/"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert bag(packed_df.filter("piece = 0"), "doc_id") == bag(documents, "doc_id")
    assert len(set(scratch_dir.glob("*/")) - existing_tables) == 1


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, make_documents(spark, []))
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
