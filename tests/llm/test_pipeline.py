import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import RandomTextGenerator

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "int64", "text": "string", "source": "string", "n_chars": "int64"}
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
}


def write_tables(folder, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    generator = RandomTextGenerator()
    clean_texts = [generator.prose(200) for _ in range(40)]
    benchmark_item = generator.prose(30)
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [generator.prose(100).replace(" ", "### ") for _ in range(6)]
    rejected_texts = [
        *corrupted_texts,
        "too short",
        None,
        clean_texts[0],
        generator.edited(clean_texts[1], 2),
    ]
    rejected_texts += [
        f"{generator.prose(100)} {benchmark_item}",
        *[generator.prose(60)] * 10,
    ]
    texts = [
        f"{text}\nSubscribe to our newsletter" for text in clean_texts
    ] + rejected_texts
    data_dir = write_tables(
        tmp_path,
        documents=[(doc_id, text, "web", 0) for doc_id, text in enumerate(texts)],
        labels=[(doc_id, int(doc_id < 40)) for doc_id in range(20, 43)],
        benchmark=[(0, benchmark_item)],
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    first_epoch = sorted(
        (row.doc_id, row.text, row.n_chars) for row in rows if row.epoch == 1
    )
    assert first_epoch == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(clean_texts)
    ]
    assert len(rows) == 60


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
