"""End-to-end tests for the corpus pipeline, with an injected data defect for each filter stage."""

import corpus_pipeline
from tests.llm.corpus import documents, make_text, collect_sorted_rows, table, words
from threadtally.llm.pieces.tokenize import decode, load_model
from threadtally.llm.queries import default_model_path


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    clean = {
        i: "\n".join(make_text(10 * i + line, 50) for line in range(5))
        for i in range(120)
    }
    benchmark_text = make_text(5000, 30)
    # Synthetic documents with deliberate defects.
    defective = {
        200: "!! ".join(words(1, 200)).upper(),
        201: clean[1],
        202: clean[2] + "\n" + make_text(5001, 60),
        203: clean[3].replace("\n", " ") + " again",
        204: f"{make_text(5002, 80)} {benchmark_text} {make_text(5003, 80)}",
        205: None,
        206: "",
    }
    tables = {
        "documents": documents(
            spark, [*(clean | defective).items(), (4, clean[4])], "doc row kept"
        ),
        "labels": table(
            spark, "doc_id long, quality int", [(i, 1) for i in range(100)]
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    texts = collect_sorted_rows(
        decode(encoded, load_model(spark, default_model_path()))
    )
    assert sorted(texts) == [*clean.items(), (202, make_text(5001, 60))]


def test_stages_preserve_schema_on_empty_corpus(spark, empty_corpus):
    docs = spark.read.parquet(f"{empty_corpus}/documents.parquet")
    *filtered, encoded = (
        stage(spark, docs, empty_corpus) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert not any(result.collect() for result in [*filtered, encoded])
