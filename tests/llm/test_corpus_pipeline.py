from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.expectations import rows
from tests.llm.samples import documents, generate_text, records

BENCHMARK_ITEM = generate_text("item", 30)


def write_data_folder(spark, data_dir, docs):
    documents(spark, docs).write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_stages_drop_only_expected_documents_and_token_stream_matches_source_mix(
    cramped_spark, tmp_path
):
    spark = cramped_spark
    long_text = generate_text("long", 40_000)
    clean_docs = [
        (n, generate_text(n, 50), "aa", "hot" if n < 200 else f"s{n % 3}")
        for n in range(320)
    ]
    clean_docs += [
        (400, long_text, None, None),
        (401, generate_text(1, 50, "šč ví zd ął"), "bb", "s0"),
    ]
    unknown_language_doc = (503, generate_text(1, 50, "жи до ву ша"), None, "s0")
    expected_drops = {
        "language_id": [
            (500, None, "aa", "s0"),
            (501, "", None, "s0"),
            (502, "1 2 3 !", "aa", "s0"),
            unknown_language_doc,
        ],
        "simhash_near_dedup": [
            (600, clean_docs[0][1], "aa", "s1"),
            (601, f"{long_text} more", "aa", "s1"),
            clean_docs[250],
        ],
        "benchmark_decontamination": [
            (
                700,
                f"{generate_text(-1, 200)} {BENCHMARK_ITEM.upper()} {generate_text(-2, 9)}",
                "aa",
                "s2",
            )
        ],
    }
    data_dir = write_data_folder(
        spark, tmp_path, clean_docs + sum(expected_drops.values(), [])
    )
    source_by_id = {doc[0]: doc[3] for doc in clean_docs}

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        dropped_ids = Counter(rows(docs_df.select("doc_id"))) - Counter(
            rows(result_df.select("doc_id"))
        )
        if name == "source_mixing":
            assert Counter(source_by_id[doc_id] for (doc_id,) in dropped_ids) == {
                "hot": 200 - round(322 / 5)
            }
        else:
            assert dropped_ids == Counter(
                doc[:1] for doc in expected_drops.get(name, [])
            )
        assert name == "token_ids" or result_df.columns == docs_df.columns
        docs_df = result_df

    token_stream = sorted(
        records(corpus_pipeline.run(spark, data_dir)), key=lambda row: row["start"]
    )
    assert token_stream == sorted(records(docs_df), key=lambda row: row["start"])
    assert Counter(source_by_id[row["doc_id"]] for row in token_stream[:32]) == {
        "hot": 8,
        "s0": 8,
        "s1": 8,
        "s2": 8,
    }


def test_stages_chain_in_memory_with_null_ids_and_column_name_collisions(spark):
    clean_docs = [(n, generate_text(n, 30), None, f"s{n % 2}") for n in range(32)] + [
        (None, generate_text("own", 30), None, "s2")
    ]
    docs_df = documents(spark, [*clean_docs, (None, *clean_docs[1][1:])]).selectExpr(
        "*", "1 AS _right_doc_id", "2 AS _salt"
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(spark, docs_df, "unused")
    assert deduplicated_df.columns == docs_df.columns and sorted(
        rows(deduplicated_df.select("text"))
    ) == sorted(doc[1:2] for doc in clean_docs)
    mixed_df = corpus_pipeline.interleave_sources(spark, deduplicated_df, "unused")
    token_stream_df = corpus_pipeline.write_token_ids(
        spark, mixed_df, "unused"
    ).orderBy("start")
    assert rows(token_stream_df.select("doc_id")) == rows(mixed_df.select("doc_id"))


def test_handles_documents_without_language_or_source(spark, tmp_path):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [(1, generate_text(1, 20)), (None, generate_text(2, 20)), (3, None)],
    )
    assert {row["doc_id"] for row in records(corpus_pipeline.run(spark, data_dir))} == {
        1,
        None,
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))) == []
    )
