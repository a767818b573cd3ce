from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def read_stage_outputs(spark, work_dir):
    return [
        spark.read.parquet(f"{work_dir}/{name}/*")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]


def ids_of(rows):
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (100 + i, generate_text(100 + i, 150), "en", f"s{i % 3}") for i in range(60)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], "en", "s0"),
        (201, replace_random_words(clean_rows[1][1], 0), "en", "s1"),
    ]
    unknown_language_rows = [
        (202, generate_text(0, 80, "αβγδεζηθικλ"), None, "s2"),
        (203, "12 #", "en", "s2"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            make_edge_case_rows() + clean_rows + duplicate_rows + unknown_language_rows,
        )
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    packed_df = corpus_pipeline.run(spark, tmp_path, f"{tmp_path}/work")
    *stage_dfs, _ = read_stage_outputs(spark, f"{tmp_path}/work")
    language_filtered_ids, deduplicated_ids, near_deduplicated_ids, mixed_ids = map(
        ids_of, stage_dfs
    )
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    assert ids_of(docs_df) - language_filtered_ids == Counter([1, 2, 3, 202, 203])
    assert language_filtered_ids - deduplicated_ids == Counter([4, 100])
    assert deduplicated_ids - near_deduplicated_ids == Counter([201])
    assert (
        mixed_ids != near_deduplicated_ids
        and mixed_ids <= near_deduplicated_ids + near_deduplicated_ids
    )
    assert ids_of(packed_df.filter("piece = 0")) == mixed_ids

    resumed_df = corpus_pipeline.run(spark, tmp_path, f"{tmp_path}/work")
    assert resumed_df.inputFiles() == packed_df.inputFiles()


def test_all_stages_handle_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
