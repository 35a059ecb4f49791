import corpus_pipeline
from millgauge.session import stored
from tests.helpers import write_tables
from tests.llm.samples import (
    KOREAN_TEXT,
    documents,
    sort_records,
    read_records,
    perturb_text,
    collect_sorted_tuples,
)


def test_each_stage_removes_only_its_injected_documents(spark, tiny_dir, tmp_path):
    input_records = read_records(tiny_dir, "documents", "doc_id", "text", "lang")
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, tiny_dir), "doc_id"
        )
    }
    clean_records = [record for record in input_records if record[0] in retained_ids]
    assert 0.8 * len(input_records) < len(clean_records) < len(input_records)

    _, text, lang = max(clean_records, key=lambda record: len(record[1]))
    words = text.split()
    leaked_text = " ".join(words[::-1][:40])
    injected_by_stage = [
        [(1001, None, lang), (1002, "", None), (1003, KOREAN_TEXT, None)],
        [(1004, text.replace(" ", "  "), lang), (None, text, lang), clean_records[0]],
        [(1005, perturb_text(text, 1, 3), None)],
        [(1006, f"{' '.join(words[::3])} {leaked_text}", lang)],
    ]
    input_dir = write_tables(
        tmp_path, tiny_dir, benchmark=[{"item_id": 1, "text": leaked_text}]
    )
    clean_records.append((None, " ".join(words[::2] * 60), None))
    docs_df = stored(
        documents(
            spark,
            sum(injected_by_stage, clean_records),
            "doc_id long, text string, lang string",
        )
    )
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        filtered_df = stored(stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_sorted_tuples(
            filtered_df, "doc_id", "text", "lang"
        ) == sort_records(sum(injected_by_stage[stage_number:], clean_records))
        docs_df = filtered_df
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    assert collect_sorted_tuples(
        chunks_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_empty_tables_pass_through_every_stage(spark, tiny_dir, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, tiny_dir, documents=[], benchmark=[])
    ).isEmpty()
