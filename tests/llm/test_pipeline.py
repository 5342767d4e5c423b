"""Each pipeline stage processes the full output of the previous stage. The injected rows are synthetic."""

from collections import Counter
from fractions import Fraction

import corpus_pipeline
from jobatlas.sources.scratch import materialize
from tests.builders import table
from tests.compare import load, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    apply_random_edits,
    prose,
)


def count_doc_ids(rows) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_on_sample_edge_case_and_injected_rows(spark, dirty_dir):
    benchmark_items = load(dirty_dir, "benchmark")
    clean_text = prose(300, "clean")
    injected = [
        document(10**6, f"{clean_text} kim@mail.example"),
        document(10**6 + 1, apply_random_edits(clean_text, 2, 0)),
        document(10**6 + 2, prose(100, "junk").replace(" ", "### ")),
        document(10**6 + 3, f"{prose(100, 'leak')} {benchmark_items[0]['text']}"),
    ]
    docs = documents(
        spark, load(dirty_dir, "documents") + EDGE_CASE_DOCUMENTS + injected
    )
    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, dirty_dir))
        outputs.append(collect_rows(docs))
    filtered, deduplicated, decontaminated, redacted, blocks = outputs

    assert [
        doc_id - 10**6
        for doc_id in sorted(count_doc_ids(filtered) & count_doc_ids(injected))
    ] == [0, 1, 3]
    assert not any(
        brute_force.quality_signals(row["text"])["base_failed"] for row in filtered
    )

    expected_deduplicated = [
        row
        for row in brute_force.near_duplicates(filtered, 5, Fraction(4, 5))
        if row["kept"]
    ]
    assert count_doc_ids(deduplicated) == count_doc_ids(
        expected_deduplicated
    ) + Counter({None: 2})
    expected_decontaminated = [
        row
        for row in brute_force.contamination(deduplicated, benchmark_items)
        if not row["contaminated"]
    ]
    assert count_doc_ids(decontaminated) == count_doc_ids(expected_decontaminated)

    assert count_doc_ids(redacted) == count_doc_ids(decontaminated) and list(
        count_doc_ids(redacted) & count_doc_ids(injected)
    ) == [10**6]
    assert all(
        not brute_force.find_validated_spans(row["text"])
        and row["n_chars"] == len(row["text"])
        for row in redacted
    )
    assert f"{clean_text} [EMAIL]" in [row["text"] for row in redacted]

    assert {doc_id for block in blocks for doc_id in block["doc_ids"]} <= set(
        count_doc_ids(redacted)
    )
    n_mixed_words, n_available_words = (
        sum(len(brute_force.words(row["text"])) for row in rows)
        for rows in (blocks, redacted)
    )
    assert (
        abs(n_mixed_words - 1.5 * n_available_words)
        <= len({row["source"] for row in redacted}) / 2
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        table(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
