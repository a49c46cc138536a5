import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import quality, simhash
from shelfcast.operators.joins import join_sparse
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, generate_prose


def write_inputs(spark, input_dir, doc_rows, label_rows) -> str:
    documents(spark, doc_rows).write.parquet(str(input_dir / "documents.parquet"))
    labels(spark, "quality", label_rows).write.parquet(
        str(input_dir / "labels.parquet")
    )
    return str(input_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    good_rows = [
        (n, generate_prose(n, 100), "en", ["a", None][n % 2]) for n in range(100)
    ]
    # The password and the low-quality text are synthetic test data.
    secret_row = (
        100,
        generate_prose(100, 9999) + " password=hunter2hunter2",
        None,
        "a",
    )
    low_quality_row = (101, generate_prose(101, 100).replace(" ", " | "), "en", "a")
    duplicate_rows = [
        good_rows[0],
        (102, good_rows[1][1]),
        (103, good_rows[2][1].replace(" ", "  ")),
    ]
    rows = [
        *good_rows,
        secret_row,
        low_quality_row,
        *duplicate_rows,
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    input_dir = write_inputs(
        spark, tmp_path, rows, [*((n, 1) for n in range(100)), (101, 0)]
    )
    encoded_rows = corpus_pipeline.run(spark, input_dir).collect()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected_texts = {row[0]: row[1] for row in good_rows} | {
        100: generate_prose(100, 9999) + " [REDACTED]"
    }
    words_by_source = Counter()
    for row in encoded_rows:
        text = tokenizer.decode(row.ids)
        assert (
            expected_texts[row.doc_id].startswith(text)
            and row.ids == tokenizer.encode(text).ids
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, row.ids)).encode()).hexdigest()
        )
        words_by_source[["a", None][row.doc_id % 2]] += len(text.split())
    assert {row.doc_id for row in encoded_rows} == set(expected_texts)
    assert words_by_source == {"a": 22_500, None: 7500}


@pytest.mark.parametrize(
    ("module", "stage", "kept"),
    [
        (quality, corpus_pipeline.keep_good_documents, {1: 1}),
        (simhash, corpus_pipeline.keep_one_of_each_group, {1: 1, None: 1}),
    ],
)
def test_filters_deduplicate_lookup_table_join_keys(
    spark, tmp_path, monkeypatch, module, stage, kept
):
    lookup_sizes = []

    def join_sparse_spy(df, lookup_df, *args):
        lookup_sizes.append(lookup_df.count())
        return join_sparse(df, lookup_df, *args)

    monkeypatch.setattr(module, "join_sparse", join_sparse_spy)
    rows = [(1, generate_prose(1, 100)), *[(None, "")] * 500]
    result_df = stage(
        spark, documents(spark, rows), write_inputs(spark, tmp_path, rows, [])
    )
    assert Counter(row.doc_id for row in result_df.collect()) == kept
    assert set(lookup_sizes) == {1}


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).isEmpty()
