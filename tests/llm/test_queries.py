"""Check the named queries on the sample corpus against the reference implementations."""

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.__main__ import main
from tests.llm import (
    test_mixing,
    test_pii,
    test_quality,
    test_secret_scans,
    test_simhash,
)

LEADING_COLUMNS = {
    queries.personal_data_findings: "n_email n_ip n_card n_phone base_sha256 spans",
    queries.quality_verdicts: "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed",
    queries.source_mixture: "size source_size target taken",
    queries.stratified_shards: "size text_crc32 law shard slot grown_shard",
    queries.simhash_groups: "fingerprint component_id",
    queries.toxicity_scores: "held_out score predicted",
    queries.bpe_round_trip: "n_tokens ids_sha256 decoded_sha256",
    queries.secret_findings: "n_assign n_access n_hex base_sha256 spans",
    queries.deduplicated_passages: "text n_removed_spans n_removed_chars",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def result(spark, sample_dir, docs):
    """Run all queries and return a function that gets a query's (row, document text) pairs."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            q: pool.submit(lambda q=q: q(spark, sample_dir).collect())
            for q in LEADING_COLUMNS
        }

    def get_rows_with_text(query):
        rows = sorted(futures[query].result())
        expected_columns = ["doc_id", *LEADING_COLUMNS[query].split()]
        assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in docs]
        assert list(rows[0].asDict())[: len(expected_columns)] == expected_columns
        return [(row, doc["text"] or "") for row, doc in zip(rows, docs, strict=True)]

    return get_rows_with_text


def test_quality_verdicts(result):
    assert all(
        row[1:7] == test_quality.compute_reference_counts(text)
        for row, text in result(queries.quality_verdicts)
    )


def test_source_mixture(result, docs):
    rows = [row for row, _ in result(queries.source_mixture)]
    targets = test_mixing.compute_capped_targets(
        (0, doc["text"], "", doc["source"]) for doc in docs
    )
    words_by_source = {
        source: sum(row.taken for row in rows if row.source == source)
        for source in targets
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert words_by_source == pytest.approx(targets, abs=0.5)


def test_stratified_shards(result):
    for row, text in result(queries.stratified_shards):
        assert row[1:4] == (len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")


def test_simhash_groups(result):
    rows = [
        (r, test_simhash.compute_reference_simhash(text))
        for r, text in result(queries.simhash_groups)
    ]
    groups = test_simhash.cluster_by_brute_force(
        {fingerprint for _, fingerprint in rows}, 3
    )
    min_id_by_group = {}
    for row, fingerprint in rows:
        assert row[1:] == (
            f"{fingerprint % 2**64:016x}",
            min_id_by_group.setdefault(groups[fingerprint], row.doc_id),
        )


def test_toxicity_scores(result, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    toxic_ids, non_toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (1, 0)
    )
    rows = [row for row, _ in result(queries.toxicity_scores)]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flagged_ids = {row.doc_id for row in rows if row.predicted} & held_out_ids
    assert len(flagged_ids & toxic_ids) >= 0.5 * len(held_out_ids & toxic_ids)
    assert len(flagged_ids & non_toxic_ids) <= 0.02 * len(held_out_ids & non_toxic_ids)


def test_bpe_round_trip(result):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for row, text in result(queries.bpe_round_trip):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row[1:4] == (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        )


def test_secret_findings(result):
    for row, text in result(queries.secret_findings):
        spans = test_secret_scans.plain_spans(text)
        assert row.base_sha256 == sha256(
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        )
        assert sum(row[1:4]) == len(spans)


def test_personal_data_findings(result):
    kinds = list(test_pii.REFERENCE_DETECTORS)
    for row, text in result(queries.personal_data_findings):
        spans = sorted(
            test_pii.find_reference_spans(text), key=lambda span: kinds.index(span[2])
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert row[1:5] == tuple(serialized_spans.count(f"{kind}:") for kind in kinds)
        assert row.base_sha256 == sha256(serialized_spans) and row.spans.startswith(
            serialized_spans
        )


def test_deduplicated_passages(result):
    seen = set()
    for row, text in result(queries.deduplicated_passages):
        assert len(row.text or "") + row.n_removed_chars == len(text)
        if text in seen and len(text.split()) > 200 and text.count(". ") > 10:
            assert row.n_removed_chars > 0.8 * len(text)
        seen.add(text)


def test_cli_runs_operator(spark, sample_dir, docs, tmp_path):
    main(["fingerprint", "--input", sample_dir, "--output", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out").num_rows == len(docs)
