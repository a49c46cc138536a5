import os
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.bpe import BpeCodec, find_chunk_boundaries
from shelfcast.llm.vocabulary import TokenStitcher, load_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_prose
from tests.rows import collect_sorted

FRAGMENTS = [
    "'",
    "ll",
    "'s",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "a",
    "é",
    "漢",
    "😀",
    "7",
    "the",
    "-",
]
FRAGMENTS += ["<|endoftext|>", "<|", "a" * 70, "=" * 90, " " * 50, "0" * 61, "\n" * 45]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def stitcher(path):
    return TokenStitcher(*load_vocabulary(path))


@pytest.fixture(scope="module")
def codec(spark, path):
    return BpeCodec(spark, path)


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60),
    st.lists(st.floats(0, 1), max_size=6),
)
def test_stitching_matches_reference_for_arbitrary_splits(
    library, stitcher, fragments, splits
):
    text = "".join(fragments)
    ids = []
    for start, end in pairwise(
        [0, *sorted(int(split * len(text)) for split in splits), len(text)]
    ):
        stitcher.append_text(ids, text[start:end].encode())
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_tokenization_matches_reference_across_unicode_planes(library, stitcher):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x32400, 5),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    expected = library.encode(text, add_special_tokens=False).ids
    assert stitcher.append_text([], text.encode()) == expected


def test_chunking_is_stable_when_passage_offset_changes():
    def get_chunks(text: str) -> set[str]:
        data = text.encode()
        return {
            data[start:end].decode()
            for start, end in pairwise(find_chunk_boundaries(data))
        }

    passage = generate_prose(1, 3000)
    assert len(
        get_chunks(passage) & get_chunks(f"{generate_prose(2, 33)} {passage} x")
    ) > 0.9 * len(get_chunks(passage))


def test_encode_matches_reference_and_round_trips(cluster, codec, library):
    rng = random.Random(3)
    passage = generate_prose(0, 600)
    noise = "".join(rng.choices(FRAGMENTS, k=800))
    cjk_text = "".join(rng.choices("漢字仮名交じり文", k=3000))
    texts = [
        *EDGE_CASE_TEXTS,
        noise,
        f"x{noise}y",
        cjk_text,
        f"前{cjk_text}",
        "a" * 100_000,
    ]
    texts += [
        generate_prose(1, 30_000) + passage,
        *(generate_prose(n, 50) + passage + " " * n for n in range(2, 9)),
    ]
    rows = [
        *enumerate(texts + [passage] * 200),
        (7, noise),
        (7, "another text"),
        (None, passage),
    ]
    rows += [(999, generate_prose(99, 300))] * 5
    docs = documents(cluster, rows)
    encoded = codec.encode(docs).withColumn("text", codec.decode("ids")).collect()
    assert sort_rows((row.doc_id, row.text, row.ids) for row in encoded) == sort_rows(
        (doc_id, text or "", library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    assert all(
        row.reused_bytes > len(passage) / 2 for row in encoded if passage in row.text
    )
    assert [row.reused_bytes for row in encoded if row.doc_id == 999] == [0] * 5


def test_decode_matches_reference_for_arbitrary_ids(spark, codec, library):
    id_lists = [[], [50256, 15496], [127], [30325, 222, 30325], [99_999, 13]]
    df = spark.createDataFrame(
        list(enumerate([*id_lists, None])), "n int, ids array<int>"
    )
    decoded = [
        text for _, text in collect_sorted(df.select("n", codec.decode(F.col("ids"))))
    ]
    assert decoded == [*library.decode_batch(id_lists, skip_special_tokens=False), None]


def test_load_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encode_handles_empty_input(codec, no_documents):
    assert codec.encode(no_documents).isEmpty()
