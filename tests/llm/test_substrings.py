import random
import re
from itertools import accumulate

from shelfcast.llm.substrings import (
    remove_repeated_passages,
    find_repeated_passages,
    find_sentence_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    generate_prose,
)


def make_sentence(word_id: int, n_words: int) -> str:
    return " ".join([f"wörd{word_id}"] * n_words) + ". "


def remove_repeats_reference(corpus: list[list[str]]) -> list[str]:
    """Scan multi-sentence spans and 51-word windows in corpus order, removing any already seen."""
    seen_spans, seen_windows, texts = set(), set(), []
    for sentences in corpus:
        removed_sentences = set()
        for start in range(len(sentences)):
            spans = (
                tuple(sentences[start:end])
                for end in range(start + 2, len(sentences) + 1)
            )
            if span := next(
                (span for span in spans if len("".join(span).split()) >= 20), None
            ):
                removed_sentences |= (
                    set(range(start, start + len(span)))
                    if span in seen_spans
                    else set()
                )
                seen_spans.add(span)
        words = re.findall(r"\S+\s*", "".join(sentences))
        word_offsets = [0, *accumulate(len(s.split()) for s in sentences)]
        removed_words = {
            word_index
            for i in removed_sentences
            for word_index in range(word_offsets[i], word_offsets[i + 1])
        }
        for start in range(len(words) - 50):
            window = tuple(words[start : start + 51])
            removed_words |= (
                set(range(start, start + 51)) if window in seen_windows else set()
            )
            seen_windows.add(window)
        texts.append(
            "".join(word for i, word in enumerate(words) if i not in removed_words)
        )
    return texts


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = ' One 3.5 a.b? "Two!"  three\n\n四。五'
    sentences = [text[start:end] for start, end, *_ in find_sentence_spans(text, 1, 1)]
    assert sentences == ["One 3.5 a.b? ", '"Two!"  ', "three\n\n", "四。", "五"]


def test_passage_removal_matches_reference(cluster):
    rng = random.Random(1)
    sentence_pool = [
        make_sentence(word_id, rng.choice([1, 4, 9, 12, 25])) for word_id in range(12)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(150)]
    corpus += [sentence_pool] * 300 + [
        [make_sentence(n % 3000, 10) for n in range(5000)]
    ]
    rows = list(enumerate(map("".join, corpus)))
    actual = sorted(find_repeated_passages(documents(cluster, rows)).collect())
    assert [row.text for row in actual] == remove_repeats_reference(corpus)
    for (_, text), row in zip(rows, actual, strict=True):
        assert sum(end - start for start, end in row.removed) == len(text) - len(
            row.text
        )


def test_preserves_first_occurrence_and_unrelated_rows(spark):
    passage = make_sentence(1, 15) + make_sentence(2, 15) + make_sentence(3, 25)
    unchanged_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                generate_prose(1, 300),
                "Yes. No. Yes. No. Yes. No.",
            ]
        )
    ]
    unchanged_rows += [(20, f"😀 Opening. {passage}")] * 2
    rows_with_repeats = [
        (21, f"Before. {passage.replace(' ', '  ')}After."),
        (None, passage),
    ]
    docs = documents(spark, unchanged_rows + rows_with_repeats)
    expected = sort_rows([*unchanged_rows, (21, "Before. After."), (None, "")])
    assert (
        check_passthrough_and_collect(remove_repeated_passages(docs), docs) == expected
    )


def test_copies_of_unpunctuated_51_word_passage_share_a_span_digest():
    rng = random.Random(2)
    for _ in range(500):
        vocabulary = [f"wörd{word_id}" for word_id in range(rng.choice([1, 5, 5000]))]
        passage = rng.choices(vocabulary, k=51)
        digests = []
        for _ in range(2):
            words = [str(rng.random()) for _ in range(rng.randint(0, 40))]
            insert_index = rng.randint(0, len(words))
            text = " ".join(words[:insert_index] + passage + words[insert_index:])
            digests.append(
                {digest for _, _, digest, _ in find_sentence_spans(text, 2, 20)}
            )
        assert digests[0] & digests[1]


def test_removes_only_repeated_passage_words_from_unpunctuated_text(spark):
    passage, prefix, suffix = (
        " ".join(f"{stem}{n}" for n in range(120)) for stem in "pba"
    )
    rows = [
        (1, passage),
        (2, f"Own.\n{passage}\nEnd."),
        (3, f"{prefix} {passage} {suffix}"),
    ]
    original_row, full_line_row, inline_row = sorted(
        find_repeated_passages(documents(spark, rows)).collect()
    )
    assert (original_row.text, full_line_row.text) == (passage, "Own.\nEnd.")
    assert inline_row.text.startswith(prefix) and inline_row.text.endswith(suffix)
    assert inline_row.text.count("p") <= 45


def test_punctuated_passage_inserted_mid_sentence_is_removed_exactly(cluster):
    rng, texts, expected = random.Random(3), [], []

    def generate_unique_text() -> str:
        return "".join(f"😀{rng.random()} " for _ in range(rng.randint(1, 9)))

    for case in range(300):
        sentence_lengths = [
            [30, 21],
            [25, 11, 1, 1, 13],
            [20, 30, 20],
            rng.choices(range(9, 40), k=6),
        ]
        sentence_ends = set(accumulate(sentence_lengths[case % 4]))
        words = [
            f"p{case}w{n}" + "." * (n in sentence_ends)
            for n in range(1, max(sentence_ends))
        ] + ["on"]
        passage, duplicate = (
            separator.join([*words, ""])
            for separator in (" ", rng.choice(" \t\n\u3000"))
        )
        original = generate_unique_text() + passage + generate_unique_text()
        prefix = generate_unique_text()
        suffix = generate_unique_text()
        if case % 3:
            texts += [original, prefix + duplicate + suffix]
            expected += [original, prefix + suffix]
        else:
            texts.append(original + prefix + duplicate + suffix)
            expected.append(original + prefix + suffix)
    actual = sorted(
        find_repeated_passages(documents(cluster, enumerate(texts))).collect()
    )
    assert [row.text for row in actual] == expected


def test_repeats_without_complete_sentences_are_removed_only_above_50_words(spark):
    passage = " ".join(f"p{n}" + "." * (n == 25) for n in range(50))
    rows = [
        (1, f"a {passage} b"),
        (2, f"c {passage} more d"),
        (3, f"e {passage} more f"),
    ]
    actual = sorted(find_repeated_passages(documents(spark, rows)).collect())
    assert [row.text for row in actual] == [rows[0][1], rows[1][1], "e f"]


def test_handles_empty_input(no_documents):
    assert find_repeated_passages(no_documents).isEmpty()
