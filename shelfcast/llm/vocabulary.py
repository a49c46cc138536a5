"""Byte-level BPE vocabulary loading and exact stitching of separately tokenized text chunks."""

import json
from collections.abc import Iterable
from itertools import count
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

# The regex that the ByteLevel pre-tokenizer uses to split text before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum context, in bytes, that can affect a split (excluding special tokens).
_SPLIT_CONTEXT_BYTES = 8
_PIECE_BYTES = 1 << 15


def load_vocabulary(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Read a byte-level BPE file of the tokenizers library: an encoder, and each id's bytes.

    The encoder merges by rank, which is several times faster. A file for which that could give
    other ids than the library is refused. Truncation and padding are ignored.
    """
    raw_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(raw_json)
    _require_plain_byte_level(spec)
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocab = {
        token: rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special_tokens
    }
    merge_ids = [
        vocab["".join(pair).replace(" ", "")] for pair in spec["model"]["merges"]
    ]
    model = Tokenizer.from_str(raw_json).model
    if merge_ids != sorted(set(merge_ids)) or any(
        len(model.tokenize(token)) != 1 for token in vocab
    ):
        raise ValueError(f"the ids of {path} don't follow the order of its merges")

    alphabet = _byte_alphabet()
    ranks = {
        token.translate(alphabet).encode("latin-1"): rank
        for token, rank in vocab.items()
    }
    encoding = tiktoken.Encoding(
        Path(path).name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    bytes_by_id = {rank: token for token, rank in ranks.items()}
    bytes_by_id |= {rank: token.encode() for token, rank in special_tokens.items()}
    return encoding, [bytes_by_id.get(rank, b"") for rank in range(encoding.n_vocab)]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t[flag]
            for t in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "expected byte-level BPE with the standard split and no normalizer"
        )


def _byte_alphabet() -> dict[int, int]:
    """Map a vocabulary file's placeholder characters (from U+0100) back to non-printable bytes."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(zip(count(0x100), non_printable, strict=False))


def is_utf8_start_byte(byte):
    """Return whether a byte starts a UTF-8 character. Works element-wise on arrays."""
    return byte & 0xC0 != 0x80


class TokenStitcher:
    """Builds a text's token ids from separately encoded chunks.

    A token sequence can be validated locally, from each adjacent pair and a few bytes of context.
    If re-encoding a window around a chunk boundary leaves both of its margins unchanged, the
    spliced sequence therefore equals the encoding of the full text.
    """

    def __init__(self, encoding: tiktoken.Encoding, token_bytes: list[bytes]):
        self._encoding = encoding
        self._token_bytes = token_bytes
        self._special = encoding.special_tokens_set
        self._margin = _SPLIT_CONTEXT_BYTES + max(
            (len(t.encode()) for t in self._special), default=0
        )

    def append_text(self, ids: list[int], data: bytes) -> list[int]:
        """Encode UTF-8 text of any length, append it to `ids` in place, and return `ids`."""
        start = 0
        while start < len(data):
            end = start + _PIECE_BYTES
            while end < len(data) and not is_utf8_start_byte(data[end]):
                end += 1
            self.append_ids(ids, self._encode(data[start:end]))
            start = end
        return ids

    def append_ids(self, ids: list[int], chunk_ids: list[int]) -> None:
        """Append `chunk_ids` to `ids` and re-encode the boundary, doubling the window as needed."""
        if not ids:
            ids.extend(chunk_ids)
            return
        for attempt in count():
            margin = self._margin << attempt
            n_left, left_margin = self._window(reversed(ids), margin)
            n_right, right_margin = self._window(chunk_ids, margin)
            while n_left < len(ids) and not self._starts_character(ids[-n_left]):
                n_left, left_margin = n_left + 1, left_margin + 1
            while n_right < len(chunk_ids) and not self._starts_character(
                chunk_ids[n_right]
            ):
                n_right = n_right + 1
                right_margin = right_margin + 1
            original = ids[-n_left:] + chunk_ids[:n_right]
            reencoded = self._encode(
                b"".join(map(self._token_bytes.__getitem__, original))
            )
            left_matches = (
                n_left == len(ids) or reencoded[:left_margin] == original[:left_margin]
            )
            right_matches = (
                n_right == len(chunk_ids)
                or reencoded[-right_margin:] == original[-right_margin:]
            )
            if left_matches and right_matches:
                ids[-n_left:] = reencoded + chunk_ids[n_right:]
                return

    def _window(self, ids: Iterable[int], margin: int) -> tuple[int, int]:
        """Return the token counts (total, outer half) needed to cover `margin` bytes twice.

        `ids` must be ordered outward from the chunk boundary.
        """
        n_tokens = n_inner = n_bytes = 0
        for n_tokens, token_id in enumerate(ids, start=1):
            n_bytes += len(self._token_bytes[token_id])
            if n_bytes >= margin:
                if n_inner:
                    break
                n_inner, n_bytes = n_tokens, 0
        return n_tokens, n_tokens - n_inner

    def _starts_character(self, token_id: int) -> bool:
        return is_utf8_start_byte(self._token_bytes[token_id][0])

    def _encode(self, data: bytes) -> list[int]:
        return self._encoding.encode(
            data.decode(), allowed_special=self._special, disallowed_special=()
        )
