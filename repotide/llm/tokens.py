"""Encode text as token IDs using a tokenizer file in the `tokenizers` library's JSON format."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

Encode = Callable[[str], list[int]]

# Pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken and tokenizers may use different Unicode versions. Match characters outside the stable
# blocks on which they agree.
_UNSTABLE_UNICODE_PATTERN = re.compile(r"[^\x00-\u052f\u1e00-\u206f]")
# tiktoken's regex engine overflows its stack on a run of about a million same-class characters.
_MAX_FAST_PATH_CHARS = 500_000


def read_tokenizer(filename: str, folder: str | None = None) -> str:
    """Read a tokenizer definition. `folder` defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


def build_encoder(tokenizer_json: str) -> Encode:
    """Build a function equivalent to `Tokenizer.encode(text, add_special_tokens=False).ids`.

    Plain byte-level BPE uses tiktoken with the file's vocabulary, which is about five times as
    fast. Other tokenizer types, and text on which the two could differ, fall back to `tokenizers`.
    """
    tokenizer_cache: list[Tokenizer] = []

    def encode_fallback(text: str) -> list[int]:
        if not tokenizer_cache:
            tokenizer_cache.append(Tokenizer.from_str(tokenizer_json))
            tokenizer_cache[0].no_truncation()
            tokenizer_cache[0].no_padding()
        return tokenizer_cache[0].encode(text, add_special_tokens=False).ids

    config = json.loads(tokenizer_json)
    if not _is_plain_byte_bpe(config):
        return encode_fallback
    added_tokens = [token["content"] for token in config["added_tokens"]]
    ranks = _build_merge_ranks(config["model"]["vocab"], added_tokens)
    fast_encoder = tiktoken.Encoding(
        "vocabulary",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(text: str) -> list[int]:
        ids = []
        for chunk in _parts(text):
            unsupported = len(chunk) > _MAX_FAST_PATH_CHARS or any(
                token in chunk for token in added_tokens
            )
            use_fallback = unsupported or _UNSTABLE_UNICODE_PATTERN.search(chunk)
            ids += (
                encode_fallback(chunk)
                if use_fallback
                else fast_encoder.encode_ordinary(chunk)
            )
        return ids

    return encode


def _parts(text: str) -> list[str]:
    """Chunk long text at single spaces between words, which are already token boundaries."""
    boundary = re.compile(r"(?<=\w) (?=\w)")
    chunks = []
    start = 0
    while match := boundary.search(text, start + _MAX_FAST_PATH_CHARS // 4):
        chunks.append(text[start : match.start()])
        start = match.start()
    return [*chunks, text[start:]]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that the tokenizer is byte-level BPE over unmodified text, with IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    has_all_bytes = all(
        chr(code_point) in model["vocab"] for code_point in _unicode_to_bytes()
    )
    return has_all_bytes and merge_ids == sorted(set(merge_ids))


def _unicode_to_bytes() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable non-space bytes map to themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=256))


def _build_merge_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    byte_decoder = _unicode_to_bytes()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
