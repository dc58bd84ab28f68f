"""Public tokenizer files, read once on the driver and shipped with tasks so that executors need no local copy."""

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches characters outside the stable Latin, Greek, Cyrillic and punctuation Unicode blocks, and long runs of
# whitespace or non-whitespace.
_UNUSUAL_TEXT_PATTERN = r"[^\x{0}-\x{52F}\x{2010}-\x{2027}]|\S{200}|\s{200}"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


class WordEncoder(NamedTuple):
    """An ``encode`` function for words separated by single spaces, with boolean masks indexed by token id."""

    encode: Callable[[str], np.ndarray]
    starts_word: np.ndarray
    is_fallback: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a SentencePiece ``.model`` file or a ``.tiktoken`` BPE ranks file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a vocabulary from a local file."""
        if Path(path).suffix not in (".model", ".tiktoken"):
            raise ValueError(f"Expected a .model or .tiktoken file, not {path}")
        return cls(Path(path).suffix, Path(path).read_bytes())

    def encoder(self) -> WordEncoder:
        """Build the encoder. A byte-fallback token encodes a single byte of an out-of-vocabulary character."""
        if self.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            token_ids = list(range(model.get_piece_size()))
            starts_word = np.array(
                [piece.startswith("▁") for piece in model.id_to_piece(token_ids)]
            )
            return WordEncoder(
                lambda words: np.array(model.encode(words)),
                starts_word,
                np.array(model.is_byte(token_ids)),
            )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        encoding = _build_bpe_encoding(ranks)
        starts_word, is_fallback = np.zeros((2, max(ranks.values()) + 1), bool)
        starts_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        is_fallback[
            [
                rank
                for token, rank in ranks.items()
                if len(token) == 1 and not token.isascii()
            ]
        ] = True
        return WordEncoder(
            lambda words: encoding.encode_to_numpy(f" {words}"),
            starts_word,
            is_fallback,
        )


def load_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """Build a function that encodes texts to token ids from a ``tokenizers`` JSON config, adding no special tokens.

    Plain byte-level BPE uses ``tiktoken``, which is four times as fast. Texts with an added token, a rare character or
    a very long run fall back to ``tokenizers``, because the libraries might disagree or ``tiktoken`` might stall.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    ranks = _extract_bpe_ranks(json.loads(tokenizer_json))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fast_encoding = ranks and _build_bpe_encoding(ranks)
    added_token_patterns = (
        rf"\Q{token.content}\E"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    fallback_pattern = "|".join([_UNUSUAL_TEXT_PATTERN, *added_token_patterns])

    def encode_text(text: str, needs_fallback: bool) -> np.ndarray:
        if fast_encoding and not needs_fallback:
            return fast_encoding.encode_to_numpy(text)
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return lambda texts: list(
        map(
            encode_text,
            texts.to_pylist(),
            pc.match_substring_regex(texts, fallback_pattern).to_pylist(),
        )
    )


def _build_bpe_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte_pairs", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    pipeline = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex", True),
    )
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        pipeline != ("BPE", "ByteLevel", False, True)
        or config["normalizer"]
        or any(unsupported_options)
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), start=256)
    )
    tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    )
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in tokens
    }
