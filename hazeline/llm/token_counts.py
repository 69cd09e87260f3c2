"""Token counting for byte-level BPE tokenizers, using vectorized merges applied in rank order.

Text is split by the tokenizer's own normalizer and pre-tokenizer. The pre-tokens are stored as one ragged
array of symbols and merged in bulk by ``merging.MergeRules``; the remaining symbols are the tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from hazeline.llm.merging import MergeRules
from hazeline.llm.pieces import CachingPieceEncoder, load_tokenizer
from hazeline.llm.ragged import RaggedArray
from hazeline.llm.tasks import make_arrow_udf, sanitize_text

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column to ``docs``, matching the tokenizers library's count without adding special tokens.

    ``tokenizer_path`` is a ``.json`` tokenizer file on the machine that submits the job. A special token that
    appears in a text counts as one token. Null and empty texts have zero tokens, and long texts are not
    truncated. Rows are processed independently, without a shuffle, so duplicates are kept and empty input
    gives an empty result. An existing ``n_tokens`` column is overwritten, and other columns are unchanged.

    Raises:
        ValueError: if the file isn't a plain byte-level BPE tokenizer.
    """
    count_udf = make_arrow_udf(
        docs.sparkSession,
        CachingPieceEncoder(_VectorizedBpe(tokenizer_path).encode).counts,
        "long",
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text(text_column)))


class _VectorizedBpe:
    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        if not _is_supported(config):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        model = config["model"]
        vocab = config["model"]["vocab"]
        self._rules = MergeRules(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ]
        )
        alphabet = ByteLevel.alphabet()
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(alphabet)) + 1), np.int32
        )
        for char in alphabet:
            self._inner_ids[ord(char)] = vocab[char]
            self._final_ids[ord(char)] = vocab[
                char + (model["end_of_word_suffix"] or "")
            ]

        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, pieces: list[str]) -> RaggedArray:
        """Return the token ids of each piece."""
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        pre_tokens = []
        piece_offsets = [0]
        added_id_by_index = {}
        for piece in pieces:
            for part in self._added.split(piece):
                if part in self._added_ids:
                    added_id_by_index[len(pre_tokens)] = self._added_ids[part]
                    pre_tokens.append("?")
                else:
                    pre_tokens += [
                        pre_token for pre_token, _ in pre_tokenize(normalize(part))
                    ]
            piece_offsets.append(len(pre_tokens))

        code_points = RaggedArray.of_code_points(pa.array(pre_tokens, pa.string()))
        symbols = self._inner_ids[code_points.values]
        last_positions = code_points.offsets[1:] - 1
        symbols[last_positions] = self._final_ids[code_points.values[last_positions]]
        symbols[last_positions[list(added_id_by_index)]] = list(
            added_id_by_index.values()
        )
        return self._rules.merge(RaggedArray(symbols, code_points.offsets)).joined(
            np.array(piece_offsets)
        )


def _is_supported(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        model["type"] == "BPE"
        and '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
        and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        and not any(
            token["normalized"] and config["normalizer"] for token in added_tokens
        )
    )
