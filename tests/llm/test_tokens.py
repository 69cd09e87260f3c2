"""Tests for token counts, byte-level BPE and token files against Hugging Face tokenizers and tiktoken."""

import io
import random
import sys
import unicodedata
import zlib
from base64 import b64encode
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from hazeline.llm import queries
from hazeline.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from hazeline.llm.elias_fano import EliasFano
from hazeline.llm.merging import MergeRules
from hazeline.llm.pieces import CachingPieceEncoder
from hazeline.llm.ragged import RaggedArray
from hazeline.llm.token_counts import count_tokens
from hazeline.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.builders import get_executed_plan, make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    generate_prose,
    generate_fuzz_texts,
    with_conflicting_columns,
)

LONG_WORD = "".join(random.Random(1).choices("etaoinshr", k=20_000))
TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_fuzz_texts(seed=1, count=3000),
    LONG_WORD,
    "a" * 100_001,
    generate_prose(random.Random(1), 400_000),
]


def encode_with_huggingface(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_tiktoken(path, texts):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture
def sample(spark, data_root):
    """Return the sample data directory, followed by its document IDs and texts sorted by ID."""
    data_dir = str(data_root / "sf0.001")
    return data_dir, *zip(
        *collect_sorted_tuples(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )


def test_overlapping_pairs_merge_left_to_right_and_never_across_sequences():
    rules = MergeRules([(0, 0, 2), (2, 0, 3), (1, 3, 4)])
    sequences = RaggedArray.of_lists(
        pa.array([[0, 0, 0], [], [0], [0, 0, 0, 0, 0], [1, 0, 0, 0], [1]])
    )
    assert rules.merge(sequences).to_lists().to_pylist() == [
        [3],
        [],
        [0],
        [2, 3],
        [4],
        [1],
    ]
    with pytest.raises(ValueError, match="order"):
        MergeRules([(2, 0, 3), (0, 0, 2)])


def test_full_or_cleared_piece_cache_does_not_change_results():
    encoder = CachingPieceEncoder(
        lambda pieces: RaggedArray.of_bytes(pa.array(pieces, pa.string())),
        cache_bytes=2000,
    )
    for seed in range(40):
        texts = generate_fuzz_texts(seed % 7, 3)
        assert encoder.id_lists(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_huggingface_without_a_shuffle(name):
    counts_df = count_tokens(
        with_conflicting_columns(documents_from_texts(TEXTS)),
        queries.tokenizer_file(name),
    )
    expected = [
        (n, len(ids), "own size")
        for n, ids in enumerate(encode_with_huggingface(name, TEXTS))
    ]
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens", "size") == expected
    assert "Exchange" not in get_executed_plan(counts_df)


def test_sample_token_counts_match_huggingface(spark, sample):
    data_dir, doc_ids, texts = sample
    counts = map(len, encode_with_huggingface(queries.WORD_TOKENIZER, texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert (
        collect_sorted_tuples(queries.document_token_counts(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_50k.tiktoken"])
def test_byte_bpe_ids_match_tiktoken_and_round_trip(name):
    path = queries.tokenizer_file(name)
    decoded_df = decode_ids(
        encode_texts(with_conflicting_columns(documents_from_texts(TEXTS)), path), path
    )
    expected = [
        (n, ids, (TEXTS[n] or "").encode())
        for n, ids in enumerate(encode_with_tiktoken(path, TEXTS))
    ]
    assert collect_sorted_tuples(decoded_df, "doc_id", "ids", "decoded") == expected
    assert (
        collect_sorted_tuples(
            encode_and_decode(decoded_df, path), "doc_id", "ids", "decoded"
        )
        == expected
    )


def test_pretokenization_matches_tiktoken_for_recent_unicode_letters_and_digits():
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # A contraction stays intact after a letter or digit, but any other symbol is grouped with the apostrophe.
    texts = [
        " ".join(
            f"{character}'s"
            for character in alphanumerics
            if unicodedata.category(character) == "Cn"
        )
    ]
    path = queries.tokenizer_file(queries.BYTE_RANKS)
    [(ids,)] = collect_sorted_tuples(
        encode_texts(documents_from_texts(texts), path), "ids"
    )
    np.testing.assert_array_equal(ids, *encode_with_tiktoken(path, texts))


def test_token_unreachable_by_merges_is_used_only_for_whole_piece_match(tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"ab", b"xyz", b"abab"]
    path = tmp_path / "tiny.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (b64encode(token), rank) for rank, token in enumerate(tokens)
        )
    )
    texts = ["xyz", "xyzxyz.xyz", "b" + "ab" * 50]
    assert [
        ids
        for _, ids in collect_sorted_tuples(
            encode_texts(documents_from_texts(texts), path), "doc_id", "ids"
        )
    ] == encode_with_tiktoken(path, texts)


def test_sample_round_trip_digests_match_tiktoken_ids_and_original_texts(spark, sample):
    data_dir, doc_ids, texts = sample
    expected = [
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            doc_ids,
            texts,
            encode_with_tiktoken(queries.tokenizer_file(queries.BYTE_RANKS), texts),
        )
    ]
    assert (
        collect_sorted_tuples(queries.byte_bpe_round_trip(spark, data_dir)) == expected
    )


def test_null_arrays_decode_to_empty_bytes_and_unknown_ids_raise():
    path = queries.tokenizer_file(queries.BYTE_RANKS)
    assert collect_sorted_tuples(
        decode_ids(make_df("ids array<int>", (None,), ([],)), path), "decoded"
    ) == [(b"",), (b"",)]
    with pytest.raises(PythonException, match="vocabulary"):
        decode_ids(make_df("ids array<int>", ([-1],)), path).collect()


def test_preserves_duplicates_replaces_invalid_utf8_and_handles_empty_input():
    tokenizer_path, ranks_path = map(
        queries.tokenizer_file, (queries.WORD_TOKENIZER, queries.BYTE_RANKS)
    )
    invalid_utf8_df = documents((None,), (None,)).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    for docs, n_rows in ((invalid_utf8_df, 2), (documents(), 0)):
        decoded_df = decode_ids(
            encode_texts(count_tokens(docs, tokenizer_path), ranks_path), ranks_path
        )
        assert (
            collect_sorted_tuples(decoded_df, "decoded", col("n_tokens") > 0)
            == [("a�".encode(), True)] * n_rows
        )


@pytest.mark.parametrize(
    "numbers",
    [
        [],
        [0],
        [2**64 - 1],
        [0] * 700,
        [0, 0, 5, 5, 2**63, 2**64 - 1],
        [*range(2000), 10**12],
        range(0, 10**8, 2500),
    ],
    ids=["none", "zero", "largest", "equal", "spread", "one far", "many"],
)
def test_elias_fano_round_trips_with_random_access(numbers):
    numbers = np.array(numbers, np.uint64)
    encoded = EliasFano.read(io.BytesIO(EliasFano.of(numbers).to_bytes()))
    indices = np.random.default_rng(1).permutation(len(numbers))
    assert encoded.take(indices).tolist() == numbers[indices].tolist()
    with pytest.raises(IndexError):
        encoded.take(np.array([len(numbers)]))


def test_elias_fano_size_is_within_one_bit_per_value_of_lower_bound():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    min_bits_per_value = np.log2(np.e * offsets[-1] / len(offsets))
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets)
        < min_bits_per_value + 1
    )


@pytest.mark.parametrize("end_id", [1, 70_000], ids=["16-bit ids", "32-bit ids"])
def test_token_files_round_trip_all_ids_in_order(spark, tmp_path, set_conf, end_id):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None, "no id"),
        (-(2**63), "first"),
        (-5, "same id"),
        (-5, "same id"),
        (-5, "z"),
        *enumerate(TEXTS),
    ]
    rows.append((2**63 - 1, None))
    docs = with_conflicting_columns(
        documents(*random.Random(1).sample(rows, len(rows)))
    )
    output_dir = tmp_path / "token files"
    write_token_files(
        docs,
        str(output_dir),
        queries.tokenizer_file(queries.WORD_TOKENIZER),
        end_id,
        shard_tokens=3000,
    )

    ids = [
        [*token_ids, end_id]
        for token_ids in encode_with_huggingface(
            queries.WORD_TOKENIZER, [text for _, text in rows]
        )
    ]
    expected = [
        *zip(
            accumulate(map(len, ids), initial=0),
            [doc_id for doc_id, _ in rows],
            map(packed, ids),
        )
    ]
    assert (
        collect_sorted_tuples(
            read_token_files(spark, str(output_dir)), "start", "doc_id", "packed_ids"
        )
        == expected
    )

    shards = sorted(output_dir.glob("*.bin"))
    token_stream = np.concatenate(
        [np.fromfile(path, "<u2" if end_id == 1 else "<u4") for path in shards]
    )
    assert len(shards) > 8 and token_stream.tolist() == [
        token for token_ids in ids for token in token_ids
    ]
    assert (
        TokenShard(str(output_dir), shards[0].stem).tokens(9, 11).to_lists().to_pylist()
        == ids[9:11]
    )


def test_sample_token_file_checksums_match_huggingface(spark, sample):
    data_dir, doc_ids, texts = sample
    ids = [
        [*token_ids, 1]
        for token_ids in encode_with_huggingface(queries.WORD_TOKENIZER, texts)
    ]
    checksums = (zlib.crc32(packed(token_ids)) for token_ids in ids)
    expected = [
        *zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums)
    ]
    assert (
        collect_sorted_tuples(queries.token_file_contents(spark, data_dir)) == expected
    )


def test_empty_input_writes_empty_dataset_and_existing_output_raises(spark, tmp_path):
    args = documents(), str(tmp_path), queries.tokenizer_file(queries.WORD_TOKENIZER), 1
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
