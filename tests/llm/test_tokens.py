"""Encoders match the reference tokenizer libraries, and token files round-trip their contents."""

from __future__ import annotations

import json
import struct
import zlib
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    physical_plan,
    prose,
    unpacked,
)
from tests.rows import collect_sorted_rows
from wattledger.llm import recursive_bpe
from wattledger.llm.batches import chunk_slices
from wattledger.llm.recursive_bpe import LONG_WORD_BYTES, SqlCodec
from wattledger.llm.segments import SPLIT_PATTERN, pack_ids, unpack_ids
from wattledger.llm.token_files import (
    read_token_files,
    compute_token_checksums,
    build_token_index,
    write_token_files,
)
from wattledger.llm.tokenizer import TextEncoder

# Synthetic fragments that tokenize differently if the text is split at the wrong boundary.
_FRAGMENTS = [*" \n\t\r.,!?'<|>a1é日😀  　\x85\x1c", "  ", "'s", "'ll", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from([*_FRAGMENTS, "the", " word"]), max_size=12).map("".join),
    max_size=30,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def codec(rank_file):
    return SqlCodec(rank_file.ranks())


@HYPOTHESIS_SETTINGS
@given(texts=TRICKY_TEXTS)
def test_encoding_distinct_words_matches_encoding_whole_texts(
    encoder, library_ids, texts
):
    ids = unpack_ids(encoder.encode(pa.array(texts, pa.string()), end_id=2))
    assert ids.to_pylist() == [[*library_ids(text), 2] for text in texts]


def test_different_pre_tokenizer_falls_back_to_encoding_whole_texts(tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for t in EDGE_CASE_TEXTS
    ]
    ids = TextEncoder.from_file(path).encode(pa.array(EDGE_CASE_TEXTS), end_id=0)
    assert unpack_ids(ids).to_pylist() == expected


def test_uncached_words_are_batched_into_one_tokenizer_call(
    encoder, library_ids, monkeypatch
):
    full_tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer_spy = Mock(wraps=Tokenizer(full_tokenizer.model))
    mock_tokenizer_cls = Mock(return_value=tokenizer_spy, from_str=Tokenizer.from_str)
    monkeypatch.setattr("wattledger.llm.tokenizer.Tokenizer", mock_tokenizer_cls)
    rng, suffixes = Random(4), ["", "", ",", "'s", "×.", "-7", "##", "\0"]
    words = [
        "".join(rng.choices("enrtéÿ", k=9)) + rng.choice(suffixes) for _ in range(3000)
    ]
    text = " ".join(words)
    # The trailing space makes the definition distinct, so its word cache starts empty.
    ids = TextEncoder(encoder.definition + " ").encode(pa.array([text]), end_id=2)
    assert unpack_ids(ids).to_pylist() == [[*library_ids(text), 2]]
    assert len(tokenizer_spy.method_calls) == 1


def test_word_boundaries_are_preserved_when_vocabulary_merges_arbitrary_bytes(encoder):
    definition = json.loads(encoder.definition)
    model = {"vocab": {"a": 0, "Ġ": 1, "ÿ": 2, "aÿ": 3}, "merges": [["a", "ÿ"]]}
    definition |= {"added_tokens": [], "model": definition["model"] | model}
    ids = TextEncoder(json.dumps(definition)).encode(pa.array(["a aa"]), end_id=9)
    assert unpack_ids(ids).to_pylist() == [[0, 1, 0, 0, 9]]


def test_multi_chunk_batch_matches_per_text_encoding(encoder, library_ids):
    texts = [prose(seed, 3000) + "  " for seed in range(4)]
    batch = pa.array(texts * 40)
    assert len(chunk_slices(batch)) > 2
    expected = [[*library_ids(text), 0] for text in texts] * 40
    assert unpack_ids(encoder.encode(batch, end_id=0)).to_pylist() == expected


@HYPOTHESIS_SETTINGS
@given(texts=TRICKY_TEXTS)
def test_sql_codec_matches_tiktoken_and_round_trips(codec, tiktoken_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert unpack_ids(ids).to_pylist() == list(map(tiktoken_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [7, LONG_WORD_BYTES, LONG_WORD_BYTES + 1, 40_000])
def test_words_of_any_length_merge_leftmost_first(codec, tiktoken_ids, length):
    words = [
        "a" * length,
        "b" + "a" * (length - 1),
        "".join(Random(1).choices("enrt", k=length)),
    ]
    assert unpack_ids(codec.encode(pa.array(words))).to_pylist() == list(
        map(tiktoken_ids, words)
    )


def test_supports_ranks_that_differ_from_merge_order():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aab", b"ba", b"aa", b"bbb"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    words = [
        "bbb",
        "bbbb",
        *("".join(Random(n).choices("ab", k=n)) for n in (*range(40), 600)),
    ]
    ids = unpack_ids(SqlCodec(ranks).encode(pa.array(words)))
    assert ids.to_pylist() == list(map(reference.encode_ordinary, words))


def test_decoding_depends_only_on_token_ids(codec, rank_file):
    tokens = {rank: token for token, rank in rank_file.ranks().items()}
    ids = Random(2).choices(sorted(tokens), k=500)
    decoded = codec.decode(pack_ids(pa.array([ids, [10**6]], pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [b"".join(tokens[rank] for rank in ids), "�".encode()]


def test_edge_case_rows_round_trip_without_shuffle(odd_docs, rank_file, tiktoken_ids):
    expected = sort_rows(
        [(n, tiktoken_ids(text), (text or "").encode()) for n, text in EDGE_CASE_ROWS]
    )
    two_step_df = recursive_bpe.decode_ids(
        recursive_bpe.encode_texts(odd_docs, rank_file), rank_file
    )
    for result_df in (
        two_step_df,
        recursive_bpe.encode_and_decode(odd_docs, rank_file),
    ):
        rows = collect_sorted_rows(result_df, "doc_id", "ids", "decoded")
        assert (
            sort_rows([(n, unpacked(ids), decoded) for n, ids, decoded in rows])
            == expected
        )
        assert "Exchange" not in physical_plan(result_df)


def test_token_files_store_edge_case_rows_with_correct_start_offsets(
    odd_docs, encoder, library_ids, tmp_path
):
    write_token_files(odd_docs, str(tmp_path / "ids"), encoder, end_id=2)
    stored_df = read_token_files(odd_docs.sparkSession, str(tmp_path / "ids"))
    encoded = [(n, [*library_ids(text), 2]) for n, text in EDGE_CASE_ROWS]
    assert collect_sorted_rows(stored_df) == sort_rows(
        [(n, len(ids), ids) for n, ids in encoded]
    )
    index = collect_sorted_rows(
        build_token_index(stored_df), "doc_id", "n_tokens", "start"
    )
    assert [row[2] for row in index] == [
        sum(r[1] for r in index[:n]) for n in range(len(index))
    ]


def test_checksums_match_their_documents_across_chunks(
    spark, encoder, library_ids, tmp_path
):
    texts = [None, *(prose(seed, 3000) for seed in range(3))]
    rows = list(enumerate(texts * 50))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    write_token_files(
        documents(session, rows), str(tmp_path / "ids"), encoder, end_id=2
    )
    encoded = [[*library_ids(text), 2] for text in texts]
    expected = [
        (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for ids in encoded
    ]
    checksums_df = compute_token_checksums(
        read_token_files(session, str(tmp_path / "ids"))
    )
    assert collect_sorted_rows(checksums_df) == [
        (n, *expected[n % len(texts)]) for n, _ in rows
    ]


def test_empty_input_produces_empty_results(
    spark, no_docs, encoder, rank_file, tmp_path
):
    write_token_files(no_docs, str(tmp_path / "ids"), encoder, end_id=2)
    assert build_token_index(read_token_files(spark, str(tmp_path / "ids"))).isEmpty()
    assert recursive_bpe.encode_and_decode(no_docs, rank_file).isEmpty()


@pytest.fixture(scope="module")
def striped(strained_spark, encoder, tmp_path_factory):
    """Return a directory of three multi-stripe ORC files with the even doc IDs below 12,000."""
    output_dir = tmp_path_factory.mktemp("striped") / "ids"
    rows = [(2 * n, prose(n, 40)) for n in Random(3).sample(range(6000), 6000)]
    docs = documents(strained_spark, rows)
    write_token_files(
        docs, str(output_dir), encoder, 2, stripe_bytes=2**16, index_stride=1000
    )
    return output_dir


def test_files_are_striped_indexed_and_sorted_by_doc_id(striped):
    files = [orc.ORCFile(path) for path in sorted(striped.glob("*.orc"))]
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == [
        *range(0, 12000, 2)
    ]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)


def test_token_ids_are_run_length_encoded_and_doc_ids_have_bloom_filters(
    spark, striped
):
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(str(min(striped.glob("*.orc"))))
    orc_file = jvm.org.apache.orc.OrcFile
    reader = orc_file.createReader(path, orc_file.readerOptions(hadoop_conf))
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {(s.getKind().toString(), s.getColumn()) for s in footer.getStreamsList()}
    assert {("BLOOM_FILTER_UTF8", 1), ("ROW_INDEX", 1)} <= streams
    assert footer.getColumns(4).getKind().toString() == "DIRECT_V2"


def test_stripes_of_one_file_are_read_by_different_tasks(spark, striped):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    partition_ids_df = (
        read_token_files(session, str(striped))
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() > 3


@pytest.mark.parametrize("doc_id, found, most_read", [(5000, 1, 1000), (5001, 0, 0)])
def test_point_lookup_reads_at_most_one_index_stride(
    spark, striped, doc_id, found, most_read
):
    result_df = read_token_files(spark, str(striped), [doc_id])
    assert len(result_df.collect()) == found
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= most_read
