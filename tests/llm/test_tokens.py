"""Test the BPE codec and token store against whole-text encoding by the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib
from itertools import accumulate, chain
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, read_records
from tillworks.llm import bpe, jobs, ragged, token_store
from tillworks.llm.token_store import StorageLayout, TokenStore
from tillworks.llm.tokenizing import CachingChunkEncoder, LibraryEncoder

_TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,'-=aabest019",
    "'s",
    "'ll",
    "the",
    "ing",
    "É",
    "ß",
    "Σ",
    "\u0301",
    "漢",
    "😀",
    "\x1c",
    "\x00",
]
_TEXT_FRAGMENTS += [
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u2028",
    "\u205f",
    "\u3000",
    "\u0558",
    "\U00011de0",
    "²",
]
_TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "|>",
    "a" * 37,
    "=" * 70,
    "0" * 21,
]
_rng = random.Random(0)
FUZZ_TEXTS = [
    "".join(_rng.choices(_TEXT_FRAGMENTS, k=_rng.randrange(14))) for _ in range(6000)
]


def _to_lists(ids_and_offsets):
    return ragged.to_lists(*ids_and_offsets).to_pylist()


def _fail_after_tasks(rows):
    rows.collect()
    raise OSError


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return bpe.Encoder(
        Path(byte_tokenizer).read_text(encoding="utf-8"), bpe.build_split_pattern()
    )


def test_backtracking_encoder_matches_reference_tokenizer(encoder, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    unspaced_texts = [
        tokenizer.decode(_rng.choices(range(50_256), k=4)).replace(" ", "")
        for _ in range(4000)
    ]
    texts = [*FUZZ_TEXTS, *unspaced_texts, "ab" * 50_000, "".join(unspaced_texts)]
    assert _to_lists(encoder.encode(texts)) == reference_token_ids(
        byte_tokenizer, texts
    )


def test_caching_encoder_matches_reference_across_hits_and_evictions(
    encoder, byte_tokenizer
):
    caching_encoder = CachingChunkEncoder(
        lambda chunks: encoder.encode(chunks.to_pylist()), table_bits=10
    )
    for texts in (FUZZ_TEXTS[:60], FUZZ_TEXTS[:3000], [None, ""], FUZZ_TEXTS):
        assert _to_lists(
            caching_encoder.encode(pa.array(texts))
        ) == reference_token_ids(byte_tokenizer, texts)


def test_library_encoder_supports_any_tokenizer(
    byte_tokenizer, word_tokenizer, tmp_path
):
    prefix_space_tokenizer = Tokenizer.from_file(byte_tokenizer)
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "other.json"))
    for path in (byte_tokenizer, word_tokenizer, str(tmp_path / "other.json")):
        ids = LibraryEncoder(Path(path).read_text(encoding="utf-8")).encode(
            pa.array([None, *FUZZ_TEXTS]), 1
        )
        assert _to_lists(ids) == [
            [*expected, 1]
            for expected in reference_token_ids(path, [None, *FUZZ_TEXTS])
        ]


def test_codec_round_trips_edge_cases_and_decodes_invalid_ids(spark, byte_tokenizer):
    codec = bpe.Codec(spark, f"file://{byte_tokenizer}")
    encoded_df = codec.encode(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS, 1))
    )
    ids = reference_token_ids(byte_tokenizer, [text for _, text in EDGE_CASE_ROWS])
    expected = [
        (doc_id, token_ids, text or "")
        for (doc_id, text), token_ids in zip(EDGE_CASE_ROWS, ids)
    ]
    assert_rows_equal(encoded_df.select("doc_id", "ids", codec.decode("ids")), expected)
    assert (
        codec.encode(documents(spark, [])).select(codec.decode("ids")).collect() == []
    )

    invalid_ids = [
        _rng.choices([*range(90, 260), 50_256, 99_999], k=6) for _ in range(300)
    ]
    texts = Tokenizer.from_file(byte_tokenizer).decode_batch(
        invalid_ids, skip_special_tokens=False
    )
    df = spark.createDataFrame(
        [(ids,) for ids in [*invalid_ids, None, [64, None, -1]]], "ids array<int>"
    ).coalesce(1)
    assert [text for (text,) in df.select(codec.decode("ids")).collect()] == [
        *texts,
        "",
        "a",
    ]


def test_codec_rejects_non_byte_level_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(spark, word_tokenizer)


def test_job_checksums_match_reference_tokenizer(
    spark, sample_dir, byte_tokenizer, word_tokenizer
):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_records(sample_dir, "documents")
        )
    )
    id_lists = reference_token_ids(byte_tokenizer, texts)
    digests = [sha256(",".join(map(str, ids))) for ids in id_lists]
    assert_rows_equal(
        jobs.bpe_round_trip(spark, sample_dir),
        zip(doc_ids, map(len, id_lists), digests, map(sha256, texts)),
    )

    id_lists = [
        np.array([*ids, 1], "<u4") for ids in reference_token_ids(word_tokenizer, texts)
    ]
    offsets = accumulate(map(len, id_lists), initial=0)
    assert_rows_equal(
        jobs.stored_tokens(spark, sample_dir),
        zip(doc_ids, offsets, map(len, id_lists), map(zlib.crc32, id_lists)),
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_preserves_token_order_and_supports_range_reads(
    strained, word_tokenizer, tmp_path, encoding, stored_as
):
    rows = [*EDGE_CASE_ROWS, *[(n, generate_text(n, 150)) for n in range(600, 100, -1)]]
    layout = StorageLayout(encoding, row_group_tokens=10_000, page_bytes=8_000)
    store = TokenStore(strained, str(tmp_path))
    store.write(
        with_colliding_columns(documents(strained, rows)),
        word_tokenizer,
        end_id=1,
        layout=layout,
    )

    stored = store.documents().orderBy("start").collect()
    id_lists = reference_token_ids(word_tokenizer, [text for _, text in rows])
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in stored],
        [(row[0], [*ids, 1]) for row, ids in zip(rows, id_lists)],
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored[1:]] == list(
        accumulate(len(row.ids) for row in stored[:-1])
    )

    all_tokens = list(chain.from_iterable(row.ids for row in stored))
    for start, stop in [
        (7, 9),
        (50_000, 200_000),
        (len(all_tokens), len(all_tokens) + 5),
    ]:
        slices = store.tokens(start, stop).orderBy("start").collect()
        assert [token for row in slices for token in row.ids] == all_tokens[start:stop]
    metadata_df = store.documents(200, 202).drop("ids")
    assert_rows_equal(
        metadata_df, [row[:3] for row in stored if row.doc_id in (200, 201, 202)]
    )
    assert (
        "ids"
        not in metadata_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .replace(str(tmp_path)[-30:], "")
    )

    footers = [
        pq.ParquetFile(path).metadata
        for path in (tmp_path / "documents").glob("*.parquet")
    ]
    column = footers[0].row_group(0).column(3)
    assert len(footers) == 3 and all(footer.num_row_groups > 1 for footer in footers)
    assert (
        stored_as in " ".join(column.encodings)
        and column.has_offset_index
        and column.has_column_index
    )


def test_range_partitioned_files_map_directly_to_shards(
    spark, word_tokenizer, tmp_path
):
    spark.range(99, -1, -1, 5).selectExpr(
        "id AS doc_id", "'a b' AS text"
    ).write.parquet(f"{tmp_path}/given")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    docs_df = session.read.parquet(f"{tmp_path}/given")
    store = TokenStore(session, str(tmp_path)).write(docs_df, word_tokenizer, end_id=1)
    assert_rows_equal(
        store.shards().select("first_id", "last_id"),
        [(n, n + 19) for n in range(0, 100, 20)],
    )
    assert_rows_equal(
        store.checksums().select("doc_id", "start"), [(n, 3 * n) for n in range(100)]
    )


def test_failed_write_leaves_no_files_visible_to_parquet_readers(
    spark, word_tokenizer, tmp_path
):
    docs_df = documents(spark, [(n, generate_text(n, 20)) for n in range(40)])
    store = TokenStore(spark, str(tmp_path))
    with mock.patch.object(token_store, "stage", _fail_after_tasks), pytest.raises(
        OSError
    ):
        store.write(docs_df, word_tokenizer, end_id=1)
    store.write(docs_df, word_tokenizer, end_id=1)
    assert pq.read_table(tmp_path / "documents")["doc_id"].to_pylist() == list(
        range(40)
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["documents", "shards"]


def test_publish_is_idempotent_and_raises_on_missing_shard(tmp_path):
    staging_dir = tmp_path / "written"
    published_dir = tmp_path / "published"
    staging_dir.mkdir()
    (staging_dir / "shard").write_text("ids")
    for _ in range(2):
        token_store._publish(["shard"], staging_dir.as_uri(), published_dir.as_uri())
    assert (published_dir / "shard").read_text() == "ids"
    with pytest.raises(FileNotFoundError):
        token_store._publish(["other"], staging_dir.as_uri(), published_dir.as_uri())


def test_empty_store_is_readable_and_rejects_overwrite(spark, word_tokenizer, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, []), word_tokenizer, end_id=1
    )
    assert store.checksums().collect() == []
    with pytest.raises(Exception, match="already exists"):
        store.write(documents(spark, [(1, "text")]), word_tokenizer, end_id=1)
