"""Tests for token record round trips, read ordering and corruption detection."""

import io
import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark import TaskContext

from farelake.llm import queries
from farelake.llm.records import (
    CorruptRecordError,
    serialize_record,
    read_record,
    read_records,
    write_records,
)
from farelake.llm.tokenizer import DocumentTokenizer
from tests.llm.samples import EDGE_CASE_ROWS, prose


def test_sample_corpus_round_trips(spark, data_dir, corpus, plain_ids):
    expected, start = [], 0
    for doc_id in sorted(corpus):
        ids = np.array(plain_ids(corpus[doc_id]), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        list(map(tuple, queries.token_records(spark, data_dir).collect())) == expected
    )


def test_writes_edge_case_rows_in_doc_id_order(spark, odd_docs, tmp_path, plain_ids):
    folder = tmp_path / "a folder"
    write_records(odd_docs, queries.load_byte_tokenizer(), str(folder), shards=3)
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0)
    )
    expected = [(doc_id, plain_ids(text)) for doc_id, text in sorted_rows]

    stream = io.BytesIO(
        b"".join(map(type(folder).read_bytes, sorted(folder.glob("records/*"))))
    )
    records = [read_record(stream) for _ in expected]
    assert [(doc_id, ids.tolist()) for doc_id, ids in records] == expected
    assert not stream.read()
    rows = read_records(spark, str(folder)).collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected


def test_balances_shards_when_doc_id_is_skewed(spark, docs_of, tmp_path, plain_ids):
    texts = [prose(20, seed) for seed in range(200)]
    docs_df = docs_of(*texts).selectExpr("bigint(NULL) AS doc_id", "text")
    write_records(docs_df, queries.load_byte_tokenizer(), str(tmp_path), shards=4)
    shard_sizes = [shard.stat().st_size for shard in tmp_path.glob("records/shard-*")]
    assert max(shard_sizes) < sum(shard_sizes) / 3
    actual = [
        np.frombuffer(row.ids, "<u4")
        for row in read_records(spark, str(tmp_path)).collect()
    ]
    assert [ids.tolist() for ids in actual] == list(map(plain_ids, sorted(texts)))


def test_seeded_shuffle_is_deterministic(spark, docs_of, tmp_path):
    path = str(tmp_path)
    write_records(
        docs_of(*(prose(n) for n in range(50))), queries.load_byte_tokenizer(), path
    )
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, path, s).collect() for s in (None, 1, 1, 2)
    )
    assert shuffled == same_seed != other_seed
    assert sorted(shuffled) == sorted(other_seed) == unshuffled != shuffled
    with pytest.raises(FileExistsError):
        write_records(docs_of("more"), queries.load_byte_tokenizer(), path)


def test_task_retry_writes_each_record_exactly_once(spark, docs_of, tmp_path):
    @dataclass(frozen=True)
    class FailOnceTokenizer(DocumentTokenizer):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of the executor")
            return super().encode(texts)

    tokenizer = FailOnceTokenizer(queries.load_byte_tokenizer().definition)
    write_records(docs_of(*"abcdef"), tokenizer, str(tmp_path), shards=2)
    rows = read_records(spark, str(tmp_path)).collect()
    assert [(row.doc_id, row.start) for row in rows] == [(n, 2 * n) for n in range(6)]
    assert len(list(tmp_path.glob("records/shard-*"))) == 2


def test_handles_empty_input(spark, docs_of, tmp_path):
    write_records(docs_of(), queries.load_byte_tokenizer(), str(tmp_path))
    assert read_records(spark, str(tmp_path)).collect() == []


def test_record_binary_format():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 18)
    payload = struct.pack("<qBBII", 9, 1, 4, 70_000, 0)
    assert serialize_record(9, np.array([70_000, 0])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_detects_bit_flips_and_truncation():
    record = serialize_record(9, np.array([1, 2, 0]))
    for offset in range(len(record)):
        # Deliberately corrupt the record by flipping one bit or truncating it.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))
