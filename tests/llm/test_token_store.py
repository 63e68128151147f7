"""Test the token store: lossless round trips, the file format (parsed independently) and simulated corruption."""

import base64
import hashlib
import json
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.errors import PythonException

from matinee.llm import queries
from matinee.llm.token_store import StoreConfig, read_index, read_tokens, write_tokens
from matinee.sources import files
from matinee.sources.tables import table_path
from tests.compare import rows
from tests.llm import corpus
from tests.llm.test_tokens import build_reference_encoder, vocabulary_path

VOCABULARY = queries.STORE_VOCABULARY
TEMPLATED_TEXTS = [
    f"Order {n} has been shipped to the address on your account. {corpus.generate_text(n, 4)}"
    for n in range(1500)
]


def read_stored_tokens(spark, folder, doc_ids=None) -> list[tuple]:
    stored_rows = rows(
        read_tokens(spark, str(folder), doc_ids), "start", "doc_id", "ids"
    )
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in stored_rows
    ]


@pytest.fixture(scope="module")
def ids_of():
    return build_reference_encoder(vocabulary_path(VOCABULARY))


@pytest.fixture
def notices(numbered, tmp_path):
    write_tokens(
        numbered(TEMPLATED_TEXTS).repartition(4),
        str(tmp_path / "a [b]"),
        str(vocabulary_path(VOCABULARY)),
    )
    return tmp_path / "a [b]"


@pytest.mark.parametrize(
    "name, end_id", [(VOCABULARY, 2), ("byte_bpe_50k.json", 2**31)]
)
def test_edge_case_rows_round_trip_in_order(spark, odd_docs, tmp_path, name, end_id):
    path = vocabulary_path(name)
    folder = tmp_path / "tokens"
    manifest = write_tokens(
        odd_docs, str(folder), str(path), end_id, StoreConfig(shard_bytes=40_000)
    )
    starts, doc_ids, ids = zip(*read_stored_tokens(spark, folder))
    encode = build_reference_encoder(path)
    sorted_rows = rows(odd_docs, "doc_id", "text")
    assert list(doc_ids) == [doc_id for doc_id, _ in sorted_rows]
    assert sorted(zip(map(str, doc_ids), ids)) == sorted(
        (str(doc_id), [*encode(t), end_id]) for doc_id, t in sorted_rows
    )
    assert [*starts, manifest["n_tokens"]] == [0, *accumulate(map(len, ids))]


def test_shards_match_file_format_and_dictionary_improves_compression(
    spark, notices, ids_of
):
    manifest = json.loads((notices / "manifest.json").read_text())
    dictionary = base64.b64decode(manifest["dictionary"])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = b"TOKZSTD1\x02" + hashlib.sha256(dictionary).digest()
    frames = b""
    for shard in sorted(notices.glob("shards/*.tokens")):
        assert shard.read_bytes().startswith(header)
        frames += shard.read_bytes().removeprefix(header)
    expected = [
        np.array([*ids_of(text), 2], "<u2").tobytes() for text in TEMPLATED_TEXTS
    ]
    assert decompressor.stream_reader(
        frames, read_across_frames=True
    ).read() == b"".join(expected)
    assert (
        len(frames)
        == manifest["n_bytes"]
        < 0.8 * sum(len(zstandard.compress(ids)) for ids in expected)
    )


def test_reads_only_requested_documents(spark, table, notices, ids_of):
    [(shard, offset)] = rows(
        read_index(spark, str(notices)).where("doc_id = 8"), "shard", "offset"
    )
    with open(notices / "shards" / f"part-{shard:05}.tokens", "r+b") as file:
        file.seek(offset + 12)
        file.write(b"damage")
    for requested_ids in (
        [7, 9, 1400, 10**6],
        table([(7,), (9,), (1400,), (9,), (None,)], "doc_id bigint"),
    ):
        actual = [row[1:] for row in read_stored_tokens(spark, notices, requested_ids)]
        assert actual == [
            (doc_id, [*ids_of(TEMPLATED_TEXTS[doc_id]), 2]) for doc_id in (7, 9, 1400)
        ]
    with pytest.raises(PythonException, match="is damaged"):
        read_stored_tokens(spark, notices, [8])


def test_rejects_dictionary_mismatch_incomplete_store_and_overwrite(
    spark, notices, no_docs
):
    manifest = json.loads((notices / "manifest.json").read_text())
    files.write_json(
        spark, str(notices / "manifest.json"), manifest | {"dictionary": ""}
    )
    with pytest.raises(PythonException, match="not written with this dictionary"):
        read_stored_tokens(spark, notices)
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(notices / "shards"))
    with pytest.raises(FileExistsError):
        write_tokens(no_docs, str(notices))


def test_duplicates_spread_across_shards_and_empty_input_writes_empty_store(
    spark, no_docs, tmp_path
):
    duplicates_df = spark.range(0, 900, 1, 6).selectExpr(
        "5L AS doc_id", "'again' AS text"
    )
    write_tokens(duplicates_df, str(tmp_path / "copies"))
    assert (
        max(
            n
            for _, n in rows(
                read_index(spark, str(tmp_path / "copies")).groupBy("shard").count()
            )
        )
        <= 450
    )
    assert [
        start for start, _, _ in read_stored_tokens(spark, tmp_path / "copies")
    ] == list(range(0, 1800, 2))
    assert (
        write_tokens(no_docs, str(tmp_path / "none"))["n_tokens"] == 0
        and read_stored_tokens(spark, tmp_path / "none") == []
    )


def test_round_trip_query_matches_reference_encoder(spark, small_tables, ids_of):
    documents = pd.read_parquet(table_path(small_tables, "documents")).sort_values(
        "doc_id"
    )
    ids = [np.array([*ids_of(text), 2], "<u4") for text in documents.text]
    expected = list(
        zip(
            documents.doc_id,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(zlib.crc32, ids),
        )
    )
    assert (
        rows(queries.token_store_round_trip(spark, small_tables).drop("n_bytes"))
        == expected
    )
