"""Test that token IDs round-trip through indexed ORC shards in document order."""

import random
from itertools import accumulate

import pytest
from pyarrow import orc
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from orderlens.llm.queries import SHARD_TOKENIZER
from orderlens.llm.token_shards import (
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from orderlens.llm.tokenization import tokenizer_file
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import physical_plan, collect_tuples


@pytest.fixture(scope="module")
def tokenizer_path():
    return tokenizer_file(SHARD_TOKENIZER)


def read_stripe_footer(spark, file):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(file))
    orc_file = spark._jvm.org.apache.orc.OrcFile
    reader = orc_file.createReader(
        path, orc_file.readerOptions(spark._jsc.hadoopConfiguration())
    )
    return " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )


def signed_hash(text):
    return int.from_bytes(xxh64_digest((text or "").encode(), 42), signed=True)


def test_token_ids_round_trip_in_document_order(
    spark, tmp_path, tokenizer_path, as_if_large
):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randrange(90)))
        for n in rng.sample(range(8000), 3000)
    ] + edge_case_rows()
    write_token_shards(
        documents(spark, rows), str(tmp_path), tokenizer_path, 2, stripe_bytes=4096
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, signed_hash(row[1])))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, encodings), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, encodings)
    ]
    shards_df = read_token_shards(spark, str(tmp_path))
    assert collect_tuples(shards_df.orderBy("start")) == expected

    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert len(files) == read_manifest(spark, str(tmp_path)).count() > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == encodings
    assert orc.ORCFile(files[0]).nstripes > 1
    footer = read_stripe_footer(spark, files[0])
    assert "BLOOM_FILTER_UTF8 column: 2" in footer and "ROW_INDEX column: 2" in footer
    assert footer.count("DIRECT_V2") == 6

    filtered_df = shards_df.filter(f"doc_id = {expected[500][0]}")
    assert f"EqualTo(doc_id,{expected[500][0]})" in physical_plan(filtered_df)
    assert collect_tuples(filtered_df) == [expected[500]]


def test_duplicate_rows_do_not_skew_shards(
    spark, tmp_path, tokenizer_path, as_if_large
):
    duplicates_df = documents(spark, [(None, "the same")] * 1600).repartition(16)
    write_token_shards(duplicates_df, str(tmp_path), tokenizer_path, 2)
    assert max(collect_tuples(read_manifest(spark, str(tmp_path)), "documents")) < (
        400,
    )
    token_spans = collect_tuples(
        read_token_shards(spark, str(tmp_path)), "start", "n_tokens"
    )
    assert sorted(token_spans) == [(3 * n, 3) for n in range(1600)]


def test_read_requires_complete_output_and_write_does_not_overwrite(
    spark, tmp_path, tokenizer_path
):
    with pytest.raises(FileNotFoundError):
        read_token_shards(spark, str(tmp_path))
    write_token_shards(documents(spark, []), str(tmp_path), tokenizer_path, 2)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_shards(
            documents(spark, [(1, "a")]), str(tmp_path), tokenizer_path, 2
        )
