import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from newslens.llm import token_files, token_lengths
from newslens.llm.encoding import encoder, read_definition
from newslens.session import fresh_path

TEXTS = [None, "", " ", "plain words, with stops.", "  two  spaces ", "a\n b \nc", "été Straße ª", "中文 字符", "don't 12 3a4",
         "<|endoftext|> as text", "...", "x" * 3000, "one two " * 4000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(path):
    own = Tokenizer.from_file(path)
    return [own.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_word_encoder_equals_the_tokenizer(path, expected):
    own = encoder(read_definition(path))
    for _ in range(2):
        assert [np.frombuffer(own.encode(t), "<u2").tolist() for t in TEXTS] == expected


def test_ranks_of_every_width_round_trip():
    for count in range(9):
        ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 300][:count], dtype="<u4")
        assert token_files.unpack_ranks(*token_files.pack_ranks(ranks), count).tolist() == ranks.tolist()


def test_token_files_hold_every_text_in_id_order(spark, path, expected):
    ids = [7, None, 3, 9, 1, 2, 8, 3, 20, 21, 22, 30, 25]
    docs = spark.createDataFrame(list(zip(ids, TEXTS, ["x"] * len(ids))), "doc_id long, text string, start string")
    folder = fresh_path(spark, "test-tokens")
    token_files.write_token_files(docs, folder, path)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(ids, key=lambda i: -1 if i is None else i)
    wanted = sorted((-1 if i is None else i, zlib.crc32(np.array([*e, 0], "<u4").tobytes())) for i, e in zip(ids, expected))
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], zlib.crc32(r["ids"])) for r in rows) == wanted
    starts = np.cumsum([0, *(r["n_tokens"] for r in rows)])
    assert [r["start"] for r in rows] == starts[:-1].tolist()


def test_empty_table_gives_empty_files(spark, path):
    folder = fresh_path(spark, "test-tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, path)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 5000, 9000, 9000]
    rows = {r["n_tokens"]: r for r in token_lengths.length_histogram(
        spark.createDataFrame([(x,) for x in lengths], "n_tokens long")).collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        longer = [x for x in lengths if x > limit]
        assert (row["docs"], row["docs_longer"], row["tokens_longer"]) == (lengths.count(limit), len(longer), sum(longer))
        assert row["tokens_truncated"] == sum(min(x, limit) for x in lengths)
        assert row["quantile"] == pytest.approx(1 - len(longer) / len(lengths))


def test_encoded_lengths_of_odd_texts(spark, path, expected):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    assert sorted(r[0] for r in token_lengths.encoded_lengths(docs, path).collect()) == sorted(map(len, expected))
