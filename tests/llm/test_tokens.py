import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchside.llm.cutting_stock import fill_patterns
from pitchside.llm.packing import in_order, pack_documents
from pitchside.llm.token_files import bits_for, pack_ids, read_document, read_token_files, unpack_ids, write_token_files
from pitchside.llm.token_ids import encoder, tokenizer_json
from pitchside.sources.tables import read_table

SCHEMA = "doc_id long, text string, length string, ids int"
# Made-up texts with white space, scripts and marks that tokenizers treat in special ways.
ODD_TEXTS = ["", None, "  \n", "don't stop 'S it's", "a b c \x1c d\x85e", "<|endoftext|> x<|startoftext|>y", "é é ÉTÉ!",
             "İstanbul ΣΑΣ ß 12ab3 日本語 テスト, ok", "\x1d\x1e\x1f a​b", "K'VE I'LL ll's", "ⅷ ª x² ½ Ünï, Ａｂ ﬁ ǅ", "x" * 9000, "word, " * 7000]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json()


def plain_ids(tokenizer, texts, end):
    plain = Tokenizer.from_str(tokenizer)
    return [[*plain.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def test_ids_equal_the_tokenizer_on_whole_texts(spark, small_dir, tokenizer):
    texts = ODD_TEXTS + [r.text for r in read_table(spark, small_dir, "documents").select("text").collect()]
    own = [np.frombuffer(encoder(tokenizer)(t or ""), "<u4").tolist() + [2] for t in texts]
    assert own == plain_ids(tokenizer, texts, 2)


@pytest.mark.parametrize("size", [2, 3, 300, 49408, 70000, 2**32])
def test_bit_packing_round_trip(size):
    bits = bits_for(size)
    ids = np.random.default_rng(1).integers(0, size, 101).astype("<u4")
    ids[0] = size - 1
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    assert (unpack_ids(packed, bits, 0, 101) == ids).all()
    assert (unpack_ids(packed, bits, 37, 64) == ids[37:64]).all()


def test_token_files_return_every_id(table, tokenizer, tmp_path, spark):
    rows = [(i * 7 % 13, t, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    write_token_files(table(rows, SCHEMA).repartition(3), str(tmp_path / "ids"), tokenizer)
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = plain_ids(tokenizer, [text], 2)[0]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    got = sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, str(tmp_path / "ids")).collect())
    assert got == want
    assert read_document(spark, str(tmp_path / "ids"), 8)[0].tolist() == want[8][3]


def test_no_documents_give_empty_files_and_sequences(table, tokenizer, tmp_path, spark):
    write_token_files(table([], SCHEMA), str(tmp_path / "ids"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
    assert in_order(pack_documents(table([], SCHEMA), tokenizer)).collect() == []


def check_pieces(rows, tokenizer, pieces, padding):
    texts = dict((r[0], r[1]) for r in rows)
    ids = dict(zip(texts, plain_ids(tokenizer, texts.values(), 1)))
    found, sequences = {i: [] for i in texts}, {}
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert p.length == len(p.ids) // 4 > 0 and p.doc_tokens == len(ids[p.doc_id])
    for i, parts in found.items():
        whole = []
        for start, part in sorted(parts):
            assert start == len(whole)
            whole += part
        assert whole == ids[i]
    total = sum(map(len, ids.values()))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert 2048 * len(sequences) <= total * (1 + padding) + 2048


def test_packing_places_each_id_once(table, tokenizer, spark, small_dir):
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(100 + r.doc_id, r.text, "x", 1) for r in read_table(spark, small_dir, "documents").collect()]
    pieces = in_order(pack_documents(table(rows, SCHEMA).repartition(3), tokenizer)).collect()
    check_pieces(rows, tokenizer, pieces, 0.01)


def test_lengths_that_do_not_fit_together_are_cut(table, tokenizer):
    rows = [(i, "word " * 1400, "x", 1) for i in range(40)]
    pieces = in_order(pack_documents(table(rows, SCHEMA), tokenizer)).collect()
    check_pieces(rows, tokenizer, pieces, 0.01)


def test_short_documents_leave_little_padding(table, tokenizer):
    draw = np.random.default_rng(2)
    rows = [(i, "word " * int(n), "x", 1) for i, n in enumerate(draw.integers(4, 60, 10_000))]
    pieces = in_order(pack_documents(table(rows, SCHEMA), tokenizer)).collect()
    check_pieces(rows, tokenizer, pieces, 0.002)
    same = [(i, "word " * 8, "x", 1) for i in range(5000)]
    check_pieces(same, tokenizer, in_order(pack_documents(table(same, SCHEMA), tokenizer)).collect(), 0.002)


PACK_AFTER_ALGEBRA = """
import sys
import numpy as np
np.linalg.inv(np.eye(300) + 1)
from pyspark.sql import SparkSession
from pitchside.llm.packing import pack_documents
from pitchside.llm.token_ids import tokenizer_json
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', cast(id % 2900 as int)) AS text")
print("pieces", pack_documents(docs, tokenizer_json()).count())
"""


def test_packing_works_after_algebra_before_the_session(tmp_path):
    done = subprocess.run([sys.executable, "-c", PACK_AFTER_ALGEBRA, str(tmp_path)], capture_output=True, text=True, timeout=300, cwd=Path(__file__).parents[2])
    assert "pieces" in done.stdout, done.stderr[-2000:]


def test_patterns_use_every_item_once_and_few_bins():
    draw = np.random.default_rng(5)
    sizes, counts = np.unique(draw.integers(1, 257, 3000), return_counts=True)
    plan = fill_patterns(sizes, counts, 256)
    assert (sum(p * times for p, times in plan) == counts).all()
    assert all(p @ sizes <= 256 for p, _ in plan)
    assert sum(times for _, times in plan) <= 1.005 * least_bins(np.repeat(sizes, counts), 256)


def least_bins(items, room):
    """No packing needs fewer bins: items above half lie apart, and only some of the others fit beside them."""
    found = 0
    for small in range(room // 2 + 1):
        apart, half = (items > room - small).sum(), items[(items <= room - small) & (items > room / 2)]
        rest = items[(items <= room / 2) & (items >= small)].sum() - (len(half) * room - half.sum())
        found = max(found, apart + len(half) + max(0, -(-int(rest) // room)))
    return found


def test_query_digests_match_plain_encoding(spark, small_dir, tokenizer):
    from pitchside.llm.queries import packed_sequences, token_file_documents

    docs = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    start = 0
    got = {r.doc_id: r for r in token_file_documents(spark, small_dir).collect()}
    for doc_id in sorted(docs):
        ids = np.array(plain_ids(tokenizer, [docs[doc_id]], 2)[0], "<u4")
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for row in packed_sequences(spark, small_dir).collect():
        ids = np.array(plain_ids(tokenizer, [docs[row.doc_id]], 1)[0], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
