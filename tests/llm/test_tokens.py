"""Token files and packing: ids against the tokenizer itself, whole round trips, bounds against a full search."""

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratewise.llm import pack
from ratewise.llm.pack import best_fit_decreasing, cut_documents, lower_bound, pack_pieces, packed_documents
from ratewise.llm.token_files import read_tokens, token_file_index, write_tokens
from ratewise.llm.tokens import Encoder, read_definition, tokenizer_path
from tests.conftest import data_dir

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
#: Texts made up for the test.
TEXTS = ["", None, " ", "\n\n", "a", "Don't  stop\t now.\n", "no break  here", "x <|endoftext|> y<|startoftext|>",
         "é" * 3000, "wörd " * 4000, "tab\x1d  sep", "  lead and trail  ", "日本語のテキスト 。", "a　 b", "I'LL we've"]


def ids(name, texts):
    own = Tokenizer.from_file(tokenizer_path(name))
    return [e.ids for e in own.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_the_tokenizer(spark, name):
    texts = TEXTS + [r.text for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).collect()]
    encoder = Encoder(read_definition(tokenizer_path(name)))
    for _ in range(2):  # the second time from memory
        got = encoder.encode([t or "" for t in texts])
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == ids(name, texts)


def expected_places(rows, end_id, name):
    start, out = 0, {}
    for (doc, _), own in zip(rows, ids(name, [t for _, t in rows])):
        out[doc] = (start, len(own) + 1, crc([*own, end_id]))
        start += len(own) + 1
    return out


def test_token_files_of_odd_texts(spark, tmp_path):
    rows = [(k * 7 - 20, t) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(5)
    parts = write_tokens(docs, str(tmp_path / "files"), tokenizer_path(FILES[1]), 1)
    got = read_tokens(spark, str(tmp_path / "files"), parts).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == expected_places(rows, 1, FILES[1])
    assert [r["base"] for r in parts] == [0, *itertools.accumulate(r["tokens"] for r in parts)][:-1]
    none = write_tokens(docs.limit(0), str(tmp_path / "none"), tokenizer_path(FILES[1]), 1)
    assert none == [] and read_tokens(spark, str(tmp_path / "none"), none).count() == 0


def test_token_files_of_the_table(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).orderBy("doc_id").collect()
    got = token_file_index(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(docs)
    assert ({r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got}
            == expected_places([(r.doc_id, r.text) for r in docs], 1, FILES[1]))


def check_packing(rows, documents):
    """Pieces give back every document, sequences have no gap or overlap, and only long documents are cut."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for (doc, _), own in zip(documents, ids(FILES[0], [t for _, t in documents])):
        own, at = [*own, 2], 0
        for k, r in enumerate(sorted(pieces.pop(doc), key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, crc(own[at:at + r.length]))
            assert k == 0 or r.length == 1024
            at += r.length
        assert at == len(own)
    assert not pieces
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    return len(sequences), sum(r.length for r in rows)


def test_packing_of_the_table(spark):
    docs = [(r.doc_id, r.text) for r in
            spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).collect()]
    made, tokens = check_packing(packed_documents(spark, data_dir("sf0.01")).collect(), docs)
    assert made <= 1.005 * tokens / 1024


def test_partitions_with_gaps_exchange_documents(spark, monkeypatch):
    monkeypatch.setattr(pack, "PIECES_PER_PARTITION", 40)
    docs = [(k, "word " * (k * 37 % 700 + 1)) for k in range(400)] + [(-1, None), (-2, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = pack_pieces(cut_documents(frame, tokenizer_path(FILES[0]))).collect()
    made, tokens = check_packing(rows, docs)
    monkeypatch.setattr(pack, "ROUNDS", 1)
    alone, _ = check_packing(pack_pieces(cut_documents(frame, tokenizer_path(FILES[0]))).collect(), docs)
    assert tokens / 1024 <= made < alone
    assert pack_pieces(cut_documents(frame.limit(0), tokenizer_path(FILES[0]))).count() == 0


def least_bins(lengths, capacity):
    """The true optimum by trying every placement."""
    best = len(lengths)

    def place(k, room):
        nonlocal best
        if len(room) >= best:
            return
        if k == len(lengths):
            best = len(room)
            return
        for i in {r: i for i, r in enumerate(room) if r >= lengths[k]}.values():
            place(k + 1, [r - lengths[k] * (i == j) for j, r in enumerate(room)])
        place(k + 1, [*room, capacity - lengths[k]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_optimum():
    rng = np.random.default_rng(3)
    exact = 0
    for _ in range(150):
        lengths = np.sort(rng.integers(1, 31, rng.integers(1, 9)))[::-1]
        optimum, bound = least_bins(lengths.tolist(), 30), lower_bound(lengths, 30)
        bins, offsets = best_fit_decreasing(lengths, 30)
        assert bound <= optimum <= bins.max() + 1
        assert np.bincount(bins, lengths).max() <= 30
        exact += bound == optimum
    assert exact > 120
