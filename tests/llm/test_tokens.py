"""Token ids, files, packing and counts against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from delaylake.llm.byte_pairs import TextEncoder, default_tokenizer
from delaylake.llm.packing import best_fit, local_search, pack_lengths, pack_pieces, token_pieces
from delaylake.llm.piece_counts import PieceCounter, default_vocabulary, piece_counts, ranked_vocabulary
from delaylake.llm.token_files import TokenFileWriter, read_token_file, token_file_contents, write_token_files

SCHEMA = "doc_id long, text string, start int, path string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = [*"ab'st.,!\n\t  éñ1239漢🙂_-▁", "<|endoftext|>", " 's", " don't", "''s", "\r\n", "tion", " the", "   "]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)] + [None, "", " ", "word " * 3000]


def library_ids(text):
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4")


LIBRARY = Tokenizer.from_file(default_tokenizer())


def test_ids_equal_the_library(texts):
    encoder = TextEncoder(default_tokenizer())
    for text in texts:
        assert encoder.encode(text or "") == library_ids(text)[:-1].tobytes()


def test_texts_encoded_together_keep_their_own_ids(texts):
    batch = pa.array(["cut off", *texts, *texts[:300]])[1:]
    ids, bounds = TextEncoder(default_tokenizer()).encode_all(batch)
    assert len(bounds) == len(batch) + 1
    for text, begin, end in zip(batch.to_pylist(), bounds[:-1], bounds[1:]):
        assert ids[begin:end].tolist() == library_ids(text)[:-1].tolist()
    assert [part.tolist() for part in TextEncoder(default_tokenizer()).encode_all(batch[:0])] == [[], [0]]


def test_files_round_trip_in_document_order(spark, texts, tmp_path):
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    files = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "ids"))
    start = 0
    for row in sorted(token_file_contents(files).collect()):
        ids = library_ids(texts[row.doc_id])
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert files.selectExpr("sum(n_docs)").first()[0] == len(texts)


def test_null_and_repeated_ids_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a", 0, ""), (5, "b", 0, ""), (5, "b", 0, ""), (5, None, 0, "")], SCHEMA)
    back = token_file_contents(write_token_files(docs, str(tmp_path / "odd"))).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in back) == [(0, 2), (5, 1), (5, 2), (5, 2)]
    assert token_file_contents(write_token_files(docs.limit(0), str(tmp_path / "none"))).count() == 0


def test_a_reader_fetches_only_what_it_is_asked_for_and_notices_damage(tmp_path):
    path = str(tmp_path / "one.zst")
    writer = TokenFileWriter(path, 2)
    for key in range(50):
        writer.add(key, np.arange(key + 100))
    writer.close()
    (key, ids), = read_token_file(path, [7])
    assert key == 7 and ids.tolist() == list(range(107))
    data = bytearray(open(path, "rb").read())
    data[writer.frames[0][0] - 1] ^= 1  # deliberate damage in the first document's frame
    open(path, "wb").write(data)
    assert len(list(read_token_file(path, [7]))) == 1
    with pytest.raises(Exception):
        list(read_token_file(path, [0]))


def test_packed_sequences_hold_every_token_once(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], SCHEMA)
    capacity = 64
    rows = pack_pieces(token_pieces(docs, capacity), capacity, group_pieces=400).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc, text in enumerate(texts):
        ids, at = library_ids(text), 0
        for number, row in enumerate(sorted(by_doc[doc], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (number, at)
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            assert row.length == capacity or number == 0
            at += row.length
        assert at == len(ids)
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / capacity + 1


def test_local_search_empties_bins_that_best_fit_leaves():
    rng = random.Random(4)
    saved = 0
    for _ in range(60):
        lengths = [rng.randint(20, 70) for _ in range(60)]
        plain, packed = best_fit(lengths, 100), pack_lengths(lengths, 100)
        assert sorted(i for b in packed for i in b) == list(range(60))
        assert all(sum(lengths[i] for i in b) <= 100 for b in packed)
        assert len(packed) <= len(plain)
        saved += len(plain) - len(packed)
    apart = [[(6, 0), (1, 1)], [(5, 2), (2, 3)], [(3, 4), (3, 5)]]
    assert len(local_search(apart, 10)) == 2
    assert saved >= 0


def test_packing_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 0, ""), (1, "a", 0, ""), (1, "a", 0, "")], SCHEMA)
    assert pack_pieces(token_pieces(docs, 8), 8).count() == 3
    assert pack_pieces(token_pieces(docs.limit(0), 8), 8).count() == 0


def test_piece_counts_equal_a_unigram_tokenizer(spark, texts):
    vocabulary = ranked_vocabulary(default_vocabulary())
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], SCHEMA)
    for row in piece_counts(docs).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)
    assert piece_counts(docs.limit(0)).count() == 0


def test_ties_take_the_longest_last_piece():
    vocabulary = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("▁ab", -3.0)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    for text in ("ab", "aab", "abab b", "ba"):
        assert PieceCounter(vocabulary).count(text) == len(library.encode(text).ids)


def test_the_tokenizer_folder_is_a_setting():
    assert default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
