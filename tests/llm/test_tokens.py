"""Token operators against plain calls of the tokenizers, and round trips through files."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm.bpe_tree import Encoder, decode_ids, encode_texts
from fundlake.llm.token_records import WORD, BadRecord, framed, payload_at, pieces_of, read_records, records_folder, write_records
from fundlake.llm.vocabulary import Pieces, loaded, words_of

PARTS = ["a", "b", "the", " ", "  ", "\n", "'re", "'s", "'", "é", "漢", "1", "23", "!", "<|endoftext|>", "\x1c", "\x85", "aaaa", "    ", "x" * 50,
         " Über", "so", ",", "...\"", "ſ"]


def test_joined_parts_equal_the_whole(byte_bpe):
    encoder, plain = Encoder(byte_bpe, window=8), loaded(byte_bpe)
    for seed in range(2_000):
        pick = random.Random(seed)
        some = pick.sample(PARTS, pick.choice([2, 3, 8, len(PARTS)]))
        text = "".join(pick.choices(some, k=pick.choice([1, 5, 40, 300])))
        want, size = plain.encode(text, add_special_tokens=False).ids, pick.choice([7, 20, 100])
        assert encoder.encode(text).tolist() == want
        cut = [text[i : i + size] for i in range(0, len(text), size)]
        assert encoder.tree([(encoder.encode(x), x) for x in cut]).tolist() == want


def test_words_known_and_new_equal_the_whole(word_bpe):
    pieces, plain = pieces_of(word_bpe, "<u2"), loaded(word_bpe)
    pick = random.Random(1)
    texts = ["".join(pick.choices(PARTS, k=pick.choice([1, 5, 40]))).replace("<|endoftext|>", "") for _ in range(3_000)]
    packed = pieces.encode_all([WORD.findall(text) for text in texts])
    assert [np.frombuffer(x, "<u2").tolist() for x in packed] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_letter_before_a_mark_equals_the_library(word_bpe):
    pieces, plain = pieces_of(word_bpe, "<u2"), loaded(word_bpe)
    words = [f"{before}{chr(i)}{mark}" for i in range(0xC0, 0x250) for before in ("", "K") for mark in (".", "!", "'s")]
    packed = pieces.encode_all([[word] for word in words])
    assert [np.frombuffer(x, "<u2").tolist() for x in packed] == [plain.encode(w, add_special_tokens=False).ids for w in words]


def test_a_repeated_word_is_looked_up_once(word_bpe):
    class Counted(Pieces):
        looked_up = 0

        def __getitem__(self, piece):
            self.looked_up += 1
            return super().__getitem__(piece)

    pieces = Counted(loaded(word_bpe), "<u2", str.isalpha, " ", "</w>", begins=False)
    one = pieces.packed("word")
    assert pieces.encode_all([["word"] * 500, [], ["word"] * 3]) == [one * 500, b"", one * 3]
    assert pieces.looked_up == 1


def test_words_end_at_white_space_only():
    texts = [f"a{chr(i)}b " for i in range(0x3100)]
    for some in (texts, texts[:0x1C] + texts[0x20:]):  # with and without the separators that Arrow takes as white space
        found = words_of(pa.array([t.encode() for t in some])).to_pylist()
        assert [[w for w in words if w] for words in found] == [WORD.findall(t) for t in some]
    assert words_of(pa.array([b"", b"a\xff b"])).to_pylist() == [[""], ["a\ufffd", "b"]]


def test_any_ids_are_decoded(spark, byte_bpe):
    plain, pick = loaded(byte_bpe), random.Random(2)
    rows = [(i, [pick.randrange(plain.get_vocab_size()) for _ in range(i % 30)]) for i in range(500)] + [(None, None)]
    made = decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), byte_bpe).collect()
    assert {r.doc_id: r.text for r in made} == {i: plain.decode(ids or [], skip_special_tokens=False) for i, ids in rows}


@pytest.mark.parametrize("part_chars", [50, 5_000, 10**6])
def test_encoding_and_decoding_whole_texts(odd_docs, byte_bpe, part_chars):
    plain = loaded(byte_bpe)
    made = decode_ids(encode_texts(odd_docs, byte_bpe, part_chars), byte_bpe).collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    want = sorted((plain.encode(t, add_special_tokens=False).ids, t) for t in texts)
    assert sorted((r.ids, r.text) for r in made) == want


def test_no_documents(no_docs, byte_bpe, word_bpe, spark):
    assert encode_texts(no_docs, byte_bpe).count() == 0
    out = records_folder(spark)
    assert read_records(write_records(no_docs, word_bpe, out, 2), out, word_bpe, 2).count() == 0


def test_a_tokenizer_that_changes_the_text_is_refused(odd_docs, word_bpe):
    with pytest.raises(ValueError):
        encode_texts(odd_docs, word_bpe)


def test_records_hold_all_tokens_in_order(odd_docs, word_bpe, spark):
    out = records_folder(spark)
    read = read_records(write_records(odd_docs, word_bpe, out, 2, shards=4), out, word_bpe, 2).collect()
    plain = loaded(word_bpe)
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    read.sort(key=lambda r: r.start)
    assert [r.doc_id for r in read] == [r.doc_id for r in docs]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in read]
    assert sorted(ids) == sorted(plain.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs)
    assert [r.start for r in read] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r.n_tokens for r in read] == list(map(len, ids))


def test_damage_is_noticed():
    data = b"".join(map(framed, (b"first", b"", b"third")))
    assert payload_at(data, 0) == b"first" and payload_at(data, 21) == b"" and payload_at(data, 37) == b"third"
    for at in range(21):  # made-up damage to every byte of the first record
        with pytest.raises(BadRecord):
            payload_at(data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :], 0)
