import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, prose
from vaultscope.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_of_words_are_the_ids_of_the_text(tokenizer):
    words = packing.WordIds(tokenizer, most=50)
    odd = ["", None, "  a\n\nB\tc ", "it's O'Neil's 1234 ½", "é ́x A b c \x1cd", "日本語 🙂🙂!?", "ÀÉß ŉx ÇA, ªº. İx ǅ", "ΣΑΣ İ"]
    for text in [*odd, prose(3, 3000), "x" * 5000]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(packing.encode(text, words, 1), "<u4").tolist() == ids


def test_combining_marks_join_their_letters(tokenizer):
    pick, words = np.random.default_rng(4), packing.WordIds(tokenizer)
    letters = [chr(c) for c in (*range(65, 91), *range(97, 123), 32, 46, 0xC5, 0x1F0)]
    marks = [chr(c) for c in range(0x300, 0x370)]
    for _ in range(3000):
        text = "".join(pick.choice(letters if pick.random() < 0.6 else marks) for _ in range(12))
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(packing.encode(text, words, 1), "<u4").tolist() == ids, ascii(text)


def test_sequences_hold_every_piece_without_gaps(spark, tokenizer):
    texts = [prose(s, 5 + 7 * s) for s in range(90)] + ["same words here"] * 70 + [None, "", prose(4, 3000)]
    capacity = 256
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents(spark, texts), path, capacity).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for i, expected in ids.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(p, p * capacity) for p in range(-(-len(expected) // capacity))]
        for r in own:
            part = np.array(expected[r.start : r.start + capacity], "<u4")
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= -(-sum(map(len, ids.values())) // capacity) + 1


def test_two_pieces_replace_the_smallest_where_they_fit_more_tightly():
    free = np.zeros(101, int)
    free[[60, 30, 22, 17]] = 1
    assert packing._fill(free, 100) == {60: 1, 22: 1, 17: 1}


def test_empty_table_has_no_rows(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0
