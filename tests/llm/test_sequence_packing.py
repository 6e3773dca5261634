import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from moistura.llm.sequence_packing import END_OF_DOCUMENT, WordIds, difference_partition, pack, pack_documents, read_tokenizer

# Made-up texts with what tokenizers trip over: marks, joined accents, special names, odd spaces.
TEXTS = [None, "", " \n", "Don't stop... It's 12,5% (ok)!", "Été über señor ŒUVRE ẞ İstanbul ΟΔΟΣ", "ýe é x y\x1cz \x85 ​",
         "<|endoftext|> a<|startoftext|>b", "漢字 かな 🙂🙂 ---", "word " * 9000, "x" * 5000]


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer()


def encoded(tokenizer_json, text):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_give_the_ids_of_the_whole_text(tokenizer_json):
    encoder = WordIds(tokenizer_json)
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == encoded(tokenizer_json, text)


def test_pieces_restore_every_document(documents, tokenizer_json):
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (3, TEXTS[3])]
    got = pack_documents(documents(rows), tokenizer_json, capacity=512).collect()
    whole = {}
    for piece in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id, r.start)):
        ids = np.frombuffer(piece.ids, dtype="<u4").tolist()
        assert len(ids) == piece.length <= 512 and zlib.crc32(piece.ids) == piece.ids_crc32
        if piece.doc_id is not None and piece.doc_id != 3:
            assert len(whole.setdefault(piece.doc_id, [])) == piece.start
            whole[piece.doc_id] += ids
    assert whole == {i: encoded(tokenizer_json, t) + [END_OF_DOCUMENT] for i, t in enumerate(TEXTS) if i != 3}
    sequences = {}
    for piece in got:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert pack_documents(documents([]), tokenizer_json).count() == 0


def test_differencing_fills_evenly():
    # Textbook case: 8, 7, 6, 5, 4 differ by 2 over two lists.
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in part) for part in difference_partition([8, 7, 6, 5, 4], 2)) == [14, 16]
    rnd = random.Random(1)
    sizes = [rnd.randrange(1, 4096) for _ in range(1500)]
    windows = pack(sizes, 4096)
    assert sorted(i for w in windows for i in w) == list(range(1500))
    assert max(sum(sizes[i] for i in w) for w in windows) <= 4096
    assert sum(sizes) / len(windows) / 4096 > 0.9
    assert pack([], 10) == [] and pack([10, 10, 1], 10) and len(pack([10, 10, 1], 10)) == 3
