from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from bandscope.llm.packing import balance, difference, encoder, pack


def test_differencing_balances_a_known_case():
    window = difference(np.array([8, 7, 6, 5, 4]), 2)
    loads = sorted(np.bincount(window, weights=[8, 7, 6, 5, 4]))
    assert loads == [14, 16]  # the method's own answer, not the optimum of 15


def test_windows_rise_until_none_is_over_capacity():
    window = balance(np.array([6, 6, 6]), 10)
    assert len(set(window.tolist())) == 3


def test_encoder_gives_the_tokenizers_library_ids(tokenizer_json):
    library, encode = Tokenizer.from_str(tokenizer_json), encoder(tokenizer_json)
    for text in ["", "a  b", "  x\n y \n\n z  ", "é ñ\tß 12'll don't", "a \x1c b", "<|endoftext|> in text", "日本 語 🙂"]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_rebuild_every_document_and_fill_sequences_without_gaps(make_docs, odd_rows, tokenizer_json):
    rows = pack(make_docs(odd_rows).repartition(2), tokenizer_json, capacity=256).collect()
    library = Tokenizer.from_str(tokenizer_json)
    expected = sorted([*library.encode(t or "", add_special_tokens=False).ids, 1] for _, t in odd_rows)
    docs, open_docs = [], defaultdict(list)
    sequences = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        open_docs[r.doc_id].append((r.start, r.doc_tokens, ids.tolist()))
    for doc_id, pieces in open_docs.items():
        copies = 2 if doc_id == 7 else 1
        whole = sorted(pieces)
        for k in range(copies):
            docs.append([i for piece in whole[k::copies] for i in piece[2]])
        assert sum(len(p[2]) for p in pieces) == copies * pieces[0][1]
    assert sorted(docs) == expected
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_little_padding(make_docs, tokenizer_json):
    docs = make_docs([(i, "some words of text " * (1 + i * 37 % 400)) for i in range(900)]).coalesce(1)
    rows = pack(docs, tokenizer_json).select("sequence_id", "length").collect()
    used, sequences = sum(r.length for r in rows), len({r.sequence_id for r in rows})
    assert used >= 0.97 * 2048 * sequences


def test_empty_table(make_docs, tokenizer_json):
    assert pack(make_docs([]), tokenizer_json).count() == 0
