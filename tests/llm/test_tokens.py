"""Token counts and packing against the tokenizer library on whole texts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from macropanel.llm.packing import pack_documents
from macropanel.llm.token_counts import count_tokens, tokenizer_path

# Texts made up for the test: special strings, odd spaces, accents, long runs.
ODD = [None, "", " ", "\n\t ", "Hello  world, it's 2024!", "a<|endoftext|>b <|startoftext|>", " café é x\x1cy",
       "ΣΑΣ İstanbul", "x" * 70_000, "one two three\r\n" * 9_000, "\U0001f600\U0001f600 ok", "don't WE'LL", "Hello  world, it's 2024!"]


def test_counts_equal_the_library(documents):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    got = {r.doc_id: r for r in count_tokens(documents(ODD)).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 2048), i


def test_counts_of_an_empty_table(documents):
    assert count_tokens(documents(["x"]).limit(0)).count() == 0


def test_packing_holds_every_id_once_in_full_sequences(documents):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = [*ODD, *(f"text number {i} " * (i * 7 % 90) for i in range(300))]
    rows = pack_documents(documents(texts)).collect()
    per_doc, per_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        per_doc[r.doc_id].append(r)
        per_sequence[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length > 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(per_doc[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for pieces in per_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(p.length for p in pieces)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert total == pieces[0].window <= 1024 and total & (total - 1) == 0


def test_packing_an_empty_table(documents):
    assert pack_documents(documents(["x"]).limit(0)).count() == 0
