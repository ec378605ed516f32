"""Token alignment against a plain version that encodes whole texts, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kestrel.llm import token_alignment

FILES = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL = (FILES / "byte_bpe_50k.json").read_text(encoding="utf-8")
PIECES = (FILES / "piece_bpe_32k.model").read_bytes()

# Made up for the test: blanks of all kinds, names of special tokens, scripts without blanks, and a blank mark.
ODD = ["", None, " ", "   ", "a", "a  b   c ", " lead", "tab\t x\n\n y   z", "it's  'tis <|endoftext|> </s><unk>", "漢字かな交じり文 😀👩‍👩‍👧 x",
       "mark ▁ here", "nul\x00 byte", "ﬁne ½ Å", "a" * 300, "word " * 4000 + "x" * 3000, "\r\n \r\n", "é é"]


@pytest.fixture(scope="module")
def encoders():
    a = Tokenizer.from_str(BYTE_LEVEL)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_proto=PIECES)


def plain_groups(encoders, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups from encoding the whole text at once; none if it is not given back."""
    if not text:
        return []
    a, b = encoders
    letters = token_alignment.byte_letters()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    ends = []
    for side in (a_bytes, b_bytes):
        at, places = 0, {0: 0}
        for i, token in enumerate(side, 1):
            at += len(token)
            places[at] = i
        ends.append(places)
    cuts = sorted(ends[0].keys() & ends[1].keys())
    return [(a_ids[ends[0][s]:ends[0][e]], b_ids[ends[1][s]:ends[1][e]]) for s, e in zip(cuts, cuts[1:])]


def test_measures_match_whole_text_encoding(spark, encoders):
    random.seed(4)
    mixed = ["".join(random.choices(["a", "B", " ", "  ", "\n", "'s", "12", "é", "漢", "!", "ing", "\t"], k=random.randrange(40))) for _ in range(300)]
    texts = [*ODD, *mixed, *["the same text"] * 50]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_links int")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align(docs, BYTE_LEVEL, PIECES).collect()}
    groups = [plain_groups(encoders, t) for t in texts]
    links = [[(x, y) for a, b in of for x in a for y in b] for of in groups]
    held = Counter(pair for of in links for pair in set(of))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    assert set(got) == set(range(len(texts)))
    for i, of in enumerate(groups):
        printed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in of)
        assert got[i] == (
            sum(len(a) for a, _ in of), sum(len(b) for _, b in of), len(of), len(links[i]), sum(held[p] == best[p[0]] for p in links[i]),
            sum(held[p] for p in links[i]), hashlib.sha256(printed.encode()).hexdigest() if of else ""), texts[i]
    assert got[ODD.index("mark ▁ here")][0] == 0 and got[ODD.index("nul\x00 byte")][0] > 0


def test_nothing_to_align(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(none, BYTE_LEVEL, PIECES).collect() == []
    blank = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [tuple(r) for r in token_alignment.align(blank, BYTE_LEVEL, PIECES).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
