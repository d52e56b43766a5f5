import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardledger.llm import bpe_stream, tokens

PATH = tokens.default_path("byte_bpe_50k.json")
EXACT = Tokenizer.from_file(PATH)
ODD_TEXTS = [
    "", " ", "\n\n", "It's  a test's I'LL\n\n end ", "½ ²x a_b__c 'tis ''s", "\x00b \x1c!\x1c z", "漢字 ΑΣ İstanbul  \xa0  x  y",
    "<|endoftext|> is <|endoftext|><|endo", "unbroken" * 9000, "-" * 300 + "=", "漢字" * 40000, " " * 100000 + "x", "é" * 70000,
]


def ids_of(transducer, text):
    return np.frombuffer(b"".join(transducer.encode(text)), "<u4").tolist()


def test_ids_and_text_equal_the_tokenizers_library():
    random_ = random.Random(1)
    made = ["".join(random_.choice("etaoin shrdlu'- \n.1é") for _ in range(300)) for _ in range(100)]
    made += ["".join(chr(random_.choice([random_.randint(1, 0xD7FF), random_.randint(32, 126)])) for _ in range(60)) for _ in range(100)]
    transducer = bpe_stream.load(PATH)
    for text in ODD_TEXTS + made:
        ids = EXACT.encode(text, add_special_tokens=False).ids
        assert ids_of(transducer, text) == ids
        assert "".join(transducer.decode(transducer.encode(text))) == EXACT.decode(ids, skip_special_tokens=False)


def test_tokens_before_the_lookahead_never_change():
    random_ = random.Random(2)
    transducer = bpe_stream.load(PATH)
    for _ in range(30):
        text = "".join(random_.choice("etaoinshrdlu-=") for _ in range(1200)).encode()
        sizes = [random_.randint(1, 400) for _ in range(6)]
        blocks = [text[sum(sizes[:k]) : sum(sizes[: k + 1])] for k in range(6)] + [text[sum(sizes) :]]
        assert list(transducer.merge(blocks)) == list(transducer.merge([text]))


def test_broken_bytes_decode_as_in_the_library():
    random_ = random.Random(3)
    for _ in range(100):
        ids = [random_.randrange(50257) for _ in range(40)]
        runs = [np.array([i], "<u4").tobytes() for i in ids]
        assert "".join(bpe_stream.load(PATH).decode(runs)) == EXACT.decode(ids, skip_special_tokens=False)


def test_documents_come_in_blocks(spark, documents, monkeypatch):
    rows = [(1, "a long text " * 60_000), (2, None), (2, ""), (None, "no id"), (3, "word")]
    encoded = bpe_stream.encode_texts(documents(rows).coalesce(1), PATH)
    blocks = encoded.collect()
    assert len({b.block for b in blocks if b.doc_id == 1}) > 1
    assert [b.ends for b in blocks if b.doc_id != 1] == [True] * 4
    texts = {}
    for r in bpe_stream.decode_ids(encoded, PATH).collect():
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    assert texts == {1: rows[0][1], 2: "", None: "no id", 3: "word"}
    assert bpe_stream.encode_texts(documents([]), PATH).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        bpe_stream.Transducer(tokens.default_path("word_bpe_49k.json"))
