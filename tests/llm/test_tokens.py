import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardledger.llm import packing, token_codes, tokens

ODD_TEXTS = [
    None, "", " ", "\n\n", "It's  a test's I'LL\n\n end ", "½ ²x a_b__c _x_ 'tis ''s", "x y \x00b \x1c", "漢字 ΑΣ İstanbul é",
    "<|endoftext|> is text", "word " * 9000, "unbroken" * 900,
]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers_library(name, special_as_text):
    path = tokens.default_path(name)
    exact = Tokenizer.from_file(path)
    if special_as_text:
        exact.encode_special_tokens = True
    for text in ODD_TEXTS:
        assert tokens.load(path, special_as_text).encode(text).tolist() == exact.encode(text or "", add_special_tokens=False).ids


def test_codes_round_trip_and_direct_access():
    random_ = np.random.default_rng(0)
    for size in (0, 1, 7, 8, 511, 512, 513, 3000):
        ids = (random_.integers(0, 1 << 32, size) >> random_.integers(0, 32, size)).astype("<u4")
        levels = token_codes.encode_levels(ids)
        assert np.array_equal(token_codes.decode_levels(levels), ids)
        assert [token_codes.token_at(levels, i) for i in range(0, size, 37)] == ids[::37].tolist()
    with pytest.raises(IndexError):
        token_codes.token_at(token_codes.encode_levels(np.zeros(3)), 3)


def test_token_files_in_doc_id_order(spark, documents, tmp_path):
    path = tokens.default_path("byte_bpe_50k.json")
    rows = [(90 - i, text) for i, text in enumerate(ODD_TEXTS)] + [(90, None)]
    token_codes.write_token_codes(documents(rows), str(tmp_path / "codes"), path)
    found = token_codes.read_token_codes(spark, str(tmp_path / "codes")).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*tokens.load(path).encode(text), 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert token_codes.decode_levels([level.asDict() for level in row.levels]).tolist() == ids
        start += len(ids)
    token_codes.write_token_codes(documents([]), str(tmp_path / "none"), path)
    assert token_codes.read_token_codes(spark, str(tmp_path / "none")).count() == 0


def test_packing_keeps_every_token_once(spark, documents):
    path = tokens.default_path("word_bpe_49k.json")
    words = ["apple pear plum", "iron steel zinc", "river lake sea"]
    rows = [(n, f"{words[n % 3]} {n} " * (1 + n * 3)) for n in range(60)] + [(70, None), (71, ""), (5, "again"), (None, "no id")]
    pieces = packing.pack_with_neighbours(documents(rows), path, end_id=2, window=256, shard_tokens=20_000).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        texts[p.doc_id, p.doc_tokens].append(p)
    for own in sequences.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end and len(p.ids) == 4 * p.length
            end += p.length
        assert end & (end - 1) == 0 and end <= 256
    for doc_id, text in rows:
        ids = np.append(tokens.load(path).encode(text), 2).astype("<u4")
        own = sorted(texts[doc_id, len(ids)], key=lambda p: p.start)
        assert zlib.crc32(b"".join(p.ids for p in own)) == zlib.crc32(ids.tobytes())
    assert packing.pack_with_neighbours(documents([]), path, end_id=2).count() == 0


def test_neighbours_share_the_seeds_terms():
    texts = [np.array(t, np.uint32) for t in ([1, 2, 3], [7, 8, 9], [1, 2, 4], [7, 8, 5], [1, 3, 3])]
    shard = packing._Shard(list(enumerate(texts)), np.ones(10, np.float32), 3.0)
    shard.unused[0] = False
    assert set(shard.neighbours(0)[:2].tolist()) == {2, 4}


