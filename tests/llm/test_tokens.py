"""Token files and byte-level BPE against the tokenizer libraries run on whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import byte_bpe, token_files

ODD = ["a  b   c ", "x. y.. z..  \n\n w", "don't, stop' 's", "é, ≠ a.̸ b", " lead", "\n\na   b ", "", None, "<|endoftext|> hi", "a\x01b. c", "12,5. 7", "日本 🙂🙂", "word " * 3000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabets = ["ab ", "aab. ", "éü日本 ", "🙂a \n", "thein ", "0123 .", "  a\n\t", "!*. '", "s'tre ", "ABc,  "]
    return ODD + ["".join(rng.choice(a) for _ in range(rng.randint(1, 60))) for a in alphabets * 20]


def test_token_files_hold_the_ids_of_whole_texts(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(3 * i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, part string").repartition(4)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, 2)
    found = {r.doc_id: tuple(r)[1:] for r in token_files.token_digests(token_files.read_token_files(spark, str(tmp_path / "ids"))).collect()}
    start = 0
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_byte_bpe_equals_tiktoken_and_decodes(spark, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect():
        assert row.token_ids == reference.encode_ordinary(row.text or ""), row.text
        assert bytes(row.decoded) == (row.text or "").encode()


def test_ids_of_a_split_character_share_its_offsets():
    bpe = byte_bpe.byte_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids, _ = bpe.encode(pa.array(["a🙂b"]))
    spans = bpe.character_offsets(ids).tolist()
    assert spans[0] == [0, 1] and spans[-1] == [2, 3] and all(s == [1, 2] for s in spans[1:-1])
