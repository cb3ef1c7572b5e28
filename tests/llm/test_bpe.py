import os
import random

import pytest

from fitspark.llm import bpe

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD = [
    None, "", " \n\t ", "Hello, WORLD!! don't 're 12.5", "ΟΔΟΣ Σας", "İzmir İ. DİĞER,", "a\x1cb \x1d c\x85d\xa0e",
    "<|endoftext|>x <|start<|startoftext|>|>", "é ́e", "日本語 テキスト 한국어", "\x00", "👩‍👩‍👧 ﻿​", "ab" * 3000,
    "aaaaaaaaaaaaaaaaaaaaaaa " * 3,
]


def texts():
    rng = random.Random(5)
    alphabet = "aabcdeethinorst .,'<|>EÉßΣİ̇　1\x1f"
    return ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(500)]


def test_ids_and_decoded_texts_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    rows = [*enumerate(texts()), (3, ODD[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    got = bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER).collect()
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, got)) == sorted(want)


def test_decoding_skips_unknown_ids_and_nulls(spark):
    rows = spark.createDataFrame([(1, [320, 10**6, None, 321]), (2, None), (3, [])], "id long, ids array<int>")
    assert [r.text for r in bpe.decode(rows, TOKENIZER).orderBy("id").collect()] == ["a</w> b</w>", "", ""]
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            bpe.Codec(file.read())
