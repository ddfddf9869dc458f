"""Token files against encoding whole texts."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from vaultline.llm import queries, token_files


def test_ids_equal_those_of_whole_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 50)  # tasks forget words on the way
    monkeypatch.setattr(token_files, "SAMPLED_DOCUMENTS", 100)
    rng = random.Random(8)
    words = ["the", "The", "naïve", "x-1", "don't", "名前", "Straße", "42", "<|endoftext|>", "é"] + [f"w{i}q" for i in range(200)]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "long " * 50_000), (1004, "a" * 100_000)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got, start = {r.doc_id: r for r in queries.tokenize_documents(spark, str(tmp_path)).collect()}, 0
    assert len(got) == len(rows)
    for i, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())), i
        start += len(ids)


def test_no_documents_give_no_tokens(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.tokenize_documents(spark, str(tmp_path)).count() == 0
