"""Token counts and ids against the tokenizers library on whole texts."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ferry.llm.token_counts import token_counts
from ferry.llm.tokens import WordEncoder

#: Made-up texts: special strings, contractions, combining marks, final sigma, odd white space.
ODD = [None, "", " \n", "It's John's, we'LL see 'stop 12345 3.14", "a<|endoftext|>b <|startoftext|>", "<|endoftext|", "ÀÉÎ ß ÿ µ ª² ½",
       "é ́ a b c\x85d\x1cf", "ΌΣΟΣ ΣΑΣ İI ǅ", "日本語 текст \U0001F600\U0001F468‍\U0001F469", "x" * 5000 + " tail",
       "foo­bar \x00 \x07", "don''t ''s --- ...!!! $$$a%%%", "the the the", "ﬁ K Å 가"]


def whole(path, texts):
    t = Tokenizer.from_file(path)
    return [t.encode(x or "", add_special_tokens=False).ids for x in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name, data_dir):
    import pyarrow.parquet as pq
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD + pq.read_table(f"{data_dir}/sf0.001/documents.parquet").column("text").to_pylist()[:120]
    e = WordEncoder(path, remember=3000)
    assert e.apart == (name == "word_bpe_49k.json")
    want = whole(path, texts)
    for a in range(0, len(texts), 7):
        ids, edges = e.encode(pa.array(texts[a:a + 7], pa.string()))
        assert [ids[x:y].tolist() for x, y in zip(edges, edges[1:])] == want[a:a + 7]
        assert e.count(pa.array(texts[a:a + 7], pa.string())).tolist() == [len(x) for x in want[a:a + 7]]


def test_counts_per_row(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD + ODD)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts(docs, path, 5).collect()}
    for i, (t, ids) in enumerate(zip(ODD + ODD, whole(path, ODD + ODD))):
        assert tuple(got[i]) == (i, len((t or "").encode()), len(ids), len(ids) > 5)
    assert token_counts(docs.limit(0), path, 5).collect() == []
