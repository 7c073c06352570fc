"""Token files give back the library's ids, in order."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from ferry.llm import token_files as tf
from ferry.plans.workspace import run_dir


def test_numbers_round_trip():
    r = np.random.default_rng(1)
    lists = [np.zeros(0, np.uint32), *(r.integers(0, 1 << b, n, dtype=np.uint64).astype(np.uint32) for b in (3, 9, 17, 25, 32) for n in (1, 4, 7, 500))]
    edges = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    control, ce, data, de = tf.encode_numbers(np.concatenate(lists), edges)
    for k, x in enumerate(lists):
        assert np.array_equal(tf.decode_numbers(control[ce[k]:ce[k + 1]].tobytes(), data[de[k]:de[k + 1]].tobytes(), len(x)), x)


def test_files_hold_every_text(spark, data_dir):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id", "text", "1 as part", "2 as ids").unionByName(
        spark.createDataFrame([(-5, None, 1, 2), (-4, "", 1, 2), (10**12, "a " * 50_000, 1, 2)], "doc_id long, text string, part int, ids int")).repartition(5)
    path = run_dir(spark, "token-files-test")
    tf.write_token_files(docs, name, path, 2, part_tokens=20_000)
    got = {r.document: r for r in tf.read_token_ids(spark, path).collect()}
    sums = {r.document: r for r in tf.token_file_sums(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(name), 0
    rows = sorted(docs.select("doc_id", "text").collect())
    assert len(rows) == len(got) == len(sums)
    for i, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].token_ids) == (start, len(want), want)
        assert (sums[i].start, sums[i].ids_crc32) == (start, zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    files = [r.document for r in spark.read.parquet(f"{path}/tokens").orderBy("part", "before").collect()]
    assert files == sorted(files)


def test_empty_table(spark):
    path = run_dir(spark, "token-files-test")
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, 2)
    assert tf.read_token_ids(spark, path).collect() == []
