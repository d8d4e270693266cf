"""The stages from documents to training sequences, on small rows made up for the test."""

import os
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from pitwall.llm import store

WORDS = [f"{a}{b}" for a in "river stone amber lantern harbour meadow copper".split() for b in range(60)]


def passage(rng: random.Random, n: int) -> str:
    return " ".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_take_effect_and_keep_all_columns(spark):
    rng = random.Random(3)
    own = [passage(rng, 10) for _ in range(60)]
    toxic = [k for k in range(60) if k % 5 == 0]
    texts = {k: x + (" You numbskull, you dimwit." if k in toxic else "") for k, x in enumerate(own)}
    shared, item = passage(rng, 6), " ".join(rng.choices(WORDS, k=15))
    texts |= {1: f"{own[1]} {shared}", 2: f"{own[2]} {shared}", 3: f"{own[3]} {item}. {passage(rng, 3)}", 61: own[6], 62: None, 63: ""}
    given = {c: F.lit(c) for c in ("_id", "_text", "removed", "found")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumns(given)
    folder = store.new_folder(spark, "test")
    labels = [(k, int(k in toxic)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store.stored(stage(spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", *given]
        assert docs.select(*given).distinct().collect() == [tuple(given)]
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not left.keys() & {*toxic, 61}
    assert left.keys() >= {k for k in range(60) if k not in toxic}
    assert left[1] == texts[1] and left[2].strip() == own[2]
    assert item not in left[3] and left[3].startswith(own[3][:-1])
    assert all(left[k] == own[k] for k in range(5, 60) if k not in toxic)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == left.keys()
