"""The whole pipeline over texts made up for the test."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from tablemove.llm.mixing import damped_weights, in_mix_order
from tablemove.sources import read_table


def test_the_result_can_be_read_in_the_order_of_the_mix(spark, small, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(1)
    words = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(500)]
    docs = [(i, " ".join(draw.choices(words, k=20)), "a" if i < 900 else "b" if i < 1300 else "c") for i in range(1400)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, small, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = in_mix_order(result.select("source", "mix_slot", "mix_offset")).collect()
    assert len({(r.mix_slot, r.mix_offset) for r in rows}) == len(rows)
    weights = {r.source: r.weight for r in damped_weights(result).collect()}
    left, had, period = Counter(r.source for r in rows), Counter(), sum(weights.values())
    for place, row in enumerate(rows, 1):
        had[row.source] += 1
        # Shares hold for as long as all sources last; a block has 16 documents.
        for source, weight in weights.items():
            assert abs(had[source] - place * weight / period) <= 2 * 16
        if had[row.source] == left[row.source]:
            break
    assert place > 300
