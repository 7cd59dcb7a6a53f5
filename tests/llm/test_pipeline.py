from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline
from corpus_rows import DOCUMENTS, empty, odd_documents, sentence

from spark_marts.llm.storage import written


def documents(spark):
    rows = [(i, "\n".join(sentence(i * 9 + k, 40) for k in range(3)), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "s0", 0) for i in range(5)]  # exact copies
    rows += [(200 + i, "spam " * 50, "en", "s1", 0) for i in range(5)]
    return rows, spark.createDataFrame(rows, DOCUMENTS)


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    rows, df = documents(spark)
    spark.createDataFrame([(1, rows[7][1]), (2, "not in any document " * 5)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(pipeline.STAGES)
    good = written(stages["quality rules"](spark, df, str(tmp_path)), "t")
    assert set(ids(good)) == {*range(60), *range(100, 105)}
    single = written(stages["near-duplicates"](spark, good, str(tmp_path)), "t")
    assert ids(single) == Counter(range(60))
    clean = written(stages["benchmark leaks"](spark, single, str(tmp_path)), "t")
    assert ids(clean) == Counter(set(range(60)) - {7})
    mixed = written(stages["source mix"](spark, clean, str(tmp_path)), "t")
    assert set(ids(mixed)) <= set(ids(clean)) and max(ids(mixed).values()) <= 3
    assert abs(mixed.count() - clean.count()) <= 3
    final = stages["shards"](spark, mixed, str(tmp_path))
    assert final.columns == [*df.columns, "shard", "slot"] and final.count() == mixed.count()
    assert all(s.columns == df.columns for s in (good, single, clean, mixed))


def test_whole_run(spark, tmp_path):
    _, df = documents(spark)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert set(ids(pipeline.run(spark, str(tmp_path)))) <= set(range(60))


def test_odd_rows_pass_every_stage(spark, tmp_path):
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    df = odd_documents(spark, "key")
    for name, stage in pipeline.STAGES:
        out = stage(spark, df, str(tmp_path))
        assert out.columns[: len(df.columns)] == df.columns, name
        kept = ids(out)
        assert kept[5] <= (1 if name == "near-duplicates" else 6), name
        assert stage(spark, empty(df), str(tmp_path)).count() == 0, name
