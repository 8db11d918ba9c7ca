"""The corpus pipeline on documents made for the test, and samples of bounded size."""

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

from classpulse.llm.packing import pack_documents
from classpulse.llm.sampling import hashed_rows, hashed_sample
from classpulse.llm.tokenizing import tokenizer_file


def test_samples_take_few_rows_from_any_number_of_partitions(spark):
    rows = spark.range(100_000, numPartitions=200)
    assert 1000 <= hashed_rows(rows, 1000, "id").count() < 1400
    plain = rows.orderBy("id").selectExpr("id", "xxhash64(id) AS h").orderBy("h").limit(1000).collect()
    assert {r.id for r in hashed_sample(rows, 1000, "id").collect()} == {r.id for r in plain}
    assert hashed_sample(rows.limit(5), 1000, "id").count() == 5


def test_no_benchmark_passage_is_left_in_the_pipeline(spark, scratch, monkeypatch):
    item = " ".join(f"question{k}" for k in range(13))
    text = {k: " ".join(f"word{k}x{j}" for j in range(400)) for k in range(1, 6)}
    docs = [
        (1, f"{text[1]} {item} {text[2]}"), (2, text[3]), (3, item), (4, text[3] + " more"), (5, None), (6, ""), (2, text[4]),
        (7, f"{text[5]} {' '.join(item.split()[:6])} {item} {' '.join(item.split()[6:])} {text[1]}"),
    ]
    table = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars int")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {}

    def packed(spark, docs, source_dir):
        kept.update({(r.doc_id, r.text): r for r in docs.collect()})
        return pack_documents(docs)

    # Without labels the classifiers know nothing, so only the stages behind them are looked at.
    stages = [s for s in corpus_pipeline.STAGES if s[0] in ("near_duplicates", "decontamination")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages, ("packing", packed)])
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {i for i, _ in kept} == {1, 2, 5, 6, 7} and not any("question" in (t or "") for _, t in kept)
    assert all(r.n_chars == len(t or "") for (_, t), r in kept.items())
    ids = Tokenizer.from_file(tokenizer_file()).encode
    assert sum(r.length for r in rows) == sum(len(ids(t or "", add_special_tokens=False).ids) + 1 for _, t in kept)
    assert np.all([r.length <= 2048 for r in rows])
