"""Every corpus job on empty tables, and on odd rows with columns whose names clash with those that jobs make."""

import pytest
from pyspark.sql import functions as F

from classpulse.llm import jobs

JOBS = [
    jobs.near_duplicate_documents, jobs.contaminated_documents, jobs.near_duplicate_embeddings, jobs.licensed_documents, jobs.toxic_documents,
    jobs.packed_documents, jobs.archived_pages, jobs.stored_tokens, jobs.page_texts, jobs.document_quality, jobs.benchmark_matches,
    jobs.personal_data_in_documents,
]
CLASHING = (
    "ids", "length", "part", "turn", "piece", "start", "score", "n", "h", "hash", "digest", "sha1", "items", "label_1", "kept", "component_id",
    "c", "doc", "key", "size", "path", "payload_bytes", "refers_to", "rank", "term", "spans", "clean_text", "at", "block", "cell", "toxic", "quality",
)
LONG = "a plain sentence about rivers and towns " * 20_000
TABLES = {
    "documents": ("doc_id long, text string", [(1, "Some words here."), (1, "Some words here."), (2, None), (3, ""), (4, LONG), (5, LONG), (6, "ok"), (6, "not ok"), (None, "x y")]),
    "benchmark": ("item_id long, text string", [(1, "words here"), (1, "words here"), (2, None), (3, ""), (None, "x")]),
    "embeddings": ("vec_id long, embedding array<float>, label int", [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [1.0, 2.0], None), (3, None, 0), (None, [1.0, 2.0], 0), (4, [2.0, 4.0], 0)]),
    "pages": ("page_id long, url string, html string", [(1, "u", "<p>Hi"), (1, "u", "<p>Hi"), (2, None, None), (3, "u", ""), (None, "u", "<p>Hi"), (4, "u", f"<article><p>{LONG}</p></article>")]),
    "labels": ("doc_id long, quality int, toxic int", [(1, 1, 0), (1, 1, 0), (2, None, None), (None, 1, 1), (6, 0, 1), (9, 1, 1)]),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("odd")
    for name, (schema, rows) in TABLES.items():
        table = spark.createDataFrame(rows, schema).coalesce(2)
        table.write.parquet(f"{root}/plain/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
        # Labels are joined by name, so theirs stay as they are.
        more = [] if name == "labels" else [F.lit("?").alias(c) for c in CLASHING if c not in table.columns]
        table.select("*", *more).write.parquet(f"{root}/clashing/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, folders, job):
    assert job(spark, f"{folders}/empty").count() == 0


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_rows_and_clashing_columns(spark, folders, job):
    plain, clashing = (job(spark, f"{folders}/{kind}") for kind in ("plain", "clashing"))
    assert plain.columns == clashing.columns
    # Equal pieces may change places.
    places = [c for c in plain.columns if c not in ("sequence_id", "offset")]
    got = sorted(map(repr, plain.select(places).collect()))
    assert got == sorted(map(repr, clashing.select(places).collect()))
    per_row = {"doc_id": "documents", "vec_id": "embeddings", "page_id": "pages"}.get(plain.columns[0])
    if per_row and job is not jobs.packed_documents:
        assert len(got) == len(TABLES[per_row][1])
