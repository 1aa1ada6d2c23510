"""Test that every job succeeds and returns the expected row count on tables with null or blank content."""

import pyarrow.parquet as pq
import pytest

from linkpace.llm import jobs
from tests.llm.samples import DOCUMENT_SCHEMA, EMBEDDING_SCHEMA
from tests.support import make_arrow_table

EXPECTED_ROW_COUNTS = {
    jobs.token_digests: 3,
    jobs.embedding_duplicates: 3,
    jobs.repeated_passages: 3,
    jobs.embedding_neighbours: 0,
    jobs.training_mix: 0,
    jobs.document_languages: 3,
    jobs.deduplicated_lines: 3,
    jobs.similar_documents: 3,
    jobs.pseudonymous_documents: 3,
    jobs.url_verdicts: 3,
}


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("blank")
    tables = {
        "documents": (DOCUMENT_SCHEMA, [(0, None, "en"), (1, "", "en"), (2, " \n")]),
        "embeddings": (EMBEDDING_SCHEMA, [(0, None, 1), (20, [], 1), (40, [0.0])]),
        "pages": (
            "page_id long, url string, html string",
            [(0,), (1, "", ""), (2, " ")],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_job_handles_blank_rows(spark, blank_dir, job):
    assert len(job(spark, blank_dir).collect()) == EXPECTED_ROW_COUNTS[job]
