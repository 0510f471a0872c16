"""Each query against an independent DuckDB statement of its result.

Runs on the ``sf0.01`` tables and on ``odd``, a small copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tallyrank.plans import ingest, photos, photos_sql, sales, sales_sql, text, text_sql

from .compare import assert_same_rows


def _pairs():
    found = []
    for plans, statements in [(text, text_sql), (photos, photos_sql), (sales, sales_sql)]:
        for name in sorted(dir(statements)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = getattr(plans, name[: -len("_SQL")].lower(), None)
                if query is not None:
                    found.append(pytest.param(query, getattr(statements, name), id=name[: -len("_SQL")].lower()))
    # Jobs return what they wrote, which equals the query they report.
    jobs = [
        (text.word_count_job, text_sql.WORD_COUNT_SQL),
        (text.word_count_nonempty_job, text_sql.WORD_COUNT_NONEMPTY_SQL),
        (text.most_frequent_word_job, text_sql.MOST_FREQUENT_WORD_SQL),
        (text.corpus_index_job, text_sql.CORPUS_INDEX_SQL),
        (text.write_report_query, text_sql.WORD_COUNT_REPORT_SQL),
        (photos.stage_tag_counts, photos_sql.TAG_COUNTS_SQL),
        (photos.country_top_tags_job, photos_sql.TOP_TAGS_BY_COUNTRY_SQL),
        (photos.country_top_tags_staged_job, photos_sql.TOP_TAGS_BY_COUNTRY_SQL),
        (ingest.photo_dump_ingest_job, photos_sql.PHOTO_DUMP_INGEST_SQL),
        (ingest.purchase_log_ingest_job, sales_sql.PURCHASE_LOG_INGEST_SQL),
        (sales.top_client_job, sales_sql.TOP_CLIENT_SQL),
        (sales.top_product_job, sales_sql.TOP_PRODUCT_BY_COUNTRY_SQL),
    ]
    found += [pytest.param(q, sql, id=q.__name__) for q, sql in jobs]
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_duckdb(spark, data_root, tables, query, sql):
    folder = f"{data_root}/{tables}"
    assert_same_rows(query(spark, folder), folder, sql)
