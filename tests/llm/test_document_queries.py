"""The queries over the given tables return a row for every document, on plain and on odd data."""

import pytest

from silverline.llm import near_duplicates, personal_data, quality_rules


@pytest.mark.parametrize("query, columns", [
    (personal_data.document_personal_data, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]),
    (quality_rules.document_quality, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]),
    (near_duplicates.document_near_duplicates, ["doc_id", "n_shingles", "component_id", "kept"]),
])
def test_every_document_has_a_row(spark, odd_dir, query, columns):
    found = query(spark, odd_dir)
    assert found.columns[:len(columns)] == columns
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
