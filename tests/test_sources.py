"""Raw extracts keep their rows apart and their texts as entered."""

from __future__ import annotations

from screenwise.sources.tables import ingest_extract, read_extract


def test_extract_texts_and_ids(spark, tmp_path):
    # A made-up extract with two equal tests, an empty field and the missing marker.
    (tmp_path / "extract.csv").write_text("result,gender\nNegative,Female\nNegative,Female\n,NA\n")
    rows = read_extract(spark, str(tmp_path / "extract.csv")).collect()
    assert [tuple(r) for r in rows] == [("Negative", "Female"), ("Negative", "Female"), ("", None)]
    stored = ingest_extract(spark, str(tmp_path / "extract.csv"), str(tmp_path / "table"))
    assert stored.select("record_id").distinct().count() == 3
