"""Tests that the library is automatically shipped to executors."""

from farelake.llm.fingerprints import Fingerprinter


def test_ships_library_to_executors_once(spark, docs_of):
    for _ in range(3):
        Fingerprinter().add_to(docs_of("text"))
    assert sum(name.endswith(".zip") for name in spark.sparkContext.listFiles) == 1
