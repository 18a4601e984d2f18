"""The training-data pipeline on small made-up documents."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from subscope.llm.ngram_join import first_of_each_group
from subscope.llm.scratch import Scratch
from tests.llm.helpers import docs, prose


#: Names that the stages use for columns of their own.
TAKEN = """block component component_id count doc id first found holder item item_id key kept keys kind later leaked least
mark n_shingles n_words node of piece pieces repeated row shingles span spans start end text_key window words""".split()


def test_stages_take_effect(spark, scratch):
    text = {i: " ".join(prose(i, 90)) for i in range(6)}
    leak = " ".join(prose(70, 30))
    rows = [(i, t) for i, t in text.items()] + [
        (10, text[0]), (11, text[1] + " end"), (None, text[2]), (3, text[3]), (12, "short"), (13, None), (14, ""),
        (15, " ".join(prose(15, 80)) + " " + leak), (16, " ".join(prose(16, 80)) + " mail a.b@c.org"),
    ]
    frame = docs(spark, rows).withColumns({name: F.lit("own") for name in TAKEN})
    frame.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = frame
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = Scratch(spark, "test").keep(stage(spark, kept, scratch))
        assert kept.columns == frame.columns
        ids.append(sorted(row.doc_id if row.doc_id is not None else -1 for row in kept.collect()))
    assert ids[0] == [-1, 0, 1, 2, 3, 3, 4, 5, 10, 11, 15, 16]
    assert ids[1] == [0, 1, 2, 3, 4, 5, 15, 16]
    assert ids[2] == ids[3] == [0, 1, 2, 3, 4, 5, 16]
    out = {row.doc_id: bytes(row.decoded).decode() for row in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(out) == ids[3] and out[0] == text[0] and out[16].endswith(" mail [EMAIL]")


def test_rows_without_words_are_no_copies(spark):
    frame = docs(spark, [(1, None), (1, None), (2, ""), (2, ""), (3, "a"), (3, "a"), (3, "b")])
    kept = first_of_each_group(frame, Scratch(spark, "test"))
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, ""), (1, ""), (2, ""), (2, ""), (3, "a"), (3, "b")]
