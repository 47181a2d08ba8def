"""Mixtures, shards and the pipeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from vitrine.llm.mixing import draw_mixture, rake, whole_from
from vitrine.llm.sharding import EIGHT_SHARDS, shard_documents, shard_of


def test_raked_cells_meet_their_targets(spark):
    cells = spark.createDataFrame([(s, t, float(n)) for s, t, n in [("a", "x", 90), ("a", "y", 5), ("b", "x", 3), ("b", "y", 2)]], "s string, t string, tokens double")
    targets = {
        "s": spark.createDataFrame([("a", 1.0), ("b", 1.0), ("absent", 5.0)], "value string, share double"),
        "t": spark.createDataFrame([("x", 0.3), ("y", 0.7)], "value string, share double"),
    }
    mixed = rake(cells, targets).withColumn("now", F.col("tokens") * F.col("factor"))
    for name, want in (("s", {"a": 50, "b": 50}), ("t", {"x": 30, "y": 70})):
        assert {r[0]: r[1] for r in mixed.groupBy(name).agg(F.sum("now")).collect()} == pytest.approx(want, abs=0.2)


def test_contradicting_targets_give_a_mixture_and_its_gaps(spark):
    languages = {"a": "en", "b": "en", "c": "de"}
    docs = spark.createDataFrame([(i, s, languages[s], "two words") for i, s in enumerate("abc" * 500)], "doc_id long, source string, lang string, text string")
    found = draw_mixture(docs, {"source": F.col("source"), "lang": F.col("lang")}, {"source": 0.8, "lang": 0.8})
    row = found.where("_mix.lang = 'en'").select("_mix.*").first()
    assert found.where("_mix.drawn").count() > 1000
    assert 0.02 < abs(row["source_gap"]) * 2 + abs(row["lang_gap"]) < 0.05


def test_a_mixture_draws_each_document_at_most_once(spark):
    rows = [(i, "hot" if i % 3 else "cold", "two words") for i in range(6000)] + [(-1, None, None), (None, "", "x"), (None, "hot", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = draw_mixture(docs, {"source": F.col("source")}, {"source": 0.0})
    drawn = {r[0]: r[1] for r in found.where("_mix.drawn").groupBy("_mix.source").count().collect()}
    assert found.count() == len(rows) and found.columns == ["doc_id", "source", "text", "_mix"]
    assert found.where("_mix.source = 'unknown'").count() == 2
    assert set(drawn) <= {"hot", "cold", "unknown"}
    assert draw_mixture(docs.limit(0), {"source": F.col("source")}, {"source": 1.0}).count() == 0


def test_stated_weights_are_met(spark):
    """Half and half is wanted of a corpus that is nine tenths "a", with columns named like helpers."""
    rows = [(i, "b" if i % 10 == 0 else "a", "ten words " * 5, 1.0, 2.0) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _mix_p double, _mixing double")
    mixed = draw_mixture(docs, {"source": F.col("source")}, {"source": {"a": 1, "b": 1}}, missing=0.0)
    drawn = {r[0]: r[1] for r in mixed.where("_mix.drawn").groupBy("source").count().collect()}
    assert drawn["b"] == 2000 and drawn["a"] == pytest.approx(2000, rel=0.08)
    assert mixed.columns == [*docs.columns, "_mix"]
    three = draw_mixture(docs, {"source": F.col("source")}, {"source": {"a": 3, "b": 1}}, missing=0.0).where("_mix.drawn")
    assert three.where("source = 'a'").count() == pytest.approx(6000, rel=0.05)
    assert draw_mixture(docs, {"source": F.col("source")}, {"source": {"b": 1}}).where("_mix.drawn and source = 'a'").count() == 0


def test_a_rare_value_is_drawn_whole_and_shrinks_nothing(spark):
    rows = [(i, "en", "word " * 20) for i in range(2000)] + [(-1, "eo", "word")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = draw_mixture(docs, {"lang": F.col("lang")}, {"lang": 0.8})
    assert found.where("_mix.drawn").count() == len(rows)
    share = 1 / (1 + 40000**0.8)
    gaps = {r[0]: r[1] for r in found.select("_mix.lang", "_mix.lang_gap").distinct().collect()}
    assert gaps == pytest.approx({"eo": 1 / 40001 - share, "en": share - 1 / 40001})


def test_a_sample_can_keep_half_of_the_tokens_whatever_the_targets(spark):
    cells = spark.createDataFrame([(900.0, 0.1), (100.0, 9.1)], "tokens double, factor double")
    scale = whole_from(cells, least_drawn=0.5)
    assert 900 * 0.1 / scale + 100 == pytest.approx(500)
    assert whole_from(cells) == pytest.approx(9.1 - 0.02 * 1000 / 100)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = shard_documents(spark.range(20000).withColumnRenamed("id", "doc_id")).collect()
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - 2500) < 300


def test_a_changed_weight_moves_rows_only_within_or_into_its_subtree(spark):
    heavier = (((1.0, 3.0), (1.0, 1.0)), EIGHT_SHARDS[1])
    docs = spark.range(5000).select(shard_of(F.col("id"), EIGHT_SHARDS).alias("old"), shard_of(F.col("id"), heavier).alias("new"))
    assert docs.where("old <> new").count() > 0
    assert docs.where("old <> new and new >= 4").count() == 0


def test_repeated_rows_and_missing_ids_have_slots(spark):
    docs = spark.createDataFrame([(1, 7), (1, 7), (None, 8), (None, 9)], "doc_id long, slot long")
    found = shard_documents(docs).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect()
    assert all(r["s"] == list(range(len(r["s"]))) for r in found) and sum(len(r["s"]) for r in found) == 4
    assert shard_documents(docs.limit(0)).count() == 0


def test_pipeline(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(found.columns)
    assert 0 < found.count() == found.select("doc_id").distinct().count() < docs.count()
    assert found.select(*docs.columns).exceptAll(docs).count() == 0


DOCS = "doc_id long, text string, lang string, source string, _identity string, _mix_p int"


def test_stages_judge_rows_without_an_id_and_keep_one_of_repeated_rows(spark, tmp_path):
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (None, text("b")), (None, text("c")), (None, text("c")), (None, text("leak")), (None, "short"), (3, None)]
    docs = spark.createDataFrame([(*row, "en", "web", "mine", 1) for row in rows], DOCS)
    spark.createDataFrame([(2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("x", text("leak", 20))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == [(0, text("c")), (1, text("a")), (2, text("b"))]
    assert docs.schema.names == [c.split()[0] for c in DOCS.split(", ")]


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_shards_leave_columns_with_names_of_helpers_alone(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("mine").alias("_part"), F.lit("too").alias("_slots_row"), F.lit(1).alias("_offset"))
    rows = shard_documents(docs).collect()
    assert {(r["_part"], r["_slots_row"], r["_offset"]) for r in rows} == {("mine", "too", 1)}
    assert len({(r["shard"], r["slot"]) for r in rows}) == 50
