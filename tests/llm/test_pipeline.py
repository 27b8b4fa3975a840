import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from signalmill.operators import joins
from signalmill.sources.tables import table_path
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.llm.test_packing import assert_valid_packing

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def corpus(spark, rows):
    rows = [
        {"doc_id": i, "text": text, "lang": "aa" if i and i >= 10 else None}
        for i, text in rows
    ]
    return with_clashing_columns(create_dataframe(spark, rows, SCHEMA)).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_each_stage_removes_expected_dirty_data(
    spark, tmp_path, monkeypatch, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(joins, "ROW_OVERHEAD_BYTES", joins.BROADCAST_BYTES)
    clean_texts = {i: generate_text(i, 200) for i in range(10, 40)} | {
        40: generate_text("long", 50_000)
    }
    unique_text = generate_text("own", 150)
    dirty_texts = {
        1: None,
        2: generate_text(2, 200, "αβ γδ εζ"),
        50: clean_texts[10].replace(" ", "\n"),
        51: f"{clean_texts[11]} kalo",
        52: f"{' '.join(clean_texts[12].split()[:60])} {unique_text}",
    }
    docs = corpus(
        spark,
        [
            *clean_texts.items(),
            *dirty_texts.items(),
            (13, clean_texts[13]),
            (None, generate_text("no id", 200)),
        ],
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    for (name, _), extra_ids in zip(
        corpus_pipeline.STAGES, [[13, None, 50, 51, 52], [51, 52], [52], [52]]
    ):
        output_df = spark.read.parquet(str(tmp_path / "stages" / name))
        assert output_df.dtypes == docs.dtypes
        assert_rows(
            output_df.select("doc_id", "kept", "rejected", "row"),
            [(i, *["extra"] * 3) for i in [*clean_texts, *extra_ids]],
        )
    assert_rows(
        output_df.filter("doc_id = 52").select("text", "n_chars"),
        [(unique_text, len(unique_text))],
    )
    assert_valid_packing(chunks.collect(), clean_texts | {52: unique_text}, 1024)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_and_dirty_input(spark, name, stage):
    assert_rows(stage(spark, corpus(spark, []), ""), [])
    output_df = stage(
        spark,
        corpus(spark, [(10, "kalo"), (10, "kalo"), (None, "mi"), (11, None), (12, "")]),
        "",
    )
    expected_ids = {"language_id": [10, 10], "exact_dedup": [10, 11]}.get(
        name, [10, 11, 12]
    )
    assert_rows(output_df.select("doc_id"), zip(expected_ids))
