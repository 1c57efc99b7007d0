"""All stages of the pipeline on small made-up tables with odd rows."""

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long, quality string, row string, sequence_id string"
WORDS = "rivers carry sand to the sea and over many years it builds long bars along a windy coast".split()


def story(start, length=60):
    """A text that repeats no five words."""
    return " ".join(f"{WORDS[(start * 7 + i * i) % len(WORDS)]}{start}x{i}" for i in range(length)) + "."


def written(spark, scratch, rows):
    spark.createDataFrame([(i, t, s, None, "q", "r", "s") for i, t, s in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def stages(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        path = f"{root}/{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        result = spark.read.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        yield name, result
        docs = result


def test_odd_rows_pass_through_all_stages(spark, scratch):
    private = f"{story(4)} Call +1 (269) 555-3296 now."  # a made-up number
    rows = [(1, story(1), "a"), (2, story(1), "b"), (3, None, "a"), (4, private, None), (5, "", "a"), (None, story(5), "a"), (None, story(6), "a"),
            (7, story(7, 30_000), "c"), (8, "too short", "c"), (9, story(9), "d"), (9, story(10), "d")]
    done = dict(stages(spark, written(spark, scratch, rows)))
    ids = {name: sorted((r.doc_id or 0) for r in result.select("doc_id").distinct().collect()) for name, result in done.items()}
    assert ids["quality rules"] == ids["line dedup"] == [0, 1, 2, 4, 7, 9]
    texts = [r.text for r in done["personal data"].collect()]
    assert len(texts) == len(set(texts)) and all("555-3296" not in t for t in texts) and story(1) in texts and story(9) in texts
    packed = done["packing"].toPandas()
    assert set(packed.doc_id.dropna()) == set(ids["near-duplicates"]) - {0} and packed.groupby("sequence_id").length.sum().max() <= 2048
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == done["packing"].columns and result.count() == len(packed)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_nothing_left_to_pack(spark, scratch, rows):
    assert corpus_pipeline.run(spark, written(spark, scratch, rows)).count() == 0
