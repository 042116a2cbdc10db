"""Every stage of the corpus pipeline on small tables with odd rows.  All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from zoneflow.llm import near_copies

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, mark string, whole string"
WORDS = [a + b for a in ("ri", "sto", "clo", "am", "vi", "co", "mea", "lan") for b in ("ver", "ne", "ud", "ber", "olet", "pper")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents without id, with a repeated id, without text and one very long, beside 200 plain ones."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    rows = [(i, text(60)) for i in range(200)]
    rows += [(None, text(60)), (None, text(70)), (7, text(80)), (7, text(90)), rows[8], rows[8], (300, rows[9][1])]
    rows += [(301, None), (302, ""), (303, text(100_000)), (304, text(30) + " exam" * 40)]
    root = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(d, t, "en", None, len(t or ""), "m", "w") for d, t in rows], DOCS)
    docs.write.parquet(f"{root}/documents.parquet")
    for name in ("labels", "benchmark"):
        tables = {
            "labels": ([(i, 1, 0) for i in range(0, 200, 2)] + [(None, 1, 0), (1, None, None)], "doc_id bigint, quality int, toxic int"),
            "benchmark": ([("b1", "exam " * 20), ("b2", None), (None, "")], "item_id string, text string"),
        }
        spark.createDataFrame(*tables[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_whole_rows(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = Counter(docs.collect())
    kept = stage(spark, docs, folder)
    rows = Counter(r for r in kept.select(docs.columns).collect())
    assert rows <= given and sum(rows.values()) >= 0.8 * sum(given.values())
    if name == corpus_pipeline.STAGES[-1][0]:
        assert rows == given
    else:
        assert kept.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_rows_of_other_texts_are_no_copies(spark):
    rows = [(None, "a b c d e f"), (None, "g h i j k l"), (4, "m n o p q r"), (4, "s t u v w x"), (4, "m n o p q r"), (None, "m n o p q r"), (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = Counter(map(tuple, near_copies.drop_near_copies(docs).collect()))
    assert kept == Counter([*rows[:4], (5, "")])
