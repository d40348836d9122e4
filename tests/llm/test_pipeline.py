"""The stages of the corpus pipeline on small documents; each test fails if its stage keeps everything."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = {
    "en": "the house and a river with many people who were there when she came home from work".split(),
    "de": "das haus und ein fluss mit vielen leuten die dort waren als sie von der arbeit nach hause kam".split(),
}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copy string, copies int, id int, value string"


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s"]) for _ in range(n))


def frame(spark, rows):
    """Documents with extra columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, text, lang, source, len(text or ""), "x", 7, 8, None) for i, text, lang, source in rows], COLUMNS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [(i, prose(rng, lang, 80), lang, "ab"[i % 2]) for i in range(200) for lang in [("en", "de")[i % 3 == 0]]]


ODD = [(900, None, None, None), (901, "", "en", None), (902, "123 456", "de", "a")]


def kept(result):
    return sorted(r.doc_id for r in result.select("doc_id").collect())


def test_texts_in_no_labelled_language_go(spark, rows):
    strange = [(800, "qxzwv jkqxz vvkqj " * 30, None, "a"), (801, "Минулого тижня поїхали до моря " * 12, None, "b")]
    docs = frame(spark, rows + rows[:5] + ODD + strange)
    got = pipeline.known_language(spark, docs, "")
    assert kept(got) == sorted([*range(200), *range(5)]) and got.columns == docs.columns


def test_one_of_each_group_stays(spark, rows):
    copies = [(500 + i, text, lang, source) for i, text, lang, source in rows[:20]]
    near = [(600 + i, text + " end", lang, source) for i, text, lang, source in rows[:20]]
    docs = frame(spark, copies + rows + near + rows[:5] + [ODD[0]])
    got = pipeline.one_of_each_group(spark, docs, "")
    assert kept(got) == [*range(200), 900] and got.columns == docs.columns


def test_documents_with_benchmark_items_go(spark, rows, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = (700, rows[0][1] + " " + item.replace("question7 ", "") + " " + rows[1][1], "en", "a")
    docs = frame(spark, rows + [leak, leak] + ODD)
    got = pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept(got) == [*range(200), 900, 901, 902] and got.columns == docs.columns


def test_secrets_are_replaced_and_all_documents_stay(spark, rows):
    """The credential is made up for the test."""
    secret = "k3Jx9QmZ7vLw2RtY8pNb4HsD"
    docs = frame(spark, rows[:30] + [(700, f'see api_key = "{secret}" here', "en", "a")] * 2 + ODD)
    got = pipeline.without_secrets(spark, docs, "")
    after = {r.doc_id: r for r in got.collect()}
    assert kept(got) == kept(docs) and got.columns == docs.columns
    assert secret not in after[700].text and after[700].n_chars == len(after[700].text)
    assert after[0].text == rows[0][1] and after[900].text is None


def test_sources_are_mixed_by_weight(spark, rows):
    docs = frame(spark, rows + rows[:5] + ODD)
    got = pipeline.balanced_mix(spark, docs, "").collect()
    words = {s: sum(len(r.text.split()) for r in got if r.source == s and r.text) for s in "ab"}
    assert words["a"] > 1.5 * words["b"] > 0
    assert all(r["copy"] == "x" and r["copies"] == 7 for r in got) and {r.copy_number for r in got} == {1, 2}


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_empty_tables_stay_empty(spark, tmp_path, name, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert stage(spark, frame(spark, []), str(tmp_path)).count() == 0
