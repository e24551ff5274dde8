"""Corpus operators on inputs that are easily forgotten: empty vectors and tables, clashing columns, unusual tokenizers, very long texts."""

import json
import os
import random

import pytest

from fillwatch.llm import language, near_duplicates, source_mix, token_counts, token_files, toxicity, url_filter, vector_search

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def test_search_with_empty_vectors(spark):
    table = spark.createDataFrame([(1, []), (2, []), (3, [4]), (4, [5])], "vec_id long, vector array<long>")
    found = vector_search.top_by_inner_product(table, table, k=5).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 0), (2, 1, 1, 0), (3, 1, 4, 20), (4, 1, 3, 20)]


def test_embeddings_on_the_grid(spark, tmp_path):
    """Components are rounded down to 1/1024; vectors with a null or non-finite component take no part."""
    rows = [(100, [0.5, -0.0001]), (1, [0.5, 0.5]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, None), (6, [0.4999, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = [tuple(r)[:4] for r in vector_search.embedding_neighbours(spark, str(tmp_path)).collect()]
    assert sorted(found) == [(100, 1, 1, 512 * 512 - 512), (100, 2, 6, 512 * 511)]  # a tie


def test_toxicity_with_clashing_columns_and_long_texts(spark):
    # Texts made up for the test.
    rows = [(i, ("fine words here " * 9) + ("blockhead" if i % 2 else "friend"), i % 2, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    long = spark.createDataFrame([(1, "fine words " * 60_000 + "blockhead" + " here" * 999, "x"), (2, "fine words " * 60_000, "x")], "doc_id long, text string, toxic string")
    assert [r.score >= 0.5 for r in sorted(toxicity.score_toxicity(long, model).collect())] == [True, False]


def test_toxicity_is_learned_outside_the_calling_process(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: (os.getpid(), texts, toxic))
    docs = spark.createDataFrame([(2, "b", 0), (1, "a", 1), (3, None, 1)], "doc_id long, text string, toxic int")
    process, *sample = toxicity.fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    assert sample == [["a", "b"], [1, 0]]
    assert process != os.getpid()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert language.identify_languages(docs, language.fit_language_model(docs)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert source_mix.mix_sources(source_mix.sized_documents(docs)).count() == 0
    classifier = url_filter.fit_url_classifier(spark.createDataFrame([("http://a.org", 1), ("http://b.org", 0)], "url string, blocked int"))
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), [], classifier).count() == 0


def test_very_long_texts_have_a_language_and_near_duplicates(spark):
    words = {"de": "der hund und die katze laufen ", "en": "the dog and the cat are running "}
    labelled = spark.createDataFrame([(i, text, lang) for i in range(20) for lang, text in words.items()], "doc_id long, text string, lang string")
    long = spark.createDataFrame([(1, words["de"] * 40_000), (2, words["en"] * 40_000)], "doc_id long, text string")
    assert [r.lang_pred for r in sorted(language.identify_languages(long, language.fit_language_model(labelled)).collect())] == ["de", "en"]
    numbered = " ".join(map(str, range(200_000)))
    copies = spark.createDataFrame([(1, numbered), (2, numbered + " end"), (3, numbered[: len(numbered) // 2])], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(copies).collect()} == {1: 1, 2: 1, 3: 3}


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
@pytest.mark.parametrize("change", ["keeps case", "splits otherwise"])
def test_tokenizers_that_only_look_alike(spark, tmp_path, change):
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = json.load(f)
    if change == "keeps case":
        definition["normalizer"]["normalizers"].pop()
    else:
        definition["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": r"[^\s]+"}
    path = str(tmp_path / "other.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(definition, f)
    docs = spark.createDataFrame([(1, "The CAT's 2nd hat, don't!"), (2, "plain words")], "doc_id long, text string")
    library = Tokenizer.from_file(path)
    expected = [len(library.encode(r.text, add_special_tokens=False).ids) for r in docs.collect()]
    assert [r.n_tokens for r in sorted(token_counts.token_counts(docs, path).collect())] == expected
    written = token_files.read_token_files(token_files.write_token_files(docs, path, str(tmp_path / "ids"), end_id=1))
    assert [r.n_tokens - 1 for r in sorted(written.collect())] == expected


def test_hadoop_names_of_object_stores():
    assert token_files._as_uri("s3a://bucket/ids") == "s3://bucket/ids"


def test_texts_that_share_paragraphs_make_few_candidates(spark, monkeypatch):
    """Half of forty paragraphs in each text: every pair shares some, but only copies with a changed word are near duplicates."""
    random.seed(1)
    paragraphs = [" ".join(f"p{i}w{j}" for j in range(30)) for i in range(40)]
    texts = [" ".join(random.sample(paragraphs, 20)) for _ in range(800)]
    docs = [*enumerate(texts), *((1000 + i, texts[i].replace("w7 ", "x ", 1)) for i in range(0, 800, 40))]
    fetched, plainly = {}, near_duplicates.stored

    def counted(df, name):
        rows = plainly(df, name)
        if name.endswith("-pairs"):
            fetched[name] = rows.count()
        return rows

    monkeypatch.setattr(near_duplicates, "stored", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).where("not kept").collect()
    assert {r.doc_id: r.component_id for r in found} == {1000 + i: i for i in range(0, 800, 40)}
    assert sum(fetched.values()) < 12 * len(docs)  # of over 300 pairs per text
