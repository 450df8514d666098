"""Physical plans: Python only where stemming needs it, pruned scans, pushed filters, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from wordloom.plans import console, news, news_text, posts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


JVM_ONLY = [news.text_counts, news.detect_language, news.split_sentences, posts.tfidf_corpus, posts.polarity_score,
            posts.valence_score, posts.emotion_counts, console.lemma_console, news_text.pos_tag_corpus,
            news_text.top_terms_per_category]


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_text_work_stays_in_the_jvm(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_german_stems_stay_in_the_jvm(spark, sf001):
    plan = plan_of(console.german_stem_console(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_other_stemmers_run_python_once_per_distinct_word(spark, sf001):
    plan = plan_of(console.stem_vocabulary_porter(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    # The UDF sits above the aggregation that makes the vocabulary distinct.
    udf_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[udf_at:]


def test_scans_read_only_needed_columns(spark, sf001):
    schemas = read_schemas(plan_of(posts.polarity_score(spark, sf001)))
    post_scans = [s for s in schemas if "post_id" in s]
    assert post_scans and all(set(s.split(",")) <= {"post_id:bigint", "text:string"} for s in post_scans)
    schemas = read_schemas(plan_of(news.text_counts(spark, sf001)))
    assert all("short_description" not in s and "keywords" not in s for s in schemas)


def test_missing_value_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_of(posts.drop_incomplete(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.findall(r"PushedFilters: (.*?), ReadSchema", plan)
    assert any("IsNotNull(text)" in p and "IsNotNull(sentiment)" in p for p in pushed)


def test_tagged_tokens_are_written_before_their_lemmas_are_looked_up(spark, sf001):
    plan = news_text.lemmatize_news_tokens(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
