import pytest

from shoplens.llm import bloom


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(bloom.MAX_WORDS, 200), (3, 18_000)]
)
def test_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    keys = range(0, 20_000, 10)
    matched_df = spark.range(20_000).filter(
        bloom.might_contain("id", spark.range(0, 20_000, 10))
    )
    matched_ids = {row.id for row in matched_df.collect()}
    assert (
        matched_ids.issuperset(keys) and len(matched_ids) - len(keys) <= most_strangers
    )
